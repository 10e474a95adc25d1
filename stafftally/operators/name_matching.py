"""Find credits lost or inflated by name and email matching, and suggest corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.functions.dates import created_or_modified_in_window
from stafftally.functions.text import (
    normalize_nfc,
    strip_and_lower,
    lenient_form,
    name_words,
)
from stafftally.operators import credits
from stafftally.operators.credits import Exports
from stafftally.operators.graphs import connected_components
from stafftally.operators.relational import lookup_join, salted_lookup_join, union_all
from stafftally.operators.similarity import with_nearest_match
from stafftally.period import ReportingPeriod
from stafftally.specs import RECORD_KEY
from stafftally.workspace import materialize


def _count_rows_per_name(collaborators: DataFrame) -> DataFrame:
    return collaborators.groupBy("user_name").agg(count("*").alias("collaborator_rows"))


def find_unmatched_names(collaborators: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return uncredited collaborator names with a reason: 'unknown', 'inactive' or 'no_email'."""
    is_active = col("is_active").eqNullSafe(1)
    name_status = accounts.groupBy(col("full_name").alias("user_name")).agg(
        bool_or(is_active).alias("active"),
        bool_or(is_active & col("email").isNotNull()).alias("credited"),
    )
    reason = when(isnull("active"), "unknown").when(~col("active"), "inactive")
    return (
        salted_lookup_join(collaborators, name_status, ["user_name"])
        .filter("credited IS NOT TRUE")
        .groupBy("user_name", reason.otherwise("no_email").alias("reason"))
        .agg(
            count("*").alias("collaborator_rows"),
            count_distinct(*RECORD_KEY).alias("record_count"),
        )
    )


def find_ambiguous_names(collaborators: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return names shared by multiple active account rows and the extra join matches they cause."""
    name_lookup = credits.build_name_lookup(accounts)
    duplicate_counts = (
        name_lookup.groupBy("user_name")
        .agg(*sum_aggregates(["account_rows"]))
        .filter("account_rows > 1")
    )
    ambiguous_names = (
        lookup_join(
            name_lookup.drop("account_rows"), duplicate_counts, ["user_name"], "inner"
        )
        .groupBy("user_name", "account_rows")
        .agg(sort_array(collect_list("email")).alias("emails"))
    )
    return (
        lookup_join(
            ambiguous_names,
            _count_rows_per_name(credits.filter_with_record_id(collaborators)),
            ["user_name"],
        )
        .fillna({"collaborator_rows": 0})
        .withColumn("surplus_matches", expr("collaborator_rows * (account_rows - 1)"))
        .withColumnRenamed("user_name", "full_name")
    )


def _normalize_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: lenient_form(name) for name in columns})


def lenient_match_gain(
    staff: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Compare each staff row's reporting-window credits under exact and lenient matching.

    Lenient matching ignores differences in case, whitespace and Unicode form. The large tables are
    joined once, and normalisation is applied only after aggregating by raw name and email.
    """
    conditions = {"timely": created_or_modified_in_window(period)}
    subtotals = union_all(
        [
            credits.owner_subtotals(exports, conditions),
            credits.name_subtotals(exports, conditions),
        ]
    )
    raw_totals = (
        subtotals.filter("timely > 0")
        .groupBy("email", "user_name")
        .agg(*sum_aggregates(conditions))
    )
    raw_totals = materialize(raw_totals, "credits-as-written")
    owner_totals = raw_totals.filter("email IS NOT NULL").drop("user_name")
    name_totals = raw_totals.filter("email IS NULL").drop("email")

    def sum_credits_by_email(
        owners: DataFrame, names: DataFrame, accounts: DataFrame
    ) -> DataFrame:
        collab_credits = credits.attribute_credits_to_accounts(
            names, accounts, ["timely"]
        )
        return owners.unionByName(collab_credits).groupBy("email").agg(F.sum("timely"))

    exact_credits = sum_credits_by_email(
        owner_totals, name_totals, exports.accounts
    ).toDF("email", "exact_credits")
    lenient_credits = sum_credits_by_email(
        _normalize_columns(owner_totals, "email"),
        _normalize_columns(name_totals, "user_name"),
        _normalize_columns(exports.accounts, "full_name", "email"),
    ).toDF("lenient_email", "lenient_credits")
    staff_credits = lookup_join(staff, exact_credits, ["email"]).withColumn(
        "lenient_email", lenient_form("email")
    )
    return (
        lookup_join(staff_credits, lenient_credits, ["lenient_email"])
        .drop("lenient_email")
        .fillna(0, ["exact_credits", "lenient_credits"])
        .withColumn(
            "wrongly_flagged", expr("exact_credits = 0 AND lenient_credits > 0")
        )
    )


def suggest_names(collaborators: DataFrame, accounts: DataFrame) -> DataFrame:
    """Suggest the nearest active account name within edit distance 2 for each unknown name."""
    named_accounts = accounts.filter("full_name IS NOT NULL")
    known_names = named_accounts.select(
        col("full_name").alias("user_name"), lit(True).alias("known")
    )
    unknown_names = (
        _count_rows_per_name(collaborators.filter("user_name IS NOT NULL"))
        .join(known_names.distinct(), "user_name", "left")
        .filter("known IS NULL")
        .select(
            "user_name",
            "collaborator_rows",
            strip_and_lower(normalize_nfc("user_name")).alias("probe"),
        )
    )
    candidates = named_accounts.filter("is_active = 1").select(
        strip_and_lower(normalize_nfc("full_name")).alias("target"),
        col("full_name").alias("suggestion"),
    )
    return with_nearest_match(unknown_names, candidates).withColumnRenamed(
        "suggestion", "suggested_name"
    )


def suggest_emails(staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """Suggest a correction within edit distance 2 for each staff email that matches no account.

    Suggestions are matched case-insensitively. Only active accounts that are not on a roster are
    candidates, since an email already listed for a colleague is not a valid correction.
    """
    known_emails = accounts.select("email").distinct()
    unmatched_staff = lookup_join(
        staff.filter("email != ''"), known_emails, ["email"], "left_anti"
    )
    active_emails = credits.get_active_names(accounts).select("email").distinct()
    off_roster_emails = active_emails.join(
        staff.select("email").distinct(), "email", "left_anti"
    )
    candidates = off_roster_emails.select(
        strip_and_lower("email").alias("target"), col("email").alias("suggestion")
    )
    suggestions = with_nearest_match(
        unmatched_staff.withColumn("probe", strip_and_lower("email")), candidates
    )
    return suggestions.withColumnRenamed("suggestion", "suggested_email")


def cluster_identities(
    accounts: DataFrame, position_roster: DataFrame, person_roster: DataFrame
) -> DataFrame:
    """Cluster emails by person, linking those with the same name tokens within an agency.

    Expects raw rosters. Each email is linked to the smallest email with the same agency and name,
    which connects the group without generating every pair.
    """
    name_sources = [
        (accounts, col("full_name")),
        (position_roster, col("staff_name")),
        (person_roster, concat("first_name", lit(" "), "last_name")),
    ]
    identities = union_all(
        df.select(
            "agency_id",
            name_words(name_col).alias("words"),
            strip_and_lower("email").alias("node"),
        )
        for df, name_col in name_sources
    )
    identities = materialize(identities.filter("node != ''").distinct(), "sightings")
    linkable = identities.filter("agency_id IS NOT NULL AND size(words) >= 2").select(
        "agency_id", array_join("words", " ").alias("name"), "node"
    )
    canonical_emails = linkable.groupBy("agency_id", "name").agg(
        F.min("node").alias("neighbour")
    )
    edges = lookup_join(linkable, canonical_emails, ["agency_id", "name"], "inner")
    clusters = connected_components(identities.select("node").distinct(), edges)
    return clusters.toDF("email_key", "cluster_email", "cluster_size")
