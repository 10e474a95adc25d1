"""Credit attribution for record owners and collaborators.

A record row credits its owner's email. A collaborator row credits the email of every active
account row with exactly that display name, once for each row of its record, or once without
dates if the record is missing. Rows without an id or an email get no credit, and duplicates count.

The counting operators never produce one row per credit. They aggregate records by key, join the
two large tables once, and aggregate again by name before joining accounts. Duplicates on any side
then multiply counts instead of rows, and a shared account that holds much of the data costs no
more than any other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, when

from stafftally.functions.counting import sum_aggregates
from stafftally.operators.relational import (
    detect_hot_keys,
    lookup_join,
    salted_lookup_join,
    replicate_for_salts,
    with_salt,
)
from stafftally.specs import COLLAB, OWN, RECORD_KEY


@dataclass(frozen=True)
class Exports:
    """The tables exported from the source application.

    Attributes:
        records: module_no, record_id, reported_by_email, created, modified.
        collaborators: module_no, record_id, user_name.
        accounts: full_name, email, is_active.
        scope: Additional join keys present in all three tables, such as a tenant.
    """

    records: DataFrame
    collaborators: DataFrame
    accounts: DataFrame
    scope: tuple[str, ...] = ()

    @property
    def record_key(self) -> list[str]:
        """The columns that identify a record."""
        return [*self.scope, *RECORD_KEY]


def filter_with_record_id(df: DataFrame) -> DataFrame:
    """Keep the record or collaborator rows with a non-null record_id."""
    return df.filter("record_id IS NOT NULL")


def filter_owned_records(records: DataFrame) -> DataFrame:
    """Keep the record rows with an id and an owner, renaming the owner column to `email`."""
    owned = filter_with_record_id(records).filter("reported_by_email IS NOT NULL")
    return owned.withColumnRenamed("reported_by_email", "email")


def get_active_names(accounts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one (user_name, email) row per active account row with an email."""
    return accounts.filter("is_active = 1 AND email IS NOT NULL").select(
        *scope, col("full_name").alias("user_name"), "email"
    )


def get_home_agencies(accounts: DataFrame) -> DataFrame:
    """Return the minimum agency_id per email, across both active and inactive accounts."""
    with_agency = accounts.filter("email IS NOT NULL AND agency_id IS NOT NULL")
    return with_agency.groupBy("email").agg(F.min("agency_id").alias("agency_id"))


def resolve_collaborators(exports: Exports) -> DataFrame:
    """Join each collaborator row to its active accounts' emails and its record's dates.

    Rows with no matching account or record are kept with nulls; multiple matches fan out.
    """
    name_key = [*exports.scope, "user_name"]
    accounts = exports.accounts.filter("is_active = 1").select(
        *exports.scope, col("full_name").alias("user_name"), "email"
    )
    record_dates = filter_with_record_id(exports.records).select(
        *exports.record_key,
        to_date("created").alias("created_date"),
        to_date("modified").alias("modified_date"),
    )
    collaborators = exports.collaborators.select(*exports.record_key, "user_name")
    with_dates = salted_lookup_join(collaborators, record_dates, exports.record_key)
    resolved = salted_lookup_join(
        with_dates, accounts, name_key, sample_from=collaborators
    )
    return resolved.select(
        *collaborators.columns, "email", "created_date", "modified_date"
    )


def build_name_lookup(accounts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the rows of `get_active_names`, counting occurrences as account_rows."""
    grouped = get_active_names(accounts, scope).groupBy(*scope, "user_name", "email")
    return grouped.agg(count("*").alias("account_rows"))


def _scale_by_account_rows(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    scaled = df.withColumns(
        {column: expr(f"{column} * account_rows") for column in count_cols}
    )
    return scaled.drop("user_name", "account_rows")


def attribute_credits_with_lookup(
    subtotals: DataFrame,
    name_lookup: DataFrame,
    count_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Like `attribute_credits_to_accounts`, but reuse an existing `build_name_lookup` result."""
    return _scale_by_account_rows(
        lookup_join(subtotals, name_lookup, [*scope, "user_name"], "inner"), count_cols
    )


def attribute_credits_to_accounts(
    subtotals: DataFrame,
    accounts: DataFrame,
    count_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Attribute each user_name's `count_cols` to its account emails, dropping the name."""
    return attribute_credits_with_lookup(
        subtotals, build_name_lookup(accounts, scope), count_cols, scope
    )


def _join_name_lookup(collaborators: DataFrame, exports: Exports) -> DataFrame:
    """Join unaggregated collaborator rows to the result of `build_name_lookup`."""
    name_lookup = build_name_lookup(exports.accounts, exports.scope)
    name_key = [*exports.scope, "user_name"]
    return salted_lookup_join(
        collaborators, name_lookup, name_key, "inner", sample_from=exports.collaborators
    )


def union_roles(own: DataFrame, collab: DataFrame) -> DataFrame:
    """Union owner and collaborator rows with the same schema, tagging each with its credit_role."""
    own = own.withColumn("credit_role", lit(OWN))
    return own.unionByName(collab.withColumn("credit_role", lit(COLLAB)))


def _credit_aggregates(conditions: Mapping[str, Column]) -> list[Column]:
    conditional_counts = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return [count("*").alias("credits"), *conditional_counts]


def owner_subtotals(exports: Exports, conditions: Mapping[str, Column]) -> DataFrame:
    """Count owner credits per email and module, in total and for each record condition."""
    per_owner = filter_owned_records(exports.records).groupBy(
        *exports.scope, "email", "module_no"
    )
    return per_owner.agg(*_credit_aggregates(conditions))


def record_weights(
    records: DataFrame,
    conditions: Mapping[str, Column],
    key: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Compute the credits a collaborator receives per record, in total and by condition.

    A single-row record that meets no condition has the same weight as a missing record, so it is
    filtered out. With conditions on one reporting window, this drops most of the export.
    """
    record_counts = (
        filter_with_record_id(records)
        .groupBy(*key)
        .agg(*_credit_aggregates(conditions))
    )
    return record_counts.filter(
        " OR ".join(["credits > 1", *(f"{name} > 0" for name in conditions)])
    )


def with_record_weights(
    collaborators: DataFrame, weights: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Join `record_weights` onto the collaborator rows that have a record id."""
    valid_collaborators = filter_with_record_id(collaborators).select(*key, "user_name")
    defaults = {name: 0 for name in weights.columns if name not in key} | {"credits": 1}
    return lookup_join(valid_collaborators, weights, key).fillna(defaults)


def weighted_collaborators(
    exports: Exports, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return collaborator rows with their credits per account, in total and by condition."""
    weights = record_weights(exports.records, conditions, exports.record_key)
    return with_record_weights(exports.collaborators, weights, exports.record_key)


def name_subtotals(exports: Exports, conditions: Mapping[str, Column]) -> DataFrame:
    """Sum the per-account credits for each user_name and module, in total and by condition."""
    weighted = weighted_collaborators(exports, conditions)
    per_name = weighted.groupBy(*exports.scope, "user_name", "module_no")
    return per_name.agg(*sum_aggregates(["credits", *conditions]))


def credit_subtotals(exports: Exports, conditions: Mapping[str, Column]) -> DataFrame:
    """Count credits by email, module_no and credit_role, in total and for each named condition.

    An email with multiple display names has multiple rows, so callers sum at the grain they need.
    """
    by_name = name_subtotals(exports, conditions)
    collab = attribute_credits_to_accounts(
        by_name, exports.accounts, ["credits", *conditions], exports.scope
    )
    return union_roles(owner_subtotals(exports, conditions), collab)


def _join_record_counts(
    collaborators: DataFrame, records: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join collaborators to their record's distinct rows, with each row's count as `credits`.

    The aggregation and the join share a single shuffle of the records. Only hot keys are
    aggregated separately, so that salting can keep their rows spread across partitions.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(*_credit_aggregates({}))

    is_hot_key = detect_hot_keys(
        records.select(*key).union(collaborators.select(*key)), key
    )
    is_hot_key = lit(False) if is_hot_key is None else is_hot_key
    regular_counts = count_occurrences(records.filter(~is_hot_key).repartition(*key))
    replicated_counts = replicate_for_salts(
        count_occurrences(records.filter(is_hot_key)), is_hot_key
    )
    salted = with_salt(collaborators.filter(is_hot_key), is_hot_key).join(
        replicated_counts, [*key, "_salt"], "left"
    )
    return (
        collaborators.filter(~is_hot_key)
        .join(regular_counts, key, "left")
        .unionByName(salted.drop("_salt"))
    )


def aggregate_credits_by(
    exports: Exports, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate credits by email, credit_role and the named record dimensions, such as month.

    Dimensions are null for a missing record. As with `credit_subtotals`, callers sum the rows.
    """
    scope, key = exports.scope, exports.record_key
    with_dimensions = filter_with_record_id(exports.records).withColumns(
        dict(dimensions)
    )
    own = (
        filter_owned_records(with_dimensions)
        .groupBy(*scope, "email", *dimensions)
        .agg(*_credit_aggregates({}))
    )
    collaborators = filter_with_record_id(exports.collaborators).select(
        *key, "user_name"
    )
    by_name = (
        _join_record_counts(
            collaborators, with_dimensions.select(*key, *dimensions), key
        )
        .fillna({"credits": 1})
        .groupBy(*scope, "user_name", *dimensions)
        .agg(*sum_aggregates(["credits"]))
    )
    return union_roles(
        own,
        attribute_credits_to_accounts(by_name, exports.accounts, ["credits"], scope),
    )


def record_credits(exports: Exports, conditions: Mapping[str, Column]) -> DataFrame:
    """Compute the same credits as `credit_subtotals`, keeping the record key on each row."""
    flags = [
        when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items()
    ]
    own = filter_owned_records(exports.records).select(
        *exports.record_key, "email", lit(1).alias("credits"), *flags
    )
    collab = _join_name_lookup(weighted_collaborators(exports, conditions), exports)
    return union_roles(own, _scale_by_account_rows(collab, ["credits", *conditions]))


def get_participants(exports: Exports) -> DataFrame:
    """Return the credited emails and roles for each record, unweighted and not deduplicated."""
    own = filter_owned_records(exports.records).select(*exports.record_key, "email")
    collaborators = filter_with_record_id(exports.collaborators).select(
        *exports.record_key, "user_name"
    )
    return union_roles(
        own, _join_name_lookup(collaborators, exports).select(*own.columns)
    )
