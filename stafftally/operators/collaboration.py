"""Collaboration metrics: cross-agency credits, frequent pairs and network analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.operators import credits, graphs
from stafftally.operators.credits import Exports
from stafftally.operators.relational import (
    lookup_join,
    with_row_number,
    salted_lookup_join,
    union_all,
)
from stafftally.specs import COLLAB, OWN, RECORD_KEY
from stafftally.workspace import materialize

# Approximate block size for pairing members, so that a large record is spread across many tasks.
_MEMBERS_PER_BLOCK = 500
# Records with at most this many members are paired within a single row.
_SMALL_RECORD_THRESHOLD = 16


def cross_agency_collaboration(exports: Exports) -> DataFrame:
    """Aggregate collaboration credits by the owner's and the collaborator's home agency."""
    home_agencies = credits.get_home_agencies(exports.accounts)
    owners = (
        salted_lookup_join(
            credits.filter_owned_records(exports.records),
            home_agencies,
            ["email"],
            "inner",
        )
        .groupBy(*RECORD_KEY, col("agency_id").alias("owner_agency_id"))
        .agg(count("*").alias("record_rows"))
    )
    collab_agencies = home_agencies.withColumnRenamed("agency_id", "collab_agency_id")
    name_lookup = credits.build_name_lookup(exports.accounts).join(
        collab_agencies, "email"
    )
    collaborators = salted_lookup_join(
        credits.filter_with_record_id(exports.collaborators),
        owners,
        RECORD_KEY,
        "inner",
    )
    matched = salted_lookup_join(
        collaborators,
        name_lookup,
        ["user_name"],
        "inner",
        sample_from=exports.collaborators,
    )
    # Two distinct counts in one aggregation would triple the rows, so compute them separately.
    matched = materialize(matched, "agency-credits")
    agency_keys = ["owner_agency_id", "collab_agency_id"]
    record_counts = matched.groupBy(agency_keys).agg(
        expr("sum(record_rows * account_rows) AS credits"),
        count_distinct(*RECORD_KEY).alias("record_count"),
    )
    people_counts = matched.groupBy(agency_keys).agg(
        count_distinct("email").alias("people_count")
    )
    return record_counts.join(people_counts, agency_keys)


def encode_emails(exports: Exports) -> tuple[Exports, DataFrame]:
    """Return the exports with emails encoded as integers, and a materialized email/number lookup.

    The encoding preserves sort order, so the network operators give equivalent results while
    shuffling far less data. Use `decode_emails` to restore the emails in their output.
    """
    owners = credits.filter_owned_records(exports.records).select(
        *exports.record_key, "email"
    )
    accounts = exports.accounts.filter("email IS NOT NULL")
    emails = owners.select("email").union(accounts.select("email"))
    emails = materialize(emails.distinct(), "emails")
    email_lookup = materialize(
        with_row_number(emails, [], ["email"], "number"), "numbered-emails"
    )

    def encode(df: DataFrame, output_col: str) -> DataFrame:
        joined = salted_lookup_join(df, email_lookup.hint("merge"), ["email"], "inner")
        return joined.drop("email").withColumnRenamed("number", output_col)

    records = encode(owners, "reported_by_email")
    return (
        replace(exports, records=records, accounts=encode(accounts, "email")),
        email_lookup,
    )


def decode_emails(df: DataFrame, email_lookup: DataFrame, *columns: str) -> DataFrame:
    """Convert the integer ids from `encode_emails` back to emails in the given `columns`."""
    for column in columns:
        emails = email_lookup.select(
            col("number").alias(column), col("email").alias("_email")
        )
        df = lookup_join(df, emails.hint("merge"), [column])
        df = df.withColumn(column, col("_email")).drop("_email")
    return df


def memberships(exports: Exports) -> DataFrame:
    """Materialize one row per record and credited email, with `owns` and `collaborates` flags."""
    roles = (
        credits.get_participants(exports)
        .groupBy(*RECORD_KEY, "email")
        .agg(
            bool_or(col("credit_role") == OWN).alias("owns"),
            bool_or(col("credit_role") == COLLAB).alias("collaborates"),
        )
    )
    return materialize(roles, "memberships")


def _split_by_size(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sorted `emails` per small record, and large records' members with size as `crowd`."""
    record_sizes = members.groupBy(*RECORD_KEY).agg(count("*").alias("crowd"))
    record_sizes = materialize(
        record_sizes.filter(col("crowd") > _SMALL_RECORD_THRESHOLD), "crowds"
    )
    large_record_member = when(
        col("crowd").isNotNull(), struct(*RECORD_KEY, "email", "crowd")
    )
    grouped = (
        members.join(record_sizes, list(RECORD_KEY), "left")
        .groupBy(*RECORD_KEY, large_record_member.alias("member"))
        .agg(sort_array(collect_list("email")).alias("emails"))
        .filter("member IS NOT NULL OR size(emails) > 1")
    )
    grouped = materialize(grouped.select("member", "emails"), "gathered-members")
    large_record_members = grouped.filter("member IS NOT NULL").select("member.*")
    return grouped.filter("member IS NULL").select("emails"), large_record_members


def _pair_small_record_members(records: DataFrame) -> DataFrame:
    """Return one row per pair in each record's sorted `emails` array."""
    exploded = records.selectExpr("emails", "posexplode(emails) AS (place, email_b)")
    return exploded.selectExpr("explode(slice(emails, 1, place)) AS email_a", "email_b")


def _crowded_meetings(members: DataFrame) -> DataFrame:
    """Pair the members of each record with a blocked self-join; `crowd` is its member count."""
    num_blocks = ceil(col("crowd") / _MEMBERS_PER_BLOCK)
    assigned_block = pmod(xxhash64("email"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    left = members.select(*RECORD_KEY, col("email").alias("email_a"), assigned_block)
    right = members.select(*RECORD_KEY, col("email").alias("email_b"), all_blocks)
    return (
        left.hint("merge")
        .join(right, [*RECORD_KEY, "block"])
        .filter("email_a < email_b")
        .select("email_a", "email_b")
    )


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Find the exact set of pairs in `memberships` that share at least two records.

    Small records are paired directly, and large ones by prefix filtering (Chaudhuri, Ganti and
    Kaushik, 2006). Each person's largest one is excluded; two people who share two records still
    co-occur on another one, so a record that lists everybody generates no candidate pairs. Of a
    pair's two excluded records, only the smaller can be shared by both people, which is verified
    with a single lookup.
    """
    small_records, large_record_members = _split_by_size(members)
    record = struct("crowd", *RECORD_KEY)
    largest_records = large_record_members.groupBy("email").agg(
        F.max(record).alias("aside")
    )
    person_stats = members.groupBy("email").agg(count("*").alias("records"))
    person_stats = materialize(
        person_stats.join(largest_records, "email", "left"), "people"
    ).hint("merge")

    prefix_members = salted_lookup_join(
        large_record_members, person_stats, ["email"]
    ).filter(record != col("aside"))
    cooccurrences = _pair_small_record_members(small_records).union(
        _crowded_meetings(prefix_members)
    )
    pairs = cooccurrences.groupBy("email_a", "email_b").agg(
        count("*").alias("meetings")
    )
    for side in "ab":
        side_stats = person_stats.toDF(
            *(f"{name}_{side}" for name in person_stats.columns)
        )
        hot_key_source = members.withColumnRenamed("email", f"email_{side}")
        pairs = salted_lookup_join(
            pairs, side_stats, [f"email_{side}"], sample_from=hot_key_source
        )
        pairs = pairs.filter(f"meetings > 1 OR aside_{side} IS NOT NULL")
    pairs = materialize(pairs, "pairs")
    needs_lookup = isnotnull("aside_a") & isnotnull("aside_b")
    pairs_to_verify = pairs.filter(needs_lookup).withColumn(
        "aside", least("aside_a", "aside_b")
    )
    pairs_to_verify = pairs_to_verify.selectExpr(
        "*",
        "aside.module_no",
        "aside.record_id",
        "if(aside = aside_a, email_b, email_a) AS email",
    )
    return (
        union_all(
            [
                lookup_join(
                    pairs_to_verify, large_record_members, [*RECORD_KEY, "email"]
                ),
                pairs.filter(~needs_lookup),
            ]
        )
        .withColumn("shared_records", expr("meetings + if(crowd IS NULL, 0, 1)"))
        .filter("shared_records >= 2")
        .withColumn(
            "overlap", expr("shared_records / (records_a + records_b - shared_records)")
        )
        .select("email_a", "email_b", "shared_records", "overlap")
    )


def listings(members: DataFrame) -> DataFrame:
    """Build owner-to-collaborator edges, excluding self-loops, with the record count as `weight`.

    Collaborators are never paired with each other, so a large record yields one edge per member.
    """
    owners = members.filter("owns").select(*RECORD_KEY, col("email").alias("node"))
    collaborators = members.filter("collaborates").select(
        *RECORD_KEY, col("email").alias("neighbour")
    )
    return (
        salted_lookup_join(collaborators, owners, RECORD_KEY, "inner")
        .filter("node != neighbour")
        .groupBy("node", "neighbour")
        .agg(count("*").alias("weight"))
    )


def _build_nodes(members: DataFrame) -> DataFrame:
    return members.select(col("email").alias("node")).distinct()


def _build_undirected_edges(members: DataFrame) -> DataFrame:
    """Merge `listings` into one undirected edge per pair, counting its `directions`."""
    endpoints = ("node", "neighbour")
    return (
        listings(members)
        .groupBy(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .agg(count("*").alias("directions"), *sum_aggregates(["weight"]))
    )


def find_mutual_groups(members: DataFrame) -> DataFrame:
    """Assign each person to a connected component of the graph of reciprocal edges."""
    mutual_edges = materialize(
        _build_undirected_edges(members).filter("directions = 2"), "mutual-links"
    )
    degrees = (
        graphs.symmetrize_edges(mutual_edges)
        .groupBy("node")
        .agg(count("*").alias("link_count"))
    )
    nodes = (
        _build_nodes(members).join(degrees, "node", "left").fillna({"link_count": 0})
    )
    components = graphs.connected_components(nodes, mutual_edges)
    return components.toDF("email", "link_count", "group_email", "group_size")


def compute_influence(members: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each person's weighted PageRank in the owner-to-collaborator graph."""
    edges = materialize(listings(members), "listings")
    in_degrees = edges.groupBy(col("neighbour").alias("node")).count()
    scores = graphs.page_rank(_build_nodes(members), edges, iterations)
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS email", "coalesce(count, 0) AS listed_by", "score AS influence"
    )


def detect_teams(members: DataFrame) -> DataFrame:
    """Assign each person a team, returning email, team_email (its minimum email) and team_size.

    Edge weights are normalized by the combined weighted degree of both endpoints. A shared account
    listed on everybody's records then has only weak edges and cannot merge separate teams.
    """
    edges = materialize(_build_undirected_edges(members), "collaboration-ties")
    weighted_degrees = (
        graphs.symmetrize_edges(edges, "weight").groupBy("node").agg(F.sum("weight"))
    )
    with_degrees = edges
    for endpoint in ("node", "neighbour"):
        with_degrees = salted_lookup_join(
            with_degrees,
            weighted_degrees.toDF(endpoint, f"{endpoint}_total"),
            [endpoint],
            sample_from=edges,
        )
    normalized_edges = with_degrees.withColumn(
        "weight", expr("weight / (node_total + neighbour_total)")
    )
    return graphs.communities(_build_nodes(members), normalized_edges).toDF(
        "email", "team_email", "team_size"
    )


def compare_teams_to_units(teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare each member's roster unit with the most common unit in their `detect_teams` team.

    team_unit_share is the fraction of the team's rostered members in that unit. in_team_unit flags
    whether the member is one of them, and is null for people without a unit. For members with
    multiple positions, the one in the team's unit is preferred.
    """
    units = positions.filter("unit IS NOT NULL").select(
        "email", struct("agency_id", "unit").alias("post")
    )
    member_units = materialize(
        teams.join(units.distinct(), "email", "left"), "team-posts"
    )
    rostered = member_units.filter("post IS NOT NULL")
    rostered_counts = rostered.groupBy("team_email").agg(
        count_distinct("email").alias("rostered")
    )
    main_units = (
        rostered.groupBy("team_email", "post")
        .count()
        .groupBy("team_email")
        .agg(
            min_by("post", struct(-col("count"), "post")).alias("team_post"),
            F.max("count").alias("in_unit"),
        )
        .join(rostered_counts, "team_email")
    )
    joined = lookup_join(member_units, main_units, ["team_email"])
    preferred_unit = min_by("post", struct(col("post") != col("team_post"), "post"))
    return (
        joined.groupBy(*teams.columns, "team_post", "in_unit", "rostered")
        .agg(preferred_unit.alias("post"))
        .selectExpr(
            *teams.columns,
            "post.*",
            "team_post.agency_id AS team_agency_id",
            "team_post.unit AS team_unit",
            "in_unit / rostered AS team_unit_share",
            "post = team_post AS in_team_unit",
        )
    )
