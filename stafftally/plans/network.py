"""Graph analytics jobs on the collaboration network."""

from pyspark.sql import DataFrame, SparkSession

from stafftally.operators import collaboration
from stafftally.sources.tables import InputTables
from stafftally.specs import POSITION


def _load_memberships(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return record memberships with emails encoded as numeric IDs, and the ID-to-email lookup."""
    exports, email_lookup = collaboration.encode_emails(
        InputTables(spark, data_dir).exports()
    )
    return collaboration.memberships(exports), email_lookup


def cross_agency_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collaboration by the record owner's agency and the collaborator's agency."""
    exports = InputTables(spark, data_dir).exports(accounts=["agency_id"])
    return collaboration.cross_agency_collaboration(exports)


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who share multiple records, with their Jaccard similarity."""
    memberships, email_lookup = _load_memberships(spark, data_dir)
    pairs = collaboration.find_frequent_pairs(memberships)
    return collaboration.decode_emails(pairs, email_lookup, "email_a", "email_b")


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the mutual collaboration graph to identify isolated people."""
    memberships, email_lookup = _load_memberships(spark, data_dir)
    groups = collaboration.find_mutual_groups(memberships)
    return collaboration.decode_emails(groups, email_lookup, "email", "group_email")


def collaboration_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the owner-to-collaborator graph."""
    memberships, email_lookup = _load_memberships(spark, data_dir)
    return collaboration.decode_emails(
        collaboration.compute_influence(memberships), email_lookup, "email"
    )


def collaboration_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect teams in the collaboration graph and compare them with roster units."""
    positions = InputTables(spark, data_dir).roster(POSITION)
    memberships, email_lookup = _load_memberships(spark, data_dir)
    teams = collaboration.decode_emails(
        collaboration.detect_teams(memberships), email_lookup, "email", "team_email"
    )
    return collaboration.compare_teams_to_units(teams, positions)
