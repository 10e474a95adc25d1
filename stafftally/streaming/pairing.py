"""Joins collaborator rows to their records when both arrive as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from stafftally.operators.batch_keys import BatchKeys
from stafftally.operators.credits import filter_with_record_id
from stafftally.operators.relational import salted_lookup_join, union_all
from stafftally.sinks.versioned import AppendTable
from stafftally.sources.tables import REQUIRED_COLUMNS, declared_schema
from stafftally.specs import RECORD_KEY, RECORD_SORT_KEYS
from stafftally.streaming.job import StreamJob, build_idempotent_writer

_JOIN_TABLES = ("record_collaborators", "module_records")
_PAIR_SCHEMA = (
    "module_no bigint, record_id bigint, user_name string, "
    "reported_by_email string, created timestamp_ntz, modified timestamp_ntz"
)


def _join_collaborators_to_records(
    collaborators_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    return salted_lookup_join(
        collaborators_df.drop("version"),
        records_df.drop("version"),
        RECORD_KEY,
        "inner",
    )


@dataclass(frozen=True)
class CollaboratorPairing(StreamJob):
    """Appends each matching pair of collaborator and record rows once, in any arrival order.

    A matching row can arrive arbitrarily late, so no row can be evicted. A stream-stream join
    would hold every row in executor state, with each key on one task. Instead, each side is
    stored in a table sorted by join key, and a micro-batch reads only the records it affects.
    Salted batch joins then spread skewed keys across tasks.
    """

    def _received(
        self, batch_df: DataFrame, version: int, table_name: str
    ) -> AppendTable:
        """Return one join side's state table, with the batch's rows stored as `version`."""
        state_table = self.append_table(
            f"received_{table_name}", declared_schema(table_name)
        )
        if state_table.version() != version:
            side_df = batch_df.filter(col("side") == table_name).select(
                *REQUIRED_COLUMNS[table_name]
            )
            state_table.append(side_df.sortWithinPartitions(*RECORD_SORT_KEYS), version)
        return state_table

    @property
    def _pairs(self) -> AppendTable:
        return self.append_table("pairs", _PAIR_SCHEMA)

    def _store(self, batch_df: DataFrame, version: int) -> None:
        collaborators_table, records_table = (
            self._received(batch_df, version, table_name) for table_name in _JOIN_TABLES
        )
        new_collaborators_df = collaborators_table.read(version, version)
        new_records_df = records_table.read(version, version)
        candidate_records_df = BatchKeys.of(
            new_collaborators_df, *RECORD_SORT_KEYS
        ).narrow(records_table.read(last=version))
        prior_collaborators_df = BatchKeys.of(new_records_df, *RECORD_SORT_KEYS).narrow(
            collaborators_table.read(last=version - 1)
        )
        self._pairs.append(
            _join_collaborators_to_records(
                new_collaborators_df, candidate_records_df
            ).union(
                _join_collaborators_to_records(prior_collaborators_df, new_records_df)
            ),
            version,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        combined_df = union_all(
            self.arrivals(table_name).withColumn("side", lit(table_name))
            for table_name in _JOIN_TABLES
        )
        return {
            "pairs": build_idempotent_writer(
                filter_with_record_id(combined_df), self._pairs, self._store
            )
        }

    def result(self) -> DataFrame:
        return self._pairs.read().drop("version")
