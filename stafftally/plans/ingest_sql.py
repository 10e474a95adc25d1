"""DuckDB reference query for `ingest.untyped_records_load`."""

from stafftally.plans.common_sql import strip_sql


def _parse_date_sql(expr: str) -> str:
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    return rf"""CASE
        WHEN regexp_matches({expr}, '^0000|/0000') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]{time_pattern}:[0-5]\d(Z|[+-]{time_pattern})?)?')
        THEN try_strptime({expr}[:10], '%Y-%m-%d')::DATE
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}( (\d|[01]\d|2[0-3]):[0-5]\d)?')
        THEN try_strptime(split_part({expr}, ' ', 1), '%m/%d/%Y')::DATE END"""


_NORMALIZED_CELLS_SQL = ", ".join(
    f"CASE WHEN {name} NOT IN ('', 'N/A', 'NA', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan') "
    f"THEN {name} END AS {name}"
    for name in ("record_id", "reported_by_email", "created", "modified")
)

UNTYPED_RECORDS_LOAD = rf"""
WITH cells AS (SELECT line_id, module_no, {_NORMALIZED_CELLS_SQL} FROM untyped_records),
bare AS (
    SELECT line_id, module_no, reported_by_email, {strip_sql("record_id")} AS id_text,
           {strip_sql("created")} AS created, {strip_sql("modified")} AS modified FROM cells)
SELECT line_id, module_no,
       CASE WHEN regexp_full_match(id_text, '\d+(\.0)?')
            THEN try_cast(split_part(id_text, '.', 1) AS BIGINT) END AS record_id,
       reported_by_email, {_parse_date_sql("created")} AS created_date, {_parse_date_sql("modified")} AS modified_date,
       CASE WHEN id_text IS NOT NULL AND record_id IS NULL THEN 'record_id'
            WHEN created IS NOT NULL AND created_date IS NULL THEN 'created'
            WHEN modified IS NOT NULL AND modified_date IS NULL THEN 'modified' END AS reject_reason
FROM bare
"""
