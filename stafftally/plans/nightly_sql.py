"""DuckDB reference queries for the jobs in `nightly`."""

from stafftally.plans.common_sql import (
    CREDITS_CTE,
    JUNE_WINDOW,
    MEASURES,
    MERGED_RECORDS_CTES,
    STAFF_CTES,
    credits_cte,
    measure_counts_sql,
    totals_cte,
)

RECORDS_UPSERT = f"WITH {MERGED_RECORDS_CTES} SELECT * FROM merged"

COUNTS_INCREMENTAL_REFRESH = f"""
WITH {MERGED_RECORDS_CTES}, {credits_cte("merged")}
SELECT email, module_no, {measure_counts_sql(window=JUNE_WINDOW)} FROM credits GROUP BY ALL
"""

RECORD_VERSION_HISTORY = """
WITH exported AS (
    SELECT module_no, record_id, reported_by_email, created, modified, exported_at, arrival_id
    FROM nightly_records
    UNION ALL
    SELECT module_no, record_id, reported_by_email, created, modified, TIMESTAMP '2022-06-15', NULL
    FROM module_records),
per_export AS (
    SELECT * FROM exported WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY module_no, record_id, exported_at
        ORDER BY arrival_id DESC NULLS LAST, modified DESC NULLS LAST, created DESC NULLS LAST,
                 reported_by_email DESC NULLS LAST) = 1),
changed AS (
    SELECT * FROM per_export WINDOW w AS (PARTITION BY module_no, record_id ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1
         OR reported_by_email IS DISTINCT FROM lag(reported_by_email) OVER w
         OR created IS DISTINCT FROM lag(created) OVER w
         OR modified IS DISTINCT FROM lag(modified) OVER w)
SELECT module_no, record_id, (row_number() OVER w)::INT AS version_no, reported_by_email, created,
       modified, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY module_no, record_id ORDER BY exported_at)
"""

COUNTS_AS_ISSUED = f"""
WITH runs(run_date) AS (VALUES (DATE '2022-07-01'), (DATE '2022-07-08'), (DATE '2022-07-15')),
winners AS (
    SELECT * FROM runs JOIN nightly_records ON received_at < run_date WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, module_no, record_id
        ORDER BY exported_at DESC, arrival_id DESC) = 1),
merged AS (
    SELECT * FROM winners UNION ALL BY NAME
    SELECT * FROM (FROM runs, module_records)
    ANTI JOIN winners USING (run_date, module_no, record_id))
SELECT run_date, reported_by_email AS email,
       count(*) FILTER (created::DATE BETWEEN {JUNE_WINDOW}) AS own_created,
       count(*) FILTER (modified::DATE BETWEEN {JUNE_WINDOW}) AS own_modified, count(*) AS own_created_ytd
FROM merged WHERE record_id IS NOT NULL AND reported_by_email IS NOT NULL GROUP BY ALL
"""

_TOTAL_DELTAS_SQL = ", ".join(
    f"a.total_{name} - b.total_{name} AS {name}_change" for name in MEASURES
)

REPORT_RESTATEMENT = f"""
WITH {STAFF_CTES}, {MERGED_RECORDS_CTES}, {CREDITS_CTE}, {credits_cte("merged", "later_credits")},
{totals_cte("people", "issued")}, {totals_cte("people", "restated", "later_credits")}
SELECT agency_id, email, {_TOTAL_DELTAS_SQL}, b.zero_entries AS flag_before, a.zero_entries AS flag_after
FROM issued b JOIN restated a USING (agency_id, email)
WHERE {" OR ".join(f"{name}_change != 0" for name in MEASURES)}
"""
