"""DuckDB SQL reference queries for the output of the jobs in `reports`."""

from stafftally.plans.common_sql import (
    ALL_COUNT_COLUMNS,
    CREDITS_CTE,
    MAY_WINDOW,
    MODULE_PREFIXES,
    SCORECARD_CTES,
    STAFF_CTES,
    measure_counts_sql,
    strip_sql,
    totals_cte,
)

CLEAN_POSITION_ROSTER = f"WITH {STAFF_CTES} SELECT * FROM positions"

CLEAN_PERSON_ROSTER = f"WITH {STAFF_CTES} SELECT * FROM persons"

RESOLVE_COLLABORATORS = """
SELECT c.module_no, c.record_id, c.user_name, a.email,
       r.created::DATE AS created_date, r.modified::DATE AS modified_date
FROM record_collaborators c
LEFT JOIN (SELECT * FROM user_accounts WHERE is_active = 1) a
       ON a.full_name IS NOT DISTINCT FROM c.user_name
LEFT JOIN module_records r ON r.module_no = c.module_no AND r.record_id = c.record_id
"""

ACTIVITY_COUNTS = f"""
WITH {CREDITS_CTE} SELECT email, module_no, {measure_counts_sql()} FROM credits GROUP BY ALL
"""

POSITION_SCORECARD = f"WITH {SCORECARD_CTES} SELECT * FROM position_card"

PERSON_SCORECARD = f"WITH {SCORECARD_CTES} SELECT * FROM person_card"

DIRECTORY_SCORECARD = f"""
WITH {CREDITS_CTE},
directory AS (
    SELECT agency_id, full_name AS staff_name, {strip_sql("email")} AS email
    FROM user_accounts WHERE is_active = 1 AND email IS NOT NULL),
{totals_cte("directory", "card")}
SELECT * FROM card
"""

_HEADER_SUFFIXES_CTE = """suffixes(measure_no, suffix) AS (VALUES
    (1, 'Created May-2022'), (2, 'Modified May-2022'), (3, 'Created YTD'),
    (4, 'Collaborated Created May-2022'), (5, 'Collaborated Modified May-2022'),
    (6, 'Collaborated Created YTD'))"""

ROSTER_COVERAGE = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}, {_HEADER_SUFFIXES_CTE}
SELECT agency_id, p.email, m.module_no, measure_no, module_label || ' ' || suffix AS measure_label,
       count(*) FILTER (
           credit_role = if(measure_no <= 3, 'own', 'collab')
           AND CASE measure_no % 3 WHEN 1 THEN created BETWEEN {MAY_WINDOW}
                                   WHEN 2 THEN modified BETWEEN {MAY_WINDOW} ELSE true END) AS entry_count
FROM people p CROSS JOIN module_catalog m CROSS JOIN suffixes
LEFT JOIN credits c ON c.email = p.email AND c.module_no = m.module_no
GROUP BY ALL
"""

_COUNT_CELLS = ", ".join(f"{name}::TEXT" for name in ALL_COUNT_COLUMNS)

COLUMN_WIDTHS = f"""
WITH {SCORECARD_CTES}, {_HEADER_SUFFIXES_CTE},
blocks AS (SELECT module_no, module_label FROM module_catalog UNION ALL SELECT -1, 'Total Entries'),
count_headers AS (
    SELECT list(module_label || ' ' || suffix ORDER BY module_no, measure_no) AS texts
    FROM blocks, suffixes),
lines AS (
    SELECT agency_id, 'position' AS layout,
           ['Unit #', 'Job Class', '0 Entries', 'Name', 'email'] || texts AS headers,
           [unit, job_class, zero_entries::TEXT, staff_name, email, {_COUNT_CELLS}] AS cells
    FROM position_card, count_headers
    UNION ALL
    SELECT agency_id, 'person', ['0 Entries', 'Name', 'Email'] || texts,
           [zero_entries::TEXT, staff_name, email, {_COUNT_CELLS}]
    FROM person_card, count_headers)
SELECT agency_id, layout, column_no::INT AS column_no, header_text,
       (1 + max(greatest(length(cell), length(header_text))))::INT AS column_width
FROM (SELECT agency_id, layout, generate_subscripts(headers, 1) AS column_no,
             unnest(headers) AS header_text, unnest(cells) AS cell FROM lines)
GROUP BY ALL
"""

REPORTING_PERIODS = """
WITH runs AS (
    SELECT DISTINCT created::DATE AS run_date,
           (date_trunc('month', created) - INTERVAL 1 MONTH)::DATE AS report_month,
           date_trunc('month', created)::DATE + 9 AS window_end
    FROM module_records WHERE created IS NOT NULL)
SELECT run_date, report_month, strftime(report_month, '%Y-%m') AS month_key,
       strftime(report_month, '%b-%Y') AS month_label, report_month AS window_start, window_end,
       run_date > window_end AS window_closed,
       (SELECT count(record_id) FROM module_records
        WHERE created::DATE BETWEEN report_month AND window_end) AS window_records
FROM runs
"""

_MODULE_COUNTS_SQL = ", ".join(
    f"nullif(count(*) FILTER (module_no = {module_no}), 0) AS {prefix}_records"
    for module_no, prefix in enumerate(MODULE_PREFIXES)
)

MODULE_TABLES_SIDE_BY_SIDE = f"""
SELECT reported_by_email AS email, date_trunc('month', created)::DATE AS created_month,
       {_MODULE_COUNTS_SQL}, count(*) AS total_records
FROM module_records WHERE record_id IS NOT NULL AND module_no BETWEEN 0 AND 5 GROUP BY ALL
"""
