"""DuckDB SQL reference queries for the output of the jobs in `publishing`."""

from stafftally.plans.audits_sql import DELIVERY_GAPS
from stafftally.plans.common_sql import (
    ALL_COUNT_COLUMNS,
    BACKFILL_CTES,
    CREDITS_CTE,
    SCORECARD_CTES,
    STAFF_CTES,
    TOTALS,
    WINDOW_ENTRIES,
    strip_sql,
    totals_cte,
)

_COUNT_SUM = " + ".join(ALL_COUNT_COLUMNS)

MONTHLY_RUN = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}, {totals_cte("staff", "card")}
SELECT '2022-05' AS report_month, * FROM card
"""

DELIVERY_MANIFEST = f"""
WITH lists AS (
    SELECT *, 'to' AS recipient_kind, string_split(send_to, ',') AS pieces FROM report_routes
    UNION ALL SELECT *, 'cc', string_split(cc, ',') FROM report_routes),
pieces AS (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lists)
SELECT agency_id,
       row_number() OVER (PARTITION BY agency_id ORDER BY recipient_kind DESC, place)::INT
           AS recipient_no,
       recipient_kind, {strip_sql("piece")} AS recipient, send_from,
       agency_name || ' Staff Entries 2022-05' AS subject,
       subject || ' attached.' AS body, subject || '.xlsx' AS attachment_name
FROM pieces WHERE {strip_sql("piece")} != ''
"""

SCORECARD_BACKFILL = f"""
WITH {BACKFILL_CTES} SELECT report_month, agency_id, email, {TOTALS}, zero_entries FROM backfill
"""

PUBLISH_RECENT_MONTHS = f"""
WITH {BACKFILL_CTES}
SELECT report_month, agency_id, count(*) AS staff_rows,
       count(*) FILTER (zero_entries) AS flagged_rows,
       sum({WINDOW_ENTRIES})::BIGINT AS window_entries,
       (agency_id IN (SELECT agency_id FROM report_routes))::BIGINT AS queued_mails
FROM backfill WHERE report_month >= '2022-03' GROUP BY report_month, agency_id
"""

SCORECARD_CSV_EXPORT = f"""
WITH {SCORECARD_CTES}
SELECT agency_id, row_no AS line_no, unit, job_class, zero_entries, staff_name, email,
       {_COUNT_SUM} AS count_sum
FROM position_card
"""

SCORECARD_WORKBOOK_EXPORT = f"""
WITH {SCORECARD_CTES},
cards AS (
    SELECT 'position' AS layout, 47 AS column_count, 5 AS frozen_columns, 'A1:AU1' filter_range, *
    FROM position_card
    UNION ALL BY NAME
    SELECT 'person' AS layout, 45 AS column_count, 3 AS frozen_columns, 'A1:AS1' filter_range, *
    FROM person_card)
SELECT agency_id, layout, agency_name || ' Staff Entries 2022-05.xlsx' AS file_name,
       column_count, frozen_columns, filter_range, count(*) AS data_rows,
       count(*) FILTER (zero_entries) AS flagged_rows, sum({_COUNT_SUM})::BIGINT AS count_sum,
       arg_min(staff_name, row_no) AS top_name, arg_max(staff_name, row_no) AS bottom_name
FROM cards JOIN report_routes USING (agency_id) GROUP BY ALL
"""

MULTI_MONTH_WORKBOOK_EXPORT = f"""
WITH {BACKFILL_CTES}
SELECT agency_id, (date_diff('month', DATE '2021-06-01', first_day) + 1)::INT AS sheet_no,
       report_month AS sheet_name, count(*) AS data_rows,
       count(*) FILTER (zero_entries) AS flagged_rows,
       sum({TOTALS.replace(",", " +")})::BIGINT AS count_sum, max(email) AS bottom_email
FROM backfill GROUP BY ALL
"""

# The outbox without attachment_path, which is only known at runtime.
QUEUED_AGENCY_MAILS = f"""
SELECT agency_id, layout, manifest.* EXCLUDE (agency_id),
       column_count, data_rows, flagged_rows, count_sum
FROM ({SCORECARD_WORKBOOK_EXPORT}) JOIN ({DELIVERY_MANIFEST}) manifest USING (agency_id)
ANTI JOIN ({DELIVERY_GAPS}) USING (agency_id)
"""
