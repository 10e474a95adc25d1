"""DuckDB reference queries for the jobs in `insights` that have exact expected results."""

from stafftally.plans.common_sql import (
    BACKFILL_CTES,
    CREDITS_CTE,
    HOME_AGENCIES_CTE,
    MAY_WINDOW,
    MEASURES,
    STAFF_CTES,
    IN_WINDOW_PREDICATE,
    totals_cte,
)

ZERO_ENTRY_STAFF = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}
SELECT agency_id, email, count(credit_role) AS all_credits,
       greatest(max(created) FILTER (created < DATE '2022-05-01'),
                max(modified) FILTER (modified < DATE '2022-05-01')) AS last_active,
       (DATE '2022-06-15' - last_active)::INT AS idle_days
FROM people LEFT JOIN credits USING (email)
GROUP BY agency_id, email HAVING count(*) FILTER {IN_WINDOW_PREDICATE} = 0
"""

ZERO_ENTRY_STREAKS = f"""
WITH {BACKFILL_CTES},
idle AS (
    SELECT *, date_diff('month', DATE '2021-01-01', first_day)
              - row_number() OVER (PARTITION BY agency_id, email ORDER BY first_day) AS streak
    FROM (SELECT DISTINCT agency_id, email, report_month, first_day
          FROM backfill WHERE zero_entries))
SELECT agency_id, email, min(report_month) AS first_month, max(report_month) AS last_month,
       count(*)::INT AS month_count, max(report_month) = '2022-05' AS ongoing
FROM idle GROUP BY agency_id, email, streak HAVING count(*) >= 3
"""

GRACE_DAY_SENSITIVITY = f"""
WITH {STAFF_CTES}, {CREDITS_CTE},
per_person AS (
    SELECT agency_id, email, days::INT AS grace_days, count(*) FILTER (
        created BETWEEN DATE '2022-05-01' AND DATE '2022-05-31' + days::INT
        OR modified BETWEEN DATE '2022-05-01' AND DATE '2022-05-31' + days::INT) AS n
    FROM people LEFT JOIN credits USING (email) CROSS JOIN range(15) t(days) GROUP BY ALL)
SELECT agency_id, grace_days, count(*) AS staff_count, sum(n)::BIGINT AS window_credits,
       count(*) FILTER (n = 0) AS flagged_count
FROM per_person GROUP BY ALL
"""

WINDOW_CREDIT_DETAIL = f"""
WITH {STAFF_CTES},
credited AS (
    SELECT reported_by_email AS email, 'own' AS credit_role, * FROM module_records
    UNION ALL
    SELECT a.email, 'collab', r.* FROM module_records r
    JOIN record_collaborators c ON c.module_no = r.module_no AND c.record_id = r.record_id
    JOIN user_accounts a ON a.full_name IS NOT DISTINCT FROM c.user_name AND a.is_active = 1)
SELECT agency_id, email, credit_role, module_no, record_id, title,
       coalesce(created::DATE BETWEEN {MAY_WINDOW}, false) AS created_in_window,
       coalesce(modified::DATE BETWEEN {MAY_WINDOW}, false) AS modified_in_window
FROM credited JOIN people USING (email)
WHERE record_id IS NOT NULL AND (created_in_window OR modified_in_window)
"""

_SUMMED_TOTALS = ", ".join(
    f"sum(total_{name})::BIGINT AS total_{name}" for name in MEASURES
)

UNIT_ROLLUP = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}, {totals_cte("filled_positions", "card")}
SELECT (3 - grouping(agency_id) - grouping(unit) - grouping(job_class))::INT AS depth_no,
       agency_id, unit, job_class, count(*) AS staff_rows,
       count(*) FILTER (zero_entries) AS flagged_rows, {_SUMMED_TOTALS}
FROM card GROUP BY ROLLUP (agency_id, unit, job_class) HAVING count(*) > 0
"""

TOP_CONTRIBUTORS = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}
SELECT agency_id, module_no, row_number() OVER (
           PARTITION BY agency_id, module_no ORDER BY count(*) DESC, email)::INT AS place_no,
       email, count(*) AS window_credits
FROM people JOIN credits USING (email) WHERE {IN_WINDOW_PREDICATE}
GROUP BY agency_id, module_no, email QUALIFY place_no <= 3
"""

JOB_CLASS_STANDING = f"""
WITH {STAFF_CTES}, {CREDITS_CTE},
scored AS (
    SELECT job_class, agency_id, email, count(*) FILTER {IN_WINDOW_PREDICATE} AS window_credits
    FROM (SELECT DISTINCT job_class, agency_id, email FROM filled_positions)
    LEFT JOIN credits USING (email) GROUP BY ALL)
SELECT *, count(*) OVER peers AS peer_count, median(window_credits) OVER peers AS peer_median,
       (rank() OVER (peers ORDER BY window_credits) - 1) / count(*) OVER peers AS share_below
FROM scored WINDOW peers AS (PARTITION BY job_class)
"""

RUNNING_YEAR_TO_DATE = """
SELECT reported_by_email AS email, m::DATE AS month_start,
       count(*) FILTER (month = m) AS created_records,
       created_records - count(*) FILTER (month = m - INTERVAL 1 MONTH) AS month_change,
       count(*) FILTER (month BETWEEN date_trunc('year', m) AND m) AS year_to_date
FROM (SELECT *, date_trunc('month', created) AS month FROM module_records),
     generate_series(DATE '2021-06-01', DATE '2022-05-01', INTERVAL 1 MONTH) t(m)
WHERE record_id IS NOT NULL AND reported_by_email IS NOT NULL AND created IS NOT NULL
GROUP BY reported_by_email, m
"""

STARTER_COHORT_RETENTION = """
WITH starters AS (
    SELECT email, date_trunc('month', min(created))::DATE AS cohort_month FROM user_accounts
    WHERE email IS NOT NULL GROUP BY email),
followed AS (
    SELECT cohort_month, n::INT AS months_since, EXISTS (
        SELECT 1 FROM module_records WHERE reported_by_email = email AND record_id IS NOT NULL
        AND date_diff('month', cohort_month, created) = n) AS active
    FROM starters, range(12) t(n)
    WHERE cohort_month >= DATE '2021-06-01' AND cohort_month + to_months(n) <= DATE '2022-05-01')
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (active) AS active_people, active_people / cohort_size AS active_share
FROM followed GROUP BY cohort_month, months_since
"""

AGENCY_VOLUME_FORECAST = f"""
WITH {HOME_AGENCIES_CTE},
series AS (
    SELECT agency_id, x, count(*) FILTER (date_diff('month', DATE '2021-06-01', created) = x) AS y
    FROM module_records JOIN homes ON email = reported_by_email, range(12) t(x)
    WHERE record_id IS NOT NULL GROUP BY agency_id, x)
SELECT agency_id, (sum(y) FILTER (x < 11))::BIGINT AS history_records,
       regr_slope(y, x) FILTER (x < 11) AS slope, regr_intercept(y, x) FILTER (x < 11) AS intercept,
       greatest(intercept + 11 * slope, 0) AS forecast, max(y) FILTER (x = 11) AS actual_records
FROM series GROUP BY agency_id HAVING history_records > 0
"""

HEAVY_COLLABORATORS = """
SELECT module_no, user_name, (sum(count(*)) OVER (PARTITION BY module_no))::BIGINT AS module_rows,
       count(*) AS estimated_rows
FROM record_collaborators WHERE user_name IS NOT NULL
GROUP BY module_no, user_name QUALIFY estimated_rows * 1000 >= module_rows
"""
