"""DuckDB reference queries for the jobs in `audits`."""

from stafftally.plans.common_sql import (
    CREDITS_CTE,
    WHITESPACE_PATTERN,
    STAFF_CTES,
    IN_WINDOW_PREDICATE,
    connected_components_ctes,
    strip_sql,
)


def _normalize_text_sql(expr: str) -> str:
    return f"regexp_replace({strip_sql(f'lower(nfc_normalize({expr}))')}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def _column_profile_sql(
    column: str, is_text: bool = False, is_time: bool = False
) -> str:
    text_expr, time_expr = (
        column if enabled else "NULL" for enabled in (is_text, is_time)
    )
    padded_count = (
        f"count(*) FILTER ({column} != {strip_sql(column)})"
        if is_text
        else "NULL::BIGINT"
    )
    return f"""
    SELECT module_no, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {padded_count} AS padded_count, max(length({text_expr}::TEXT))::INT AS max_length,
           min({time_expr}::TIMESTAMP) AS earliest, max({time_expr}::TIMESTAMP) AS latest
    FROM module_records GROUP BY module_no"""


RECORD_ROW_VALIDATION = """
SELECT * FROM (
    SELECT module_no, record_id, reported_by_email, created, modified, list_filter([
        if(record_id IS NULL, 'no_id', NULL),
        if(count(record_id) OVER (PARTITION BY module_no, record_id) > 1, 'repeated_key', NULL),
        if(reported_by_email IS NULL, 'no_owner', NULL),
        if(reported_by_email IS NOT NULL AND known.email IS NULL, 'unknown_owner', NULL),
        if(created IS NULL, 'no_created', NULL),
        if(modified IS NULL, 'no_modified', NULL),
        if(modified < created, 'modified_before_created', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM module_records
    LEFT JOIN (SELECT DISTINCT email FROM user_accounts) known ON known.email = reported_by_email)
WHERE len(faults) > 0
"""

EXPORT_COLUMN_PROFILE = " UNION ALL ".join(
    [
        _column_profile_sql("record_id"),
        *(
            _column_profile_sql(name, is_text=True)
            for name in ("reported_by_email", "title", "notes")
        ),
        *(_column_profile_sql(name, is_time=True) for name in ("created", "modified")),
    ]
)

REPEATED_RECORD_KEYS = """
SELECT *, (row_count - 1) * (1 + collaborator_rows) AS surplus_rows FROM (
    SELECT module_no, record_id, count(*) AS row_count,
           count(DISTINCT row(reported_by_email, created, modified)) AS version_count,
           count(DISTINCT reported_by_email) AS owner_count,
           (SELECT count(*) FROM record_collaborators c
            WHERE c.module_no = r.module_no AND c.record_id = r.record_id) AS collaborator_rows
    FROM module_records r WHERE record_id IS NOT NULL
    GROUP BY module_no, record_id HAVING count(*) > 1)
"""

DOUBLE_ENTERED_RECORDS = f"""
SELECT module_no, reported_by_email AS email, created::DATE AS created_date,
       lower({strip_sql("title")}) AS title_key, count(DISTINCT record_id) AS record_count,
       list_sort(list(DISTINCT record_id)) AS record_ids
FROM module_records
WHERE record_id IS NOT NULL AND email IS NOT NULL AND created IS NOT NULL AND title_key != ''
GROUP BY ALL HAVING record_count > 1
"""

ORPHAN_COLLABORATORS = """
SELECT module_no, record_id, count(*) AS collaborator_rows, count(DISTINCT user_name) AS name_count,
       (SELECT min(received_at) FROM nightly_records n
        WHERE n.module_no = c.module_no AND n.record_id = c.record_id) AS first_received
FROM record_collaborators c ANTI JOIN module_records USING (module_no, record_id)
WHERE record_id IS NOT NULL GROUP BY module_no, record_id
"""

ROSTER_VACANCIES = f"""
SELECT agency_id, unit, count(*) AS position_rows, count(*) FILTER (vacant) AS vacant_rows,
       count(*) FILTER (NOT vacant AND email IS NULL) AS no_email_rows,
       count(*) FILTER (NOT vacant AND email IS NOT NULL) AS kept_rows,
       vacant_rows / position_rows AS vacancy_rate
FROM (SELECT *, coalesce({strip_sql("staff_name")} IN ('N/A', 'NEW', 'OPEN'), true) AS vacant
      FROM position_roster)
GROUP BY agency_id, unit
"""

ROSTER_DIRECTORY_RECONCILIATION = f"""
WITH {STAFF_CTES},
listed AS (
    SELECT lower(email) AS email_key, count(*) AS n, count(DISTINCT agency_id) AS agencies
    FROM staff GROUP BY ALL),
logins AS (
    SELECT lower({strip_sql("email")}) AS email_key, count(*) AS n,
           count(*) FILTER (is_active = 1) AS active
    FROM user_accounts GROUP BY ALL)
SELECT email_key, coalesce(listed.n, 0) AS staff_rows, coalesce(agencies, 0) AS agency_count,
       coalesce(logins.n, 0) AS account_rows, coalesce(active, 0) AS active_rows,
       CASE WHEN staff_rows = 0 THEN if(active_rows > 0, 'not_on_roster', 'closed')
            WHEN active_rows > 0 THEN 'ok'
            ELSE if(account_rows > 0, 'inactive_account', 'no_account') END AS finding
FROM listed FULL JOIN logins USING (email_key) WHERE email_key != ''
"""

CREDIT_RECONCILIATION = f"""
WITH {STAFF_CTES}, {CREDITS_CTE},
source AS (
    SELECT module_no, 'own' AS credit_role, record_id, reported_by_email IS NOT NULL AS has_email
    FROM module_records
    UNION ALL
    SELECT module_no, 'collab', record_id, EXISTS (
        SELECT 1 FROM user_accounts
        WHERE full_name IS NOT DISTINCT FROM user_name AND is_active = 1 AND email IS NOT NULL)
    FROM record_collaborators),
earned AS (
    SELECT module_no, credit_role, count(*) AS total,
           count(*) FILTER (email IN (SELECT email FROM staff)) AS rostered
    FROM credits GROUP BY module_no, credit_role)
SELECT module_no, credit_role, count(*) AS source_rows,
       count(*) - count(record_id) AS null_id_rows,
       count(record_id) FILTER (NOT has_email) AS no_email_rows,
       count(record_id) FILTER (has_email) AS credited_rows,
       coalesce(max(total), 0) AS credits, coalesce(max(rostered), 0) AS rostered_credits
FROM source LEFT JOIN earned USING (module_no, credit_role) GROUP BY module_no, credit_role
"""

OFF_ROSTER_ACTIVITY = f"""
WITH {STAFF_CTES}, {CREDITS_CTE}
SELECT email, count(*) FILTER (credit_role = 'own') AS own_credits,
       count(*) FILTER (credit_role = 'collab') AS collab_credits,
       count(*) FILTER {IN_WINDOW_PREDICATE} AS window_credits,
       lower({strip_sql("email")}) IN (SELECT lower(email) FROM staff) AS near_match
FROM credits ANTI JOIN staff USING (email) GROUP BY email
"""

DISTINCT_RECORD_COUNTS = f"""
WITH {CREDITS_CTE}
SELECT email, count(*) AS credits,
       count(DISTINCT record) FILTER (credit_role = 'own') AS owned_records,
       count(DISTINCT record) FILTER (credit_role = 'collab') AS collab_records,
       owned_records + collab_records - count(DISTINCT record) AS both_records,
       count(DISTINCT record) AS all_records,
       count(DISTINCT record) FILTER {IN_WINDOW_PREDICATE} AS window_records
FROM (SELECT *, [module_no, record_id] AS record FROM credits) GROUP BY email
"""

UNMATCHED_COLLABORATOR_NAMES = """
WITH names AS (
    SELECT user_name, count(*) AS collaborator_rows,
           count(DISTINCT [module_no, record_id]) FILTER (record_id IS NOT NULL) AS record_count
    FROM record_collaborators GROUP BY user_name)
SELECT user_name,
       CASE WHEN count(found) = 0 THEN 'unknown'
            WHEN count(*) FILTER (is_active = 1) = 0 THEN 'inactive' ELSE 'no_email' END AS reason,
       collaborator_rows, record_count
FROM names
LEFT JOIN (SELECT *, 1 AS found FROM user_accounts) ON full_name IS NOT DISTINCT FROM user_name
GROUP BY user_name, collaborator_rows, record_count HAVING count(email) FILTER (is_active = 1) = 0
"""

NAMESAKE_CREDITS = """
SELECT *, collaborator_rows * (account_rows - 1) AS surplus_matches FROM (
    SELECT full_name, count(*) AS account_rows, list_sort(list(DISTINCT email)) AS emails,
           (SELECT count(record_id) FROM record_collaborators
            WHERE user_name IS NOT DISTINCT FROM full_name) AS collaborator_rows
    FROM user_accounts WHERE is_active = 1 AND email IS NOT NULL
    GROUP BY full_name HAVING count(*) > 1)
"""

LENIENT_MATCH_GAIN = f"""
WITH {STAFF_CTES}, {CREDITS_CTE},
timely AS (
    SELECT * FROM (SELECT * REPLACE (created::DATE AS created, modified::DATE AS modified)
                   FROM module_records)
    WHERE record_id IS NOT NULL AND {IN_WINDOW_PREDICATE}),
lenient AS (
    SELECT {_normalize_text_sql("reported_by_email")} AS email FROM timely
    UNION ALL
    SELECT {_normalize_text_sql("a.email")} FROM record_collaborators JOIN timely USING (module_no, record_id)
    JOIN user_accounts a
      ON is_active = 1 AND {_normalize_text_sql("full_name")} IS NOT DISTINCT FROM {_normalize_text_sql("user_name")})
SELECT *, exact_credits = 0 AND lenient_credits > 0 AS wrongly_flagged FROM (
    SELECT agency_id, email,
           (SELECT count(*) FROM credits c WHERE c.email = p.email AND {IN_WINDOW_PREDICATE}) AS exact_credits,
           (SELECT count(*) FROM lenient l WHERE l.email = {_normalize_text_sql("p.email")}) lenient_credits
    FROM people p)
"""

DELIVERY_GAPS = f"""
WITH {STAFF_CTES}
SELECT agency_id, agency_name, count(email) AS staff_rows,
       CASE WHEN agency_name IS NULL THEN 'no_route'
            WHEN count(email) = 0 THEN 'no_report'
            WHEN regexp_full_match(concat(send_to, cc), '(,|{WHITESPACE_PATTERN})*') THEN 'no_recipient'
            WHEN regexp_full_match(concat(send_from), '(,|{WHITESPACE_PATTERN})*') THEN 'no_sender' END AS gap
FROM report_routes FULL JOIN staff USING (agency_id)
GROUP BY agency_id, agency_name, send_from, send_to, cc HAVING gap IS NOT NULL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE named AS (
    SELECT agency_id, email, full_name AS name FROM user_accounts
    UNION ALL SELECT agency_id, email, staff_name FROM position_roster
    UNION ALL SELECT agency_id, email, first_name || ' ' || last_name FROM person_roster),
seen AS (
    SELECT agency_id, lower({strip_sql("email")}) AS node, list_sort(list_filter(
        regexp_split_to_array(lower(name), ',|{WHITESPACE_PATTERN}'), lambda word: word != '')) AS words
    FROM named WHERE node != ''),
nodes AS (SELECT DISTINCT node FROM seen),
links AS (
    SELECT DISTINCT x.node AS a, y.node AS b FROM seen x JOIN seen y USING (agency_id, words)
    WHERE len(words) >= 2),
{connected_components_ctes("nodes", "links")}
SELECT node AS email_key, root AS cluster_email, size AS cluster_size FROM components
"""
