"""Shared SQL fragments for the `*_sql` modules, which define each job's expected output in DuckDB.

The reference queries produce one row per credit and share no logic with the Spark jobs, so tests
can use them as an independent check. They assume a run date of 2022-06-15.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

MAY_WINDOW = "DATE '2022-05-01' AND DATE '2022-06-10'"
JUNE_WINDOW = "DATE '2022-06-01' AND DATE '2022-07-10'"
IN_WINDOW_PREDICATE = f"(created BETWEEN {MAY_WINDOW} OR modified BETWEEN {MAY_WINDOW})"

MODULE_PREFIXES = ("program", "indirect", "coalition", "partnership", "pse", "story")
MEASURES = tuple(
    f"{role}_{event}"
    for role in ("own", "collab")
    for event in ("created", "modified", "created_ytd")
)
TOTALS = ", ".join(f"total_{name}" for name in MEASURES)
ALL_COUNT_COLUMNS = tuple(
    f"{prefix}_{name}" for prefix in ("total", *MODULE_PREFIXES) for name in MEASURES
)
WINDOW_ENTRIES = " + ".join(
    f"total_{name}" for name in MEASURES if not name.endswith("ytd")
)


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def measure_counts_sql(
    prefix: str = "", window: str = MAY_WINDOW, where: str = "true"
) -> str:
    """Return the SQL aggregates for the six measures over `credits`."""
    conditions = (f"created BETWEEN {window}", f"modified BETWEEN {window}", "true") * 2
    return ", ".join(
        f"count(*) FILTER (credit_role = '{name.split('_')[0]}' AND {condition} AND {where}) "
        f"AS {prefix}{name}"
        for name, condition in zip(MEASURES, conditions, strict=True)
    )


def credits_cte(records_table: str, cte_name: str = "credits") -> str:
    """Return a CTE with one row per credit."""
    return f"""{cte_name} AS (
    SELECT reported_by_email AS email, 'own' AS credit_role, module_no, record_id,
           created::DATE AS created, modified::DATE AS modified, reported_by_email AS owner
    FROM {records_table} WHERE record_id IS NOT NULL AND reported_by_email IS NOT NULL
    UNION ALL
    SELECT a.email, 'collab', c.module_no, c.record_id,
           r.created::DATE, r.modified::DATE, r.reported_by_email
    FROM record_collaborators c
    JOIN user_accounts a ON a.full_name IS NOT DISTINCT FROM c.user_name AND a.is_active = 1
    LEFT JOIN {records_table} r ON r.module_no = c.module_no AND r.record_id = c.record_id
    WHERE c.record_id IS NOT NULL AND a.email IS NOT NULL)"""


def totals_cte(
    staff_table: str,
    cte_name: str,
    credits_table: str = "credits",
    window: str = MAY_WINDOW,
) -> str:
    """Return a CTE that adds the six totals and the `zero_entries` flag to each staff row."""
    return f"""{cte_name} AS (
    SELECT * EXCLUDE (row_id), {WINDOW_ENTRIES} = 0 AS zero_entries FROM (
        SELECT s.*, {measure_counts_sql("total_", window)}
        FROM (SELECT *, row_number() OVER () AS row_id FROM {staff_table}) s
        LEFT JOIN {credits_table} c ON c.email = s.email GROUP BY ALL))"""


def scorecard_cte(
    staff_table: str, cte_name: str, identity_columns: str, order_by: str
) -> str:
    """Return a CTE with the full scorecard for `staff_table`, with rows numbered per agency."""
    module_counts = ", ".join(
        measure_counts_sql(f"{prefix}_", where=f"module_no = {module_no}")
        for module_no, prefix in enumerate(MODULE_PREFIXES)
    )
    return f"""{cte_name} AS (
    SELECT agency_id, row_number() OVER (PARTITION BY agency_id ORDER BY {order_by}) AS row_no,
           {identity_columns} {WINDOW_ENTRIES} = 0 AS zero_entries, staff_name, email,
           {", ".join(ALL_COUNT_COLUMNS)}
    FROM (SELECT s.*, {measure_counts_sql("total_")}, {module_counts}
          FROM (SELECT *, row_number() OVER () AS row_id FROM {staff_table}) s
          LEFT JOIN credits c ON c.email = s.email GROUP BY ALL))"""


CREDITS_CTE = credits_cte("module_records")

STAFF_CTES = f"""positions AS (
    SELECT agency_id, unit, job_class, {strip_sql("staff_name")} AS staff_name,
           {strip_sql("email")} AS email
    FROM position_roster
    WHERE email IS NOT NULL AND {strip_sql("staff_name")} NOT IN ('N/A', 'NEW', 'OPEN')),
filled_positions AS (
    SELECT * REPLACE (coalesce(unit, '0') AS unit, coalesce(job_class, '0') AS job_class)
    FROM positions),
persons AS (
    SELECT agency_id, coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan') staff_name,
           {strip_sql("email")} AS email
    FROM person_roster WHERE email IS NOT NULL),
staff AS (
    SELECT agency_id, 'position' AS layout, staff_name, email FROM positions
    UNION ALL SELECT agency_id, 'person', staff_name, email FROM persons),
people AS (SELECT DISTINCT agency_id, email FROM staff)"""

_POSITION_SCORECARD_CTE = scorecard_cte(
    "filled_positions",
    "position_card",
    "unit, job_class,",
    "CASE WHEN regexp_full_match(unit, '[0-9]+') THEN lpad(unit, 400, '0') END NULLS LAST, "
    "unit, staff_name, email, job_class",
)
_PERSON_SCORECARD_CTE = scorecard_cte("persons", "person_card", "", "staff_name, email")
SCORECARD_CTES = (
    f"{STAFF_CTES}, {CREDITS_CTE}, {_POSITION_SCORECARD_CTE}, {_PERSON_SCORECARD_CTE}"
)

BACKFILL_CTES = f"""{STAFF_CTES}, {CREDITS_CTE},
staff_months AS (
    SELECT strftime(m, '%Y-%m') AS report_month, agency_id, email, m::DATE AS first_day,
           (m + INTERVAL 1 MONTH + INTERVAL 9 DAY)::DATE AS last_day
    FROM staff, generate_series(DATE '2021-06-01', DATE '2022-05-01', INTERVAL 1 MONTH) t(m)),
{totals_cte("staff_months", "backfill", window="first_day AND last_day")}"""

MERGED_RECORDS_CTES = """winners AS (
    SELECT module_no, record_id, reported_by_email, created, modified, exported_at, arrival_id
    FROM nightly_records WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY module_no, record_id ORDER BY exported_at DESC, arrival_id DESC) = 1),
merged AS (
    SELECT * FROM winners UNION ALL
    SELECT module_no, record_id, reported_by_email, created, modified, NULL, NULL
    FROM module_records ANTI JOIN winners USING (module_no, record_id))"""

HOME_AGENCIES_CTE = """homes AS (
    SELECT email, min(agency_id) AS agency_id FROM user_accounts
    WHERE agency_id IS NOT NULL GROUP BY email)"""


def connected_components_ctes(nodes_table: str, edges_table: str) -> str:
    """Return recursive CTEs that label each `node` with its component's minimum node and size."""
    return f"""reach(node, root) USING KEY (node) AS (
    SELECT node, node FROM {nodes_table}
    UNION ALL
    SELECT l.b, min(r.root) FROM reach r JOIN {edges_table} l ON l.a = r.node
    JOIN recurring.reach known ON known.node = l.b WHERE r.root < known.root GROUP BY l.b),
components AS (SELECT node, root, count(*) OVER (PARTITION BY root) AS size FROM reach)"""
