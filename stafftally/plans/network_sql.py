"""DuckDB reference queries for the jobs in `network` that have exact expected results."""

from stafftally.plans.common_sql import (
    CREDITS_CTE,
    HOME_AGENCIES_CTE,
    connected_components_ctes,
)

CROSS_AGENCY_COLLABORATION = f"""
WITH {CREDITS_CTE}, {HOME_AGENCIES_CTE}
SELECT o.agency_id AS owner_agency_id, h.agency_id AS collab_agency_id, count(*) AS credits,
       count(DISTINCT [module_no, record_id]) AS record_count,
       count(DISTINCT c.email) AS people_count
FROM credits c JOIN homes o ON o.email = c.owner JOIN homes h ON h.email = c.email
WHERE credit_role = 'collab' GROUP BY ALL
"""

COLLABORATION_PAIRS = f"""
WITH {CREDITS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS records
    FROM (SELECT DISTINCT email, module_no, record_id FROM credits))
SELECT a.email AS email_a, b.email AS email_b, count(*) AS shared_records,
       count(*) / (a.records + b.records - count(*)) AS overlap
FROM members a JOIN members b USING (module_no, record_id) WHERE a.email < b.email
GROUP BY a.email, b.email, a.records, b.records HAVING count(*) >= 2
"""

_NETWORK_CTES = f"""{CREDITS_CTE},
nodes AS (SELECT DISTINCT email AS node FROM credits),
listings AS (
    SELECT owner AS a, email AS b, count(DISTINCT [module_no, record_id]) AS weight FROM credits
    WHERE credit_role = 'collab' AND owner != email GROUP BY ALL)"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_NETWORK_CTES},
links AS (SELECT a, b FROM listings INTERSECT SELECT b, a FROM listings),
{connected_components_ctes("nodes", "links")}
SELECT node AS email, (SELECT count(*) FROM links WHERE a = node) AS link_count,
       root AS group_email, size AS group_size
FROM components
"""

COLLABORATION_INFLUENCE = f"""
WITH RECURSIVE {_NETWORK_CTES},
shares AS (SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share FROM listings),
ranks(step, node, score) AS (
    SELECT 0, node, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, node, 0.85 * coalesce(inflow, 0)
           + (0.15 + 0.85 * sum(if(node IN (SELECT a FROM listings), 0, score)) OVER ())
             / count(*) OVER ()
    FROM ranks LEFT JOIN (
        SELECT b, sum(score * share) AS inflow FROM shares JOIN ranks ON a = node GROUP BY b
    ) ON b = node
    WHERE step < 20)
SELECT node AS email, (SELECT count(*) FROM listings WHERE b = node) AS listed_by,
       score AS influence
FROM ranks WHERE step = 20
"""
