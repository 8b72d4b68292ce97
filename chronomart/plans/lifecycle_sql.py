"""Reference SQL (DuckDB dialect) for the developments of customers and domains, used in tests.

The queries expand every customer or domain for every month, which is simple and slow.
"""

from __future__ import annotations

from chronomart.plans.models_sql import CUSTOMER_VERSIONS_CTES, OPEN

FREE_TO_PAID_CONVERSION_SQL = CUSTOMER_VERSIONS_CTES + """,
starts AS (
    SELECT v.*, MIN(dw_valid_from) OVER (PARTITION BY customer_id) AS first_dt,
           customer_plan NOT IN ('Free Premium', 'Unknown') AS paid
    FROM customer_versions v),
starters AS (
    SELECT customer_id, first_dt, MIN(CASE WHEN paid THEN dw_valid_from END) AS paid_dt
    FROM starts
    GROUP BY customer_id, first_dt
    HAVING BOOL_OR(customer_plan = 'Free Premium' AND dw_valid_from = first_dt)
       AND NOT BOOL_OR(paid AND dw_valid_from = first_dt))
SELECT CAST(date_trunc('month', first_dt) AS DATE) AS start_month_dt,
       COUNT(*) AS free_starters, COUNT(paid_dt) AS converted,
       COUNT(paid_dt) / COUNT(*) AS conversion_share,
       CAST(MEDIAN(paid_dt - first_dt) AS DOUBLE) AS median_days
FROM starters GROUP BY 1"""

CUSTOMER_RETENTION_COHORTS_SQL = CUSTOMER_VERSIONS_CTES + f""",
customers AS (
    SELECT customer_id, CAST(date_trunc('month', customer_created_ts) AS DATE) AS cohort_month_dt,
           CASE WHEN dw_valid_to <> {OPEN} THEN dw_valid_to END AS left_dt
    FROM customer_versions WHERE is_current = 1 AND customer_created_ts IS NOT NULL),
last_month AS (
    SELECT date_trunc('month', MAX(d)) AS last_dt
    FROM (SELECT dw_valid_from AS d FROM customer_versions UNION ALL SELECT dw_valid_to FROM customer_versions)
    WHERE d <> {OPEN}),
months AS (
    SELECT CAST(n AS INTEGER) AS months_since FROM range(0, 12000) r(n))
SELECT cohort_month_dt, months_since, COUNT(*) AS cohort_customers,
       COUNT(*) FILTER (left_dt IS NULL OR left_dt > last_day(cohort_month_dt + to_months(months_since)))
           AS retained_customers,
       COUNT(*) FILTER (left_dt IS NULL OR left_dt > last_day(cohort_month_dt + to_months(months_since)))
           / COUNT(*) AS retained_share
FROM customers, last_month, months
WHERE months_since < date_diff('month', cohort_month_dt, last_dt)
GROUP BY 1, 2"""

DOMAIN_SIZE_MOVEMENTS_SQL = f"""WITH permanent AS (
    SELECT DISTINCT * FROM domain_versions WHERE is_temp_domains = 0),
dates AS (
    SELECT dw_valid_from AS d FROM permanent UNION ALL SELECT dw_valid_to FROM permanent),
month_ends AS (
    SELECT last_day(CAST(m AS DATE)) AS snapshot_dt
    FROM (SELECT unnest(generate_series(
              date_trunc('month', (SELECT MIN(dw_valid_from) FROM permanent)) - INTERVAL 1 MONTH,
              date_trunc('month', (SELECT MAX(d) FROM dates WHERE d <> {OPEN})) - INTERVAL 1 MONTH,
              INTERVAL 1 MONTH)) AS m)),
live AS (
    SELECT snapshot_dt, domain_id, full_subpage_count AS pages
    FROM month_ends JOIN permanent ON dw_valid_from <= snapshot_dt AND snapshot_dt < dw_valid_to
    QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshot_dt, domain_id
                               ORDER BY dw_valid_from DESC, dw_valid_to DESC, full_subpage_count DESC NULLS LAST) = 1),
states AS (
    SELECT snapshot_dt, domain_id, COALESCE(pages, 0) AS pages,
           CASE WHEN l.domain_id IS NULL THEN 'none' WHEN pages <= 500 THEN 'S' WHEN pages <= 5000 THEN 'M'
                WHEN pages > 5000 THEN 'L' ELSE 'unsized' END AS size
    FROM live l),
pairs AS (
    SELECT COALESCE(n.snapshot_dt, last_day(p.snapshot_dt + INTERVAL 1 DAY)) AS snapshot_dt,
           COALESCE(p.size, 'none') AS from_size, COALESCE(n.size, 'none') AS to_size,
           COALESCE(n.pages, 0) - COALESCE(p.pages, 0) AS change
    FROM states n FULL JOIN states p
      ON p.domain_id = n.domain_id AND n.snapshot_dt = last_day(p.snapshot_dt + INTERVAL 1 DAY))
SELECT snapshot_dt, from_size, to_size, COUNT(*) AS domains, CAST(SUM(change) AS BIGINT) AS subpages_change
FROM pairs WHERE snapshot_dt <= (SELECT MAX(snapshot_dt) FROM month_ends)
GROUP BY ALL"""
