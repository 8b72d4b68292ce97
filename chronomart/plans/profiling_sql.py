"""Reference SQL (DuckDB dialect) for the source profiling jobs, used to test them.

The four sources are registered as views under their own names; ``dim_countries`` is needed
only by ``COUNTRY_CODE_COVERAGE_SQL``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from chronomart.sources.schemas import BUSINESS_KEYS, SOURCE_SCHEMAS

OPEN = "DATE '9999-12-31'"
_SOURCES = list(SOURCE_SCHEMAS)


def _load(name: str) -> str:
    key = BUSINESS_KEYS[name]
    return f"""SELECT '{name}' AS source_name, COUNT(*) AS row_count,
       COUNT(DISTINCT {key}) AS distinct_keys,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       COUNT(*) FILTER (WHERE dw_valid_from > dw_valid_to) AS inverted_rows,
       COUNT(*) FILTER (WHERE dw_valid_to = {OPEN}) AS open_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) d) AS repeated_rows
FROM {name}"""


SOURCE_LOAD_SQL = "\nUNION ALL\n".join(_load(n) for n in _SOURCES)


def _repeats(name: str) -> str:
    key = BUSINESS_KEYS[name]
    return f"""SELECT '{name}' AS source_name, {key} AS key_value,
       CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM {name} GROUP BY ALL) c
WHERE {key} IS NOT NULL
GROUP BY {key}
HAVING SUM(n) > 1"""


SOURCE_KEY_REPEATS_SQL = "\nUNION ALL\n".join(_repeats(n) for n in _SOURCES)


def _text(expr: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({expr} AS VARCHAR)"


def _column(name: str, field: T.StructField) -> str:
    c = field.name
    return f"""SELECT '{name}' AS source_name, '{c}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({c}) AS null_count, COUNT(DISTINCT {c}) AS distinct_count,
       {_text(f"MIN({c})", field.dataType)} AS min_value, {_text(f"MAX({c})", field.dataType)} AS max_value
FROM {name}"""


SOURCE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _column(n, f) for n in _SOURCES for f in SOURCE_SCHEMAS[n].fields
)


def _steps(name: str) -> str:
    key = BUSINESS_KEYS[name]
    return f"""(SELECT {key} AS k, dw_valid_from, dw_valid_to,
        LAG(dw_valid_to) OVER w AS prev_to, ROW_NUMBER() OVER w AS rn
 FROM (SELECT DISTINCT * FROM {name} WHERE {key} IS NOT NULL) v
 WINDOW w AS (PARTITION BY {key} ORDER BY dw_valid_from, dw_valid_to))"""


def _continuity(name: str) -> str:
    return f"""SELECT '{name}' AS source_name, COUNT(DISTINCT k) AS keys_count, COUNT(*) AS versions_count,
       COUNT(*) FILTER (WHERE rn > 1 AND dw_valid_from = prev_to) AS contiguous,
       COUNT(*) FILTER (WHERE rn > 1 AND dw_valid_from > prev_to) AS gaps,
       COUNT(*) FILTER (WHERE rn > 1 AND dw_valid_from < prev_to) AS overlaps,
       CASE WHEN COUNT(*) FILTER (WHERE rn > 1) > 0
            THEN (COUNT(*) FILTER (WHERE rn > 1 AND dw_valid_from = prev_to))::DOUBLE
                 / COUNT(*) FILTER (WHERE rn > 1) END AS contiguous_share
FROM {_steps(name)} s"""


VERSION_CONTINUITY_SQL = "\nUNION ALL\n".join(_continuity(n) for n in _SOURCES)


def _breaks(name: str) -> str:
    return f"""SELECT '{name}' AS source_name, k AS key_value, prev_to AS previous_valid_to,
       dw_valid_from, dw_valid_to,
       CASE WHEN dw_valid_from > prev_to THEN 'gap' ELSE 'overlap' END AS kind,
       datediff('day', prev_to, dw_valid_from) AS days
FROM {_steps(name)} s
WHERE rn > 1 AND dw_valid_from <> prev_to"""


VERSION_BREAKS_SQL = "\nUNION ALL\n".join(_breaks(n) for n in _SOURCES)

MEMBERSHIP_CREATE_TIME_CONFLICTS_SQL = """
WITH s AS (
    SELECT *, LAG(dw_valid_to) OVER w AS prev_to, ROW_NUMBER() OVER w AS rn
    FROM (SELECT DISTINCT * FROM aspnet_membership) v
    WINDOW w AS (PARTITION BY user_id ORDER BY dw_valid_from, dw_valid_to, user_create_time NULLS FIRST))
SELECT user_id, COUNT(DISTINCT user_create_time) AS create_times,
       MIN(user_create_time) AS first_create_ts,
       COUNT(*) FILTER (WHERE rn > 1 AND user_create_time = CAST(prev_to AS TIMESTAMP)) AS sequential_rows,
       COUNT(*) FILTER (WHERE rn > 1 AND (user_create_time IS NULL
                                          OR user_create_time <> CAST(prev_to AS TIMESTAMP))) AS other_rows
FROM s
GROUP BY user_id
HAVING COUNT(DISTINCT user_create_time) >= 2"""

CHURNED_CUSTOMERS_SQL = f"""
WITH m AS (SELECT user_id, NULLIF(MAX(dw_valid_to), {OPEN}) AS e FROM aspnet_membership GROUP BY user_id),
     p AS (SELECT user_id, NULLIF(MAX(dw_valid_to), {OPEN}) AS e FROM aspnet_profile GROUP BY user_id)
SELECT COALESCE(m.user_id, p.user_id) AS user_id, m.e AS membership_end_dt, p.e AS profile_end_dt,
       CASE WHEN m.user_id IS NOT NULL THEN 1 ELSE 0 END AS in_membership,
       CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END AS in_profile,
       CASE WHEN m.e IS NOT NULL AND p.e IS NOT NULL AND m.e = p.e THEN 1 ELSE 0 END AS same_day
FROM m FULL OUTER JOIN p ON m.user_id = p.user_id
WHERE m.e IS NOT NULL OR p.e IS NOT NULL"""

_FIRST_SIGNUPS = """(SELECT user_id, MIN(user_create_time) AS f FROM aspnet_membership GROUP BY user_id) s
WHERE f IS NOT NULL"""

SIGNUPS_PER_YEAR_SQL = f"""SELECT CAST(year(f) AS INTEGER) AS signup_year, COUNT(*) AS new_customers
FROM {_FIRST_SIGNUPS}
GROUP BY 1"""

SIGNUPS_PER_MONTH_SQL = f"""SELECT CAST(date_trunc('month', f) AS DATE) AS month_start_dt,
       COUNT(*) AS new_customers
FROM {_FIRST_SIGNUPS}
GROUP BY 1"""

MEMBERSHIP_PROFILE_COVERAGE_SQL = """
WITH m AS (SELECT user_id, COUNT(*) AS n FROM aspnet_membership WHERE user_id IS NOT NULL GROUP BY 1),
     p AS (SELECT user_id, COUNT(*) AS n FROM aspnet_profile WHERE user_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(m.user_id, p.user_id) AS user_id,
       CASE WHEN p.user_id IS NULL THEN 'membership_only' ELSE 'profile_only' END AS side,
       COALESCE(m.n, p.n) AS rows
FROM m FULL OUTER JOIN p ON m.user_id = p.user_id
WHERE m.user_id IS NULL OR p.user_id IS NULL"""

GROUP_OWNERSHIP_COVERAGE_SQL = """
SELECT 'group_without_owner' AS kind, domain_group_id AS id_value, COUNT(*) AS rows
FROM domain_versions
WHERE domain_group_id NOT IN (SELECT domain_group_id FROM domain_group WHERE domain_group_id IS NOT NULL)
GROUP BY domain_group_id
UNION ALL
SELECT 'group_without_domain', domain_group_id, COUNT(*)
FROM domain_group
WHERE domain_group_id NOT IN (SELECT domain_group_id FROM domain_versions WHERE domain_group_id IS NOT NULL)
GROUP BY domain_group_id
UNION ALL
SELECT 'unknown_owner', customer_id, COUNT(*)
FROM domain_group
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT user_id FROM aspnet_membership WHERE user_id IS NOT NULL
                          UNION SELECT user_id FROM aspnet_profile WHERE user_id IS NOT NULL)
GROUP BY customer_id"""

PAYMENT_COMPLETENESS_BY_PLAN_SQL = """
SELECT customer_plan, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE customer_payment_type IS NULL) AS null_payment_rows,
       (COUNT(*) FILTER (WHERE customer_payment_type IS NULL))::DOUBLE / COUNT(*) AS null_payment_share
FROM aspnet_profile
GROUP BY customer_plan"""

COUNTRY_CODE_COVERAGE_SQL = """
SELECT p.address_country_code, COUNT(*) AS rows, COUNT(DISTINCT p.user_id) AS users,
       CASE WHEN MAX(c.country_iso_code_2_digits) IS NOT NULL THEN 1 ELSE 0 END AS matched
FROM aspnet_profile p
LEFT JOIN dim_countries c ON p.address_country_code = c.country_iso_code_2_digits
GROUP BY p.address_country_code"""

SUBPAGE_COUNT_DECREASES_SQL = """
WITH s AS (
    SELECT *, LAG(full_subpage_count) OVER (
               PARTITION BY domain_id
               ORDER BY dw_valid_from, dw_valid_to, full_subpage_count NULLS FIRST,
                        domain_group_id, is_temp_domains) AS prev
    FROM (SELECT DISTINCT * FROM domain_versions) v)
SELECT domain_id, dw_valid_from, prev AS previous_count, full_subpage_count,
       prev - full_subpage_count AS "drop"
FROM s
WHERE prev IS NOT NULL AND full_subpage_count IS NOT NULL AND full_subpage_count < prev"""

SUBPAGE_COUNT_SPIKES_SQL = """
WITH s AS (
    SELECT *, ROW_NUMBER() OVER w AS rn, LAG(full_subpage_count) OVER w AS prev
    FROM (SELECT DISTINCT * FROM domain_versions WHERE full_subpage_count IS NOT NULL) v
    WINDOW w AS (PARTITION BY domain_id ORDER BY dw_valid_from, dw_valid_to, full_subpage_count,
                                                 domain_group_id, is_temp_domains)),
g AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> full_subpage_count THEN 1 ELSE 0 END)
                  OVER (PARTITION BY domain_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_id
    FROM s),
r AS (
    SELECT domain_id, run_id, MIN(full_subpage_count) AS c,
           arg_min(dw_valid_from, rn) AS run_start, arg_max(dw_valid_to, rn) AS run_end
    FROM g GROUP BY domain_id, run_id),
n AS (
    SELECT *, LAG(c) OVER (PARTITION BY domain_id ORDER BY run_id) AS pc,
              LEAD(c) OVER (PARTITION BY domain_id ORDER BY run_id) AS nc
    FROM r)
SELECT domain_id, run_start AS run_start_dt, run_end AS run_end_dt, c AS spike_count,
       pc AS previous_count, nc AS next_count
FROM n
WHERE pc IS NOT NULL AND nc IS NOT NULL AND c > 10 * pc AND c > 10 * nc"""

DOMAIN_GROUP_DEPENDENCY_SQL = """
WITH d AS (
    SELECT domain_id, COUNT(DISTINCT domain_group_id) AS group_count,
           MIN(dw_valid_from) AS first_from, COUNT(*) AS rows
    FROM domain_versions GROUP BY domain_id
    HAVING COUNT(DISTINCT domain_group_id) >= 2)
SELECT d.domain_id, d.group_count,
       (SELECT MIN(v.domain_group_id) FROM domain_versions v
        WHERE v.domain_id = d.domain_id AND v.dw_valid_from = d.first_from) AS first_group_id,
       d.rows
FROM d"""

GROUPS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, COUNT(DISTINCT domain_group_id) AS groups_ever,
       COUNT(DISTINCT domain_group_id) FILTER (WHERE dw_valid_to = {OPEN}) AS groups_open,
       MIN(dw_valid_from) AS first_owned_dt
FROM domain_group
WHERE customer_id IS NOT NULL
GROUP BY customer_id"""

GROUP_OWNER_CHANGES_SQL = """
WITH s AS (
    SELECT *, LAG(customer_id) OVER w AS pc, LAG(dw_valid_to) OVER w AS pt, ROW_NUMBER() OVER w AS rn
    FROM (SELECT DISTINCT * FROM domain_group) v
    WINDOW w AS (PARTITION BY domain_group_id ORDER BY dw_valid_from, dw_valid_to, customer_id NULLS FIRST))
SELECT domain_group_id, pc AS previous_customer_id, customer_id, dw_valid_from AS change_dt,
       datediff('day', pt, dw_valid_from) AS gap_days
FROM s
WHERE rn > 1 AND pc IS DISTINCT FROM customer_id"""

_DOMAINS_HISTORY = """(SELECT domain_id, domain_group_id, is_temp_domains, full_subpage_count,
        MIN(dw_valid_from) AS dw_valid_from, MAX(dw_valid_to) AS dw_valid_to
 FROM domain_versions
 GROUP BY domain_id, domain_group_id, is_temp_domains, full_subpage_count)"""

DOMAIN_LIFESPANS_SQL = f"""
SELECT domain_id, MIN(dw_valid_from) AS first_dt, MAX(dw_valid_to) AS last_dt, COUNT(*) AS states,
       COUNT(DISTINCT domain_group_id) AS groups,
       CASE WHEN MAX(dw_valid_to) <> {OPEN} THEN 1 ELSE 0 END AS is_deleted,
       CASE WHEN MAX(CASE WHEN is_temp_domains = 1 THEN 1 ELSE 0 END) = 1 THEN 1 ELSE 0 END
           AS ever_temporary
FROM {_DOMAINS_HISTORY} h
GROUP BY domain_id"""

DOMAIN_STATE_AS_OF_2024_SQL = f"""
SELECT domain_id, domain_group_id, is_temp_domains, full_subpage_count,
       CASE WHEN full_subpage_count <= 500 THEN 'S' WHEN full_subpage_count <= 5000 THEN 'M'
            WHEN full_subpage_count > 5000 THEN 'L' END AS domain_package_size,
       dw_valid_from, dw_valid_to, DATE '2024-01-01' AS as_of_dt
FROM {_DOMAINS_HISTORY} h
WHERE dw_valid_from <= DATE '2024-01-01' AND DATE '2024-01-01' < dw_valid_to"""

LIVE_DOMAINS_BY_SIZE_UNATTRIBUTED_SQL = f"""
WITH h AS {_DOMAINS_HISTORY},
a AS (SELECT GREATEST(MAX(dw_valid_from), MAX(dw_valid_to)) AS a FROM h WHERE dw_valid_to <> {OPEN}),
m AS (SELECT CAST(last_day(CAST(date_trunc('month', a) AS DATE) - INTERVAL (i) MONTH) AS DATE) AS snapshot_dt
      FROM a, range(1, 26) t(i) WHERE a IS NOT NULL)
SELECT m.snapshot_dt,
       CASE WHEN full_subpage_count <= 500 THEN 'S' WHEN full_subpage_count <= 5000 THEN 'M'
            ELSE 'L' END AS domain_package_size,
       COUNT(DISTINCT domain_id) AS live_domains_count
FROM h JOIN m ON m.snapshot_dt BETWEEN h.dw_valid_from AND h.dw_valid_to
WHERE h.is_temp_domains = 0 AND h.full_subpage_count IS NOT NULL
GROUP BY 1, 2"""

SCAN_DOMAIN_VERSIONS_SQL = "SELECT * FROM domain_versions"

PLAN_CONFORMANCE_SQL = """
SELECT customer_plan AS raw_plan,
       CASE WHEN customer_plan IN ('Freemium', 'Trial', 'Free Premium') THEN 'Free Premium'
            WHEN customer_plan IS NULL THEN 'Unknown' ELSE customer_plan END AS customer_plan,
       COUNT(*) AS rows
FROM aspnet_profile
GROUP BY customer_plan"""

PAYMENT_FILL_SQL = """
SELECT customer_plan,
       COALESCE(customer_payment_type,
                CASE WHEN customer_plan = 'Free Premium' THEN 'N/A' ELSE 'Unknown' END)
           AS customer_payment_type,
       COUNT(*) AS rows
FROM (SELECT CASE WHEN customer_plan IN ('Freemium', 'Trial', 'Free Premium') THEN 'Free Premium'
                  WHEN customer_plan IS NULL THEN 'Unknown' ELSE customer_plan END AS customer_plan,
             customer_payment_type
      FROM aspnet_profile) p
GROUP BY 1, 2"""

PACKAGE_SIZE_BANDS_SQL = """
SELECT CASE WHEN full_subpage_count <= 500 THEN 'S' WHEN full_subpage_count <= 5000 THEN 'M'
            WHEN full_subpage_count > 5000 THEN 'L' END AS domain_package_size,
       COUNT(*) AS rows, MIN(full_subpage_count) AS min_count, MAX(full_subpage_count) AS max_count
FROM domain_versions
GROUP BY 1"""

DOMAIN_GROUP_SPANS_SQL = f"""
SELECT domain_group_id, MIN(dw_valid_from) AS first_dt, MAX(dw_valid_to) AS last_dt
FROM {_DOMAINS_HISTORY} h
GROUP BY domain_group_id"""

CUSTOMER_KEYS_SQL = """
SELECT customer_id, customer_created_ts, dw_valid_from, dw_valid_to,
       ROW_NUMBER() OVER (ORDER BY dw_valid_from ASC NULLS LAST, customer_created_ts ASC NULLS LAST,
                                   customer_id ASC NULLS LAST) AS customer_sk
FROM (SELECT user_id AS customer_id, MIN(user_create_time) AS customer_created_ts,
             MIN(dw_valid_from) AS dw_valid_from, MAX(dw_valid_to) AS dw_valid_to
      FROM aspnet_membership GROUP BY user_id) c"""

DOMAIN_KEYS_SQL = f"""
SELECT domain_id, MIN(dw_valid_from) AS first_dt,
       ROW_NUMBER() OVER (ORDER BY MIN(dw_valid_from) ASC NULLS LAST, domain_id ASC NULLS LAST) AS domain_sk
FROM {_DOMAINS_HISTORY} h
GROUP BY domain_id"""

CURRENT_DOMAIN_STATES_SQL = f"""
SELECT *, CASE WHEN ROW_NUMBER() OVER (PARTITION BY domain_id
                                       ORDER BY dw_valid_to DESC, dw_valid_from DESC,
                                                domain_group_id ASC NULLS LAST,
                                                is_temp_domains ASC NULLS LAST,
                                                full_subpage_count ASC NULLS LAST) = 1
               THEN 1 ELSE 0 END AS is_current
FROM {_DOMAINS_HISTORY} h"""
