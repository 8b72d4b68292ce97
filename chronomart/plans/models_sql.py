"""Reference SQL (DuckDB dialect) for the star-schema models, used to test the Spark jobs.

Each ``*_SQL`` constant is one self-contained query over the four sources registered as views
under their own names; the constants that name countries also need a ``dim_countries`` view.
Orderings spell out the same tie-breakers as the Spark jobs, so keys must match exactly.
"""

from __future__ import annotations

OPEN = "DATE '9999-12-31'"

_CUSTOMERS_CREATED = """stg_customers_created AS (
    SELECT user_id AS customer_id,
           MIN(user_create_time) AS customer_created_ts,
           MIN(dw_valid_from) AS dw_valid_from,
           MAX(dw_valid_to) AS dw_valid_to
    FROM aspnet_membership
    GROUP BY user_id)"""

_PROFILE_STATES = """profile_states AS (
    SELECT customer_id, address_country_code, customer_plan,
           customer_payment_type AS raw_payment_type,
           COALESCE(customer_payment_type,
                    CASE WHEN customer_plan = 'Free Premium' THEN 'N/A' ELSE 'Unknown' END)
               AS customer_payment_type,
           MIN(dw_valid_from) AS dw_valid_from, MAX(dw_valid_to) AS dw_valid_to
    FROM (SELECT user_id AS customer_id, address_country_code,
                 CASE WHEN customer_plan IN ('Freemium', 'Trial', 'Free Premium') THEN 'Free Premium'
                      WHEN customer_plan IS NULL THEN 'Unknown'
                      ELSE customer_plan END AS customer_plan,
                 customer_payment_type, dw_valid_from, dw_valid_to
          FROM aspnet_profile) p
    GROUP BY customer_id, address_country_code, customer_plan, customer_payment_type)"""

_PROFILES_NAMED = """stg_customer_profiles_history AS (
    SELECT p.customer_id,
           COALESCE(c.country_name, 'Unknown') AS customer_country_name,
           p.customer_plan, p.customer_payment_type, p.dw_valid_from, p.dw_valid_to
    FROM profile_states p
    LEFT JOIN dim_countries c ON p.address_country_code = c.country_iso_code_2_digits)"""

_OWNERSHIP = """stg_customers_domain_groups_bridge AS (
    SELECT domain_group_id, customer_id,
           MIN(dw_valid_from) AS dw_valid_from, MAX(dw_valid_to) AS dw_valid_to
    FROM domain_group
    GROUP BY domain_group_id, customer_id)"""

_DOMAINS_HISTORY = """stg_domains_history AS (
    SELECT domain_id, domain_group_id, is_temp_domains, full_subpage_count,
           MIN(dw_valid_from) AS dw_valid_from, MAX(dw_valid_to) AS dw_valid_to
    FROM domain_versions
    GROUP BY domain_id, domain_group_id, is_temp_domains, full_subpage_count)"""

_CUSTOMER_VERSIONS = f"""customers_keyed AS (
    SELECT customer_id, customer_created_ts,
           ROW_NUMBER() OVER (ORDER BY dw_valid_from ASC NULLS LAST,
                                       customer_created_ts ASC NULLS LAST,
                                       customer_id ASC NULLS LAST) AS customer_sk
    FROM stg_customers_created),
versions AS (
    SELECT p.*, k.customer_sk, k.customer_created_ts,
           ROW_NUMBER() OVER (ORDER BY p.dw_valid_from ASC NULLS LAST, k.customer_sk ASC NULLS LAST,
                                       p.customer_id ASC NULLS LAST, p.dw_valid_to ASC NULLS LAST,
                                       p.address_country_code ASC NULLS LAST,
                                       p.customer_plan ASC NULLS LAST,
                                       p.raw_payment_type ASC NULLS LAST) AS customer_history_sk
    FROM profile_states p JOIN customers_keyed k ON p.customer_id = k.customer_id),
customer_versions AS (
    SELECT *,
           CASE WHEN ROW_NUMBER() OVER (PARTITION BY customer_id
                                        ORDER BY dw_valid_to DESC, customer_history_sk DESC) = 1
                THEN 1 ELSE 0 END AS is_current
    FROM versions)"""

_CUSTOMERS_HISTORY = f"""int_customers_history AS (
    SELECT v.customer_history_sk, v.customer_sk, v.customer_id,
           COALESCE(c.country_name, 'Unknown') AS customer_country_name,
           v.customer_plan, v.customer_payment_type, v.is_current,
           CASE WHEN v.is_current = 1 AND v.dw_valid_to <> {OPEN} THEN 1 ELSE 0 END AS is_canceled,
           CASE WHEN v.is_current = 1 AND v.dw_valid_to <> {OPEN} THEN v.dw_valid_to END
               AS customer_canceled_dt,
           v.customer_created_ts, v.dw_valid_from, v.dw_valid_to
    FROM customer_versions v
    LEFT JOIN dim_countries c ON v.address_country_code = c.country_iso_code_2_digits)"""

_GROUP_KEYS = """group_keys AS (
    SELECT domain_group_id, first_dt, last_dt,
           ROW_NUMBER() OVER (ORDER BY first_dt ASC NULLS LAST, domain_group_id ASC NULLS LAST)
               AS domain_group_sk
    FROM (SELECT domain_group_id, MIN(dw_valid_from) AS first_dt, MAX(dw_valid_to) AS last_dt
          FROM stg_domains_history GROUP BY domain_group_id) s)"""

_HISTORY_BRIDGE = f"""links AS (
    SELECT h.customer_history_sk, h.customer_sk, g.domain_group_sk, h.customer_id, o.domain_group_id,
           GREATEST(o.dw_valid_from, h.dw_valid_from, g.first_dt) AS dw_valid_from,
           LEAST(o.dw_valid_to, h.dw_valid_to, g.last_dt) AS dw_valid_to
    FROM stg_customers_domain_groups_bridge o
    JOIN customer_versions h
      ON h.customer_id = o.customer_id
     AND h.dw_valid_from >= o.dw_valid_from AND h.dw_valid_from < o.dw_valid_to
    JOIN group_keys g
      ON g.domain_group_id = o.domain_group_id
     AND g.first_dt >= o.dw_valid_from AND g.first_dt < o.dw_valid_to),
pair_keys AS (
    SELECT domain_group_id, customer_id,
           ROW_NUMBER() OVER (ORDER BY MIN(dw_valid_from) ASC NULLS LAST,
                                       domain_group_id ASC NULLS LAST,
                                       customer_id ASC NULLS LAST) AS domain_group_history_sk
    FROM links GROUP BY domain_group_id, customer_id),
links_flagged AS (
    SELECT l.*, p.domain_group_history_sk,
           CASE WHEN ROW_NUMBER() OVER (PARTITION BY l.domain_group_id, l.customer_id
                                        ORDER BY l.dw_valid_to DESC, l.customer_history_sk DESC) = 1
                THEN 1 ELSE 0 END AS is_current
    FROM links l
    JOIN pair_keys p ON p.domain_group_id = l.domain_group_id AND p.customer_id = l.customer_id),
int_customers_domain_groups_history_bridge AS (
    SELECT ROW_NUMBER() OVER (ORDER BY dw_valid_from ASC NULLS LAST, customer_id ASC NULLS LAST,
                                       domain_group_id ASC NULLS LAST,
                                       customer_history_sk ASC NULLS LAST)
               AS customers_domain_groups_history_sk,
           customer_history_sk, domain_group_history_sk, customer_sk, domain_group_sk,
           customer_id, domain_group_id, is_current,
           CASE WHEN is_current = 1 AND dw_valid_to <> {OPEN} THEN 1 ELSE 0 END AS is_deleted,
           CASE WHEN is_current = 1 AND dw_valid_to <> {OPEN} THEN dw_valid_to END
               AS domain_group_deleted_dt,
           dw_valid_from, dw_valid_to
    FROM links_flagged)"""

_BRIDGE = """int_customers_domain_groups_bridge AS (
    SELECT ROW_NUMBER() OVER (ORDER BY dw_valid_from ASC NULLS LAST, customer_id ASC NULLS LAST,
                                       domain_group_id ASC NULLS LAST) AS customers_domain_groups_sk,
           customer_sk, domain_group_sk, customer_id, domain_group_id, is_deleted,
           domain_group_deleted_dt
    FROM int_customers_domain_groups_history_bridge
    WHERE is_current = 1)"""

_DOMAINS = f"""domain_keys AS (
    SELECT domain_id,
           ROW_NUMBER() OVER (ORDER BY MIN(dw_valid_from) ASC NULLS LAST, domain_id ASC NULLS LAST)
               AS domain_sk
    FROM stg_domains_history GROUP BY domain_id),
domain_states AS (
    SELECT h.*, k.domain_sk, g.domain_group_sk,
           CASE WHEN ROW_NUMBER() OVER (PARTITION BY h.domain_id
                                        ORDER BY h.dw_valid_to DESC, h.dw_valid_from DESC,
                                                 h.domain_group_id ASC NULLS LAST,
                                                 h.is_temp_domains ASC NULLS LAST,
                                                 h.full_subpage_count ASC NULLS LAST) = 1
                THEN 1 ELSE 0 END AS is_current
    FROM stg_domains_history h
    JOIN domain_keys k ON k.domain_id = h.domain_id
    LEFT JOIN group_keys g ON g.domain_group_id = h.domain_group_id),
domains_attributed AS (
    SELECT b.domain_group_history_sk, d.domain_sk, d.domain_group_sk, d.domain_id,
           d.domain_group_id, d.is_temp_domains, d.is_current,
           CASE WHEN d.is_current = 1 AND d.dw_valid_to <> {OPEN} THEN 1 ELSE 0 END AS is_deleted,
           CASE WHEN d.full_subpage_count <= 500 THEN 'S'
                WHEN d.full_subpage_count <= 5000 THEN 'M'
                WHEN d.full_subpage_count > 5000 THEN 'L' END AS domain_package_size,
           d.full_subpage_count,
           CASE WHEN d.is_current = 1 AND d.dw_valid_to <> {OPEN} THEN d.dw_valid_to END
               AS domain_deleted_dt,
           CASE WHEN b.dw_valid_from IS NULL THEN d.dw_valid_from
                ELSE GREATEST(d.dw_valid_from, b.dw_valid_from) END AS dw_valid_from,
           CASE WHEN b.dw_valid_to IS NULL THEN d.dw_valid_to
                ELSE LEAST(d.dw_valid_to, b.dw_valid_to) END AS dw_valid_to
    FROM domain_states d
    LEFT JOIN int_customers_domain_groups_history_bridge b
      ON b.domain_group_id = d.domain_group_id
     AND d.dw_valid_from >= b.dw_valid_from AND d.dw_valid_from < b.dw_valid_to),
int_domains AS (
    SELECT ROW_NUMBER() OVER (ORDER BY dw_valid_from ASC NULLS LAST, domain_id ASC NULLS LAST,
                                       dw_valid_to ASC NULLS LAST, domain_group_id ASC NULLS LAST,
                                       is_temp_domains ASC NULLS LAST,
                                       full_subpage_count ASC NULLS LAST,
                                       domain_group_history_sk ASC NULLS LAST) AS domain_history_sk,
           domain_group_history_sk, domain_sk, domain_group_sk, domain_id, domain_group_id,
           is_temp_domains, is_current, is_deleted, domain_package_size, full_subpage_count,
           domain_deleted_dt, dw_valid_from, dw_valid_to
    FROM domains_attributed)"""

_SPECS = """dim_product_specs AS (
    SELECT ROW_NUMBER() OVER (ORDER BY MIN(dw_valid_from) ASC NULLS LAST,
                                       is_temp_domains ASC NULLS LAST,
                                       domain_package_size ASC NULLS LAST) AS product_specs_sk,
           domain_package_size, is_temp_domains
    FROM int_domains GROUP BY domain_package_size, is_temp_domains)"""

_FACTS = """fact_domains AS (
    SELECT d.domain_history_sk, COALESCE(d.domain_group_history_sk, -1) AS domain_group_history_sk,
           d.domain_sk, d.domain_group_sk, s.product_specs_sk, d.is_current, d.is_deleted,
           d.full_subpage_count, d.domain_deleted_dt,
           d.dw_valid_from AS starts_at, d.dw_valid_to AS ends_at
    FROM int_domains d
    LEFT JOIN dim_product_specs s
      ON s.domain_package_size = d.domain_package_size AND s.is_temp_domains = d.is_temp_domains)"""

def _months(months: int) -> str:
    return _MONTHS_TEMPLATE.replace("INTERVAL 24 MONTH", f"INTERVAL {months} MONTH")


_MONTHS_TEMPLATE = f"""anchor AS (
    SELECT GREATEST(MAX(starts_at), MAX(ends_at)) AS anchor_dt
    FROM fact_domains WHERE ends_at <> {OPEN}),
month_ends AS (
    SELECT DISTINCT last_day(CAST(DATE '2010-01-01' + CAST(i AS INTEGER) AS DATE)) AS month_end_dt
    FROM range(365001) t(i)),
snapshot_months AS (
    SELECT m.month_end_dt AS snapshot_dt, a.anchor_dt
    FROM month_ends m, anchor a
    WHERE a.anchor_dt IS NOT NULL
      AND m.month_end_dt >= CAST(date_trunc('month', a.anchor_dt) - INTERVAL 24 MONTH
                                 - INTERVAL 1 DAY AS DATE)
      AND m.month_end_dt <= CAST(date_trunc('month', a.anchor_dt) - INTERVAL 1 DAY AS DATE))"""

_MONTHS = _months(24)

_CUBE_KEYS = """cube_groups AS (
    SELECT m.snapshot_dt, b.customer_history_sk, v.customer_sk, v.address_country_code,
           v.customer_plan, v.customer_payment_type,
           s.domain_package_size, s.is_temp_domains,
           COUNT(DISTINCT f.domain_sk) AS unique_domains_count,
           CAST(SUM(f.full_subpage_count) AS BIGINT) AS full_subpage_total_count
    FROM fact_domains f
    JOIN snapshot_months m ON m.snapshot_dt BETWEEN f.starts_at AND f.ends_at
    LEFT JOIN int_customers_domain_groups_history_bridge b
      ON b.domain_group_history_sk = f.domain_group_history_sk
    LEFT JOIN customer_versions v ON v.customer_history_sk = b.customer_history_sk
    LEFT JOIN dim_product_specs s ON s.product_specs_sk = f.product_specs_sk
    GROUP BY ALL)"""

_METRICS = """SELECT snapshot_dt,
       COUNT(DISTINCT NULLIF(customer_sk, -1)) AS unique_customers_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 THEN unique_domains_count END) AS BIGINT)
           AS unique_domains_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 AND domain_package_size = 'S'
                     THEN unique_domains_count END) AS BIGINT) AS unique_domains_s_package_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 AND domain_package_size = 'M'
                     THEN unique_domains_count END) AS BIGINT) AS unique_domains_m_package_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 AND domain_package_size = 'L'
                     THEN unique_domains_count END) AS BIGINT) AS unique_domains_l_package_count
FROM cube_groups
GROUP BY snapshot_dt"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CORE = (_CUSTOMERS_CREATED, _PROFILE_STATES, _OWNERSHIP, _DOMAINS_HISTORY, _CUSTOMER_VERSIONS,
         _GROUP_KEYS, _HISTORY_BRIDGE)
_DOMAIN_CHAIN = _CORE + (_DOMAINS, _SPECS, _FACTS)

STG_CUSTOMERS_CREATED_SQL = _with(_CUSTOMERS_CREATED) + "SELECT * FROM stg_customers_created"

STG_CUSTOMER_PROFILES_HISTORY_SQL = _with(_PROFILE_STATES, _PROFILES_NAMED) + (
    "SELECT * FROM stg_customer_profiles_history"
)

STG_CUSTOMERS_DOMAIN_GROUPS_BRIDGE_SQL = _with(_OWNERSHIP) + (
    "SELECT * FROM stg_customers_domain_groups_bridge"
)

STG_DOMAINS_HISTORY_SQL = _with(_DOMAINS_HISTORY) + "SELECT * FROM stg_domains_history"

INT_CUSTOMERS_HISTORY_SQL = _with(
    _CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS, _CUSTOMERS_HISTORY
) + "SELECT * FROM int_customers_history"

INT_CUSTOMERS_SQL = _with(
    _CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS, _CUSTOMERS_HISTORY
) + f"""SELECT customer_sk, customer_id, customer_country_name, customer_plan, customer_payment_type,
       customer_created_ts, NULLIF(dw_valid_to, {OPEN}) AS customer_canceled_dt
FROM int_customers_history h
WHERE dw_valid_to = (SELECT MAX(dw_valid_to) FROM int_customers_history x
                     WHERE x.customer_id = h.customer_id)"""

INT_CUSTOMERS_DOMAIN_GROUPS_HISTORY_BRIDGE_SQL = _with(*_CORE) + (
    "SELECT * FROM int_customers_domain_groups_history_bridge"
)

INT_CUSTOMERS_DOMAIN_GROUPS_BRIDGE_SQL = _with(*_CORE, _BRIDGE) + (
    "SELECT * FROM int_customers_domain_groups_bridge"
)

INT_DOMAINS_SQL = _with(*_CORE, _DOMAINS) + "SELECT * FROM int_domains"

PRODUCT_SPECS_SQL = _with(*_CORE, _DOMAINS, _SPECS) + "SELECT * FROM dim_product_specs"

FACT_DOMAINS_SQL = _with(*_DOMAIN_CHAIN) + "SELECT * FROM fact_domains"

CUSTOMER_LARGEST_SUBPAGES_SQL = _with(*_DOMAIN_CHAIN, _BRIDGE, _CUSTOMERS_HISTORY) + f"""
, per_group AS (SELECT domain_group_sk, MAX(full_subpage_count) AS m
                FROM fact_domains GROUP BY domain_group_sk),
per_customer AS (SELECT b.customer_sk, MAX(g.m) AS m
                 FROM int_customers_domain_groups_bridge b
                 JOIN per_group g ON g.domain_group_sk = b.domain_group_sk
                 GROUP BY b.customer_sk)
SELECT h.customer_sk, h.customer_id, h.customer_country_name, h.customer_plan,
       h.customer_payment_type, COALESCE(p.m, 0) AS largest_subpage_count,
       CAST(h.customer_created_ts AS DATE) AS customer_created_dt,
       NULLIF(h.dw_valid_to, {OPEN}) AS customer_canceled_dt
FROM int_customers_history h
LEFT JOIN per_customer p ON p.customer_sk = h.customer_sk
WHERE h.dw_valid_to = (SELECT MAX(dw_valid_to) FROM int_customers_history x
                       WHERE x.customer_id = h.customer_id)"""

SNAPSHOT_MONTH_ENDS_SQL = _with(*_DOMAIN_CHAIN, _MONTHS) + "SELECT * FROM snapshot_months"

SNAPSHOT_CUBE_SQL = _with(*_DOMAIN_CHAIN, _MONTHS, _CUBE_KEYS) + """
SELECT ROW_NUMBER() OVER (ORDER BY g.snapshot_dt ASC NULLS LAST,
                                   g.customer_history_sk ASC NULLS LAST,
                                   g.domain_package_size ASC NULLS LAST,
                                   g.is_temp_domains ASC NULLS LAST) AS snapshot_sk,
       COALESCE(g.customer_history_sk, -1) AS customer_history_sk,
       COALESCE(g.customer_sk, -1) AS customer_sk,
       g.domain_package_size, g.is_temp_domains,
       CASE WHEN g.customer_history_sk IS NULL THEN 'Unknown'
            ELSE COALESCE(c.country_name, 'Unknown') END AS customer_country_name,
       COALESCE(g.customer_plan, 'Unknown') AS customer_plan,
       COALESCE(g.customer_payment_type, 'Unknown') AS customer_payment_type,
       g.unique_domains_count, g.full_subpage_total_count, g.snapshot_dt
FROM cube_groups g
LEFT JOIN dim_countries c ON g.address_country_code = c.country_iso_code_2_digits"""

SNAPSHOT_METRICS_SQL = _with(*_DOMAIN_CHAIN, _MONTHS, _CUBE_KEYS) + _METRICS


_CUBE = _with(*_DOMAIN_CHAIN, _MONTHS, _CUBE_KEYS)

CUBE_METRICS_BY_PLAN_SQL = _CUBE + """
SELECT snapshot_dt, COALESCE(customer_plan, 'Unknown') AS customer_plan,
       COALESCE(customer_payment_type, 'Unknown') AS customer_payment_type,
       COUNT(DISTINCT customer_sk) AS customers_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 THEN unique_domains_count END) AS BIGINT) AS domains_count,
       CAST(SUM(CASE WHEN is_temp_domains = 0 THEN full_subpage_total_count END) AS BIGINT)
           AS subpages_total
FROM cube_groups
GROUP BY ALL"""

CUBE_METRICS_BY_COUNTRY_SQL = _CUBE + """
SELECT g.snapshot_dt,
       CASE WHEN g.customer_history_sk IS NULL THEN 'Unknown'
            ELSE COALESCE(c.country_name, 'Unknown') END AS customer_country_name,
       COUNT(DISTINCT g.customer_sk) AS customers_count,
       CAST(SUM(CASE WHEN g.is_temp_domains = 0 THEN g.unique_domains_count END) AS BIGINT) AS domains_count,
       CAST(SUM(CASE WHEN g.is_temp_domains = 0 THEN g.full_subpage_total_count END) AS BIGINT)
           AS subpages_total
FROM cube_groups g
LEFT JOIN dim_countries c ON g.address_country_code = c.country_iso_code_2_digits
GROUP BY ALL"""

SNAPSHOT_METRICS_ROLLUP_SQL = _with(*_DOMAIN_CHAIN, _MONTHS) + """
SELECT snapshot_dt, customer_country_name, customer_plan,
       COUNT(DISTINCT customer_sk) AS customers_count,
       COUNT(DISTINCT domain_sk) FILTER (WHERE is_temp_domains = 0) AS domains_count
FROM (
    SELECT m.snapshot_dt, v.customer_sk, f.domain_sk, s.is_temp_domains,
           COALESCE(c.country_name, 'Unknown') AS customer_country_name,
           COALESCE(v.customer_plan, 'Unknown') AS customer_plan
    FROM fact_domains f
    JOIN snapshot_months m ON m.snapshot_dt BETWEEN f.starts_at AND f.ends_at
    LEFT JOIN int_customers_domain_groups_history_bridge b
      ON b.domain_group_history_sk = f.domain_group_history_sk
    LEFT JOIN customer_versions v ON v.customer_history_sk = b.customer_history_sk
    LEFT JOIN dim_product_specs s ON s.product_specs_sk = f.product_specs_sk
    LEFT JOIN dim_countries c ON v.address_country_code = c.country_iso_code_2_digits)
GROUP BY GROUPING SETS ((snapshot_dt), (snapshot_dt, customer_country_name), (snapshot_dt, customer_plan),
                        (snapshot_dt, customer_country_name, customer_plan))"""

ATTRIBUTION_COVERAGE_SQL = _CUBE + """
SELECT snapshot_dt,
       CAST(COALESCE(SUM(unique_domains_count) FILTER (WHERE customer_sk IS NOT NULL), 0) AS BIGINT)
           AS attributed_domains,
       CAST(COALESCE(SUM(unique_domains_count) FILTER (WHERE customer_sk IS NULL), 0) AS BIGINT)
           AS unattributed_domains,
       CASE WHEN SUM(unique_domains_count) > 0
            THEN COALESCE(SUM(unique_domains_count) FILTER (WHERE customer_sk IS NULL), 0)::DOUBLE
                 / SUM(unique_domains_count) END AS unattributed_share
FROM cube_groups
GROUP BY snapshot_dt"""

SNAPSHOT_METRICS_12_MONTHS_SQL = _with(*_DOMAIN_CHAIN, _months(12), _CUBE_KEYS) + _METRICS

# Common table expressions up to the customer versions, for further ones or a query to follow.
CUSTOMER_VERSIONS_CTES = _with(_CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS).rstrip()

CUSTOMER_CANCELLATIONS_BY_MONTH_SQL = CUSTOMER_VERSIONS_CTES + " " + f"""SELECT CAST(date_trunc('month', dw_valid_to) AS DATE) AS month_start_dt,
       COUNT(DISTINCT customer_id) AS canceled_customers
FROM customer_versions
WHERE is_current = 1 AND dw_valid_to <> {OPEN}
GROUP BY 1"""

TEMP_DOMAIN_PLAN_VIOLATIONS_SQL = _with(_PROFILE_STATES, _OWNERSHIP, _DOMAINS_HISTORY) + """
SELECT d.domain_id, d.domain_group_id, d.dw_valid_from, o.customer_id, p.customer_plan
FROM stg_domains_history d
JOIN stg_customers_domain_groups_bridge o
  ON o.domain_group_id = d.domain_group_id
 AND o.dw_valid_from <= d.dw_valid_from AND d.dw_valid_from < o.dw_valid_to
JOIN profile_states p
  ON p.customer_id = o.customer_id
 AND p.dw_valid_from <= d.dw_valid_from AND d.dw_valid_from < p.dw_valid_to
WHERE d.is_temp_domains = 1 AND p.customer_plan <> 'Free Premium'"""

CUSTOMER_PROFILE_AS_OF_2024_SQL = _with(
    _CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS, _CUSTOMERS_HISTORY
) + """SELECT customer_id, customer_sk, customer_country_name, customer_plan, customer_payment_type,
       dw_valid_from AS starts_at, dw_valid_to AS ends_at, DATE '2024-01-01' AS as_of_dt
FROM int_customers_history
WHERE dw_valid_from <= DATE '2024-01-01' AND DATE '2024-01-01' < dw_valid_to"""

CUSTOMER_PLAN_TRANSITIONS_SQL = _with(
    _CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS
) + """, steps AS (
    SELECT customer_id, customer_plan, dw_valid_from,
           LAG(customer_plan) OVER w AS previous_plan, ROW_NUMBER() OVER w AS rn
    FROM customer_versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY dw_valid_from, customer_history_sk))
SELECT CAST(date_trunc('month', dw_valid_from) AS DATE) AS month_start_dt,
       previous_plan AS from_plan, customer_plan AS to_plan,
       COUNT(*) AS changes, COUNT(DISTINCT customer_id) AS customers
FROM steps
WHERE rn > 1 AND previous_plan IS DISTINCT FROM customer_plan
GROUP BY 1, 2, 3"""

DOMAINS_DELETED_BY_MONTH_SQL = _with(_DOMAINS_HISTORY) + f"""SELECT
       CAST(date_trunc('month', last_dt) AS DATE) AS month_start_dt, ever_temporary,
       COUNT(*) AS deleted_domains
FROM (SELECT domain_id, MAX(dw_valid_to) AS last_dt,
             MAX(CASE WHEN is_temp_domains = 1 THEN 1 ELSE 0 END) AS ever_temporary
      FROM stg_domains_history GROUP BY domain_id) d
WHERE last_dt <> {OPEN}
GROUP BY 1, 2"""

CUSTOMER_VERSION_CHANGES_SQL = _with(
    _CUSTOMERS_CREATED, _PROFILE_STATES, _CUSTOMER_VERSIONS, _CUSTOMERS_HISTORY
) + """, steps AS (
    SELECT *, LAG(customer_plan) OVER w AS p_plan, LAG(customer_payment_type) OVER w AS p_pay,
              LAG(customer_country_name) OVER w AS p_country, ROW_NUMBER() OVER w AS rn
    FROM int_customers_history
    WINDOW w AS (PARTITION BY customer_id ORDER BY dw_valid_from, customer_history_sk))
SELECT customer_id, customer_history_sk, dw_valid_from AS starts_at,
       CASE WHEN customer_plan IS NOT DISTINCT FROM p_plan THEN 0 ELSE 1 END AS plan_changed,
       CASE WHEN customer_payment_type IS NOT DISTINCT FROM p_pay THEN 0 ELSE 1 END AS payment_changed,
       CASE WHEN customer_country_name IS NOT DISTINCT FROM p_country THEN 0 ELSE 1 END
           AS country_changed
FROM steps
WHERE rn > 1"""
