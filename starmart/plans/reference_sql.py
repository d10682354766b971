"""Reference SQL for the jobs whose result plain SQL can state.

Each statement runs in DuckDB over the input tables registered as views under
their names, and returns what the job of the same name returns. The tests use
them as an independent statement of the rules; they are not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# The load time the jobs stamp on written rows.
LOAD_TIME_TEXT = "2027-01-10 01:00:00"

# Jobs whose statement lives in ``sql/<name>.sql`` as is.
DIRECT = (
    "parse_timestamps",
    "normalize_birth_dates",
    "clean_price",
    "price_class",
    "normalize_address",
    "normalize_region",
    "service_priority",
    "check_not_null",
    "check_width",
    "check_primary_key",
    "check_foreign_key",
    "staging_duplicate_report",
    "unsold_vin_services",
    "customer_address_join",
    "latest_profile",
    "version_rank",
    "latest_drop_scan",
    "sales_key_lookup",
    "sales_key_lookup_latest",
    "service_key_lookup",
    "canonical_model_names",
    "surrogate_keys",
    "cast_to_schema",
    "staging_profile",
)

_CLASS = """CASE WHEN price BETWEEN 100000000 AND 250000000 THEN 'LOW'
            WHEN price > 250000000 AND price <= 400000000 THEN 'MEDIUM'
            WHEN price > 400000000 THEN 'HIGH'
            ELSE 'UNDEFINED' END"""


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _revenue(periode: str) -> str:
    return f"""WITH loaded AS ({read_sql("loaded_sales")})
SELECT {periode} AS periode, {_CLASS} AS class, min(model) AS model, CAST(sum(price) AS BIGINT) AS total
FROM loaded
GROUP BY {periode}, {_CLASS}, lower(strip_accents(model))"""


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    out = {name: read_sql(name) for name in DIRECT}
    out["sales_sum_by_day"] = _revenue("invoice_date")
    out["sales_sum_by_month"] = _revenue("CAST(date_trunc('month', invoice_date) AS DATE)")
    out["check_enum"] = f"SELECT * FROM ({_revenue('invoice_date')}) WHERE class NOT IN ('LOW', 'MEDIUM', 'HIGH')"
    tickets = read_sql("loaded_tickets")
    out["service_count"] = f"""WITH loaded AS ({tickets})
SELECT service_date AS periode, min(vin) AS vin, src_customer_id, count(service_ticket) AS count_service
FROM loaded
GROUP BY service_date, lower(strip_accents(vin)), src_customer_id"""
    out["service_count_by_customer"] = f"""WITH loaded AS ({tickets})
SELECT src_customer_id, count(service_ticket) AS count_service,
       CASE WHEN count(service_ticket) > 10 THEN 'HIGH'
            WHEN count(service_ticket) >= 5 THEN 'MED' ELSE 'LOW' END AS priority
FROM loaded
GROUP BY src_customer_id"""
    out["reconcile_mart_totals"] = f"""WITH loaded AS ({read_sql("loaded_sales")}),
facts AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS periode, CAST(sum(price) AS BIGINT) AS fact_total
    FROM loaded GROUP BY 1
), marts AS (
    SELECT CAST(date_trunc('month', periode) AS DATE) AS periode,
           CAST(coalesce(sum(total) FILTER (WHERE class <> 'UNDEFINED'), 0) AS BIGINT) AS mart_total,
           CAST(coalesce(sum(total) FILTER (WHERE class = 'UNDEFINED'), 0) AS BIGINT) AS undefined_total
    FROM ({_revenue('invoice_date')}) GROUP BY 1
)
SELECT facts.periode, fact_total, mart_total, undefined_total, fact_total = mart_total + undefined_total AS balanced
FROM facts JOIN marts USING (periode)"""
    typed = read_sql("typed_candidates")
    out["customer_quarantine"] = f"""SELECT id, name, dob, created_at, address_id, address, city, province,
       address_created_at, reasons
FROM ({typed}) WHERE len(reasons) > 0"""
    out["sales_quarantine"] = f"SELECT * FROM ({read_sql('typed_sales')}) WHERE len(reasons) > 0"
    out["ticket_quarantine"] = f"SELECT * FROM ({read_sql('typed_tickets')}) WHERE len(reasons) > 0"
    out["dimension_history"] = f"""WITH accepted AS (
    SELECT DISTINCT src_customer_id, name, dob_date AS dob, address_clean AS address, city_upper AS city,
           province_upper AS province, registration_date, address_updated_at
    FROM ({typed}) WHERE len(reasons) = 0
), fresh AS (
    SELECT * FROM accepted
    EXCEPT
    SELECT src_customer_id, name, dob, address, city, province, registration_date, address_updated_at
    FROM dim_customer_prior
)
SELECT (SELECT coalesce(max(customer_sk), 0) FROM dim_customer_prior)
       + row_number() OVER (ORDER BY src_customer_id NULLS FIRST, address_updated_at NULLS FIRST,
                                     name NULLS FIRST, dob NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
                                     province NULLS FIRST, registration_date NULLS FIRST) AS customer_sk,
       src_customer_id, name, dob, address, city, province, registration_date, address_updated_at,
       TIMESTAMP '{LOAD_TIME_TEXT}' AS dw_inserted_at
FROM fresh"""
    out["load_dim_customer"] = f"""SELECT * FROM dim_customer_prior
UNION ALL
SELECT * FROM ({out["dimension_history"]})"""
    out["stale_current_addresses"] = f"""WITH dim AS ({out["load_dim_customer"]}),
cur AS (
    SELECT src_customer_id, arg_max(customer_sk, customer_sk) AS current_sk,
           arg_max_null(address_updated_at, customer_sk) AS current_updated_at
    FROM dim GROUP BY 1
), newest AS (
    SELECT src_customer_id, arg_max(customer_sk, (address_updated_at, customer_sk)) AS newest_sk,
           max(address_updated_at) AS newest_updated_at
    FROM dim WHERE address_updated_at IS NOT NULL GROUP BY 1
)
SELECT cur.src_customer_id, current_sk, current_updated_at, newest_sk, newest_updated_at
FROM cur JOIN newest USING (src_customer_id)
WHERE newest_sk <> current_sk
  AND (current_updated_at IS NULL OR current_updated_at < newest_updated_at)"""
    out["build_sales_mart"] = f"""WITH n AS (
    SELECT *, lower(strip_accents(model)) AS mk, true AS present
    FROM ({_revenue('invoice_date')}) WHERE class IN ('LOW', 'MEDIUM', 'HIGH')
), s AS (
    SELECT *, lower(strip_accents(model)) AS mk, true AS present FROM mart_sales_prior
)
SELECT coalesce(s.periode, n.periode) AS periode, coalesce(s.class, n.class) AS class,
       CASE WHEN s.present THEN s.model ELSE n.model END AS model,
       CASE WHEN n.present THEN n.total ELSE s.total END AS total
FROM s FULL OUTER JOIN n ON s.periode = n.periode AND s.class = n.class AND s.mk = n.mk"""
    out["build_priority_mart"] = f"""WITH counts AS ({out["service_count"]}),
profile AS (
    SELECT src_customer_id, arg_max_null(name, customer_sk) AS customer_name,
           arg_max_null(address, customer_sk) AS address
    FROM dim_customer_prior GROUP BY 1
), n AS (
    SELECT c.periode, c.vin, c.src_customer_id, p.customer_name, p.address, c.count_service,
           CASE WHEN c.count_service > 10 THEN 'HIGH' WHEN c.count_service >= 5 THEN 'MED' ELSE 'LOW' END AS priority,
           lower(strip_accents(c.vin)) AS vk, true AS present
    FROM counts c JOIN profile p USING (src_customer_id)
), s AS (
    SELECT *, lower(strip_accents(vin)) AS vk, true AS present FROM mart_priority_prior
)
SELECT coalesce(s.periode, n.periode) AS periode,
       CASE WHEN s.present THEN s.vin ELSE n.vin END AS vin,
       coalesce(s.src_customer_id, n.src_customer_id) AS src_customer_id,
       CASE WHEN s.present THEN s.customer_name ELSE n.customer_name END AS customer_name,
       CASE WHEN n.present THEN n.address ELSE s.address END AS address,
       CASE WHEN n.present THEN n.count_service ELSE s.count_service END AS count_service,
       CASE WHEN n.present THEN n.priority ELSE s.priority END AS priority
FROM s FULL OUTER JOIN n
  ON s.periode = n.periode AND s.vk IS NOT DISTINCT FROM n.vk AND s.src_customer_id = n.src_customer_id"""
    out["quarantine_reason_counts"] = f"""SELECT table_name, reason, count(*) AS rows FROM (
    SELECT 'dim_customer' AS table_name, unnest(reasons) AS reason FROM ({typed}) WHERE len(reasons) > 0
    UNION ALL
    SELECT 'fact_sales', unnest(reasons) FROM ({read_sql('typed_sales')}) WHERE len(reasons) > 0
    UNION ALL
    SELECT 'fact_after_sales', unnest(reasons) FROM ({read_sql('typed_tickets')}) WHERE len(reasons) > 0
)
GROUP BY table_name, reason"""
    return out
