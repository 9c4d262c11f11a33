"""DuckDB reference SQL for the queries in `revenue`."""

from starloom.queries.common_sql import PAYMENTS, with_ctes

PAYMENT_MONTH = f"""{with_ctes(PAYMENTS)}
    SELECT * EXCLUDE (line), month(payment_date)::INT AS month FROM repaired"""

REPAIR_TIMESTAMP = (
    f"SELECT payment_id, amount, payment_date, month FROM ({PAYMENT_MONTH})"
)

CSV_SCAN_SCHEMA = with_ctes(PAYMENTS) + "SELECT * EXCLUDE (cents) FROM declared"

MONTHLY_REVENUE = f"""{with_ctes(PAYMENTS)}
    SELECT month(payment_date)::INT AS month, count(*) AS payments,
           sum(amount)::DECIMAL(18,2) AS revenue
    FROM repaired GROUP BY ALL"""

MONTHLY_REVENUE_TYPED = f"""{with_ctes(PAYMENTS)}
    SELECT month(payment_date)::INT AS month, count(*) AS payments,
           sum(cents)::DECIMAL(18,2) AS revenue
    FROM declared GROUP BY ALL"""

REVENUE_YEAR_MONTH = f"""{with_ctes(PAYMENTS)}
    SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
           count(*) AS payments, count(DISTINCT customer_id) AS customers,
           sum(amount)::DECIMAL(18,2) AS revenue
    FROM repaired WHERE payment_date IS NOT NULL GROUP BY ALL"""

REVENUE_RECONCILE = f"""{with_ctes(PAYMENTS)}
    SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
           sum(mended)::DECIMAL(18,2) AS repaired_revenue,
           sum(typed)::DECIMAL(18,2) AS typed_revenue,
           (sum(mended) - sum(typed))::DECIMAL(18,2) AS difference
    FROM (SELECT payment_date, amount AS mended, 0 AS typed FROM repaired
          UNION ALL SELECT payment_date, 0, cents FROM declared)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

SQL_OVER_VIEW = f"""{with_ctes(PAYMENTS)}
    SELECT staff_id, count(*) AS payments, sum(amount)::DECIMAL(18,2) AS revenue
    FROM repaired GROUP BY ALL"""
