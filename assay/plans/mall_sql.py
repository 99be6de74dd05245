"""Reference SQL (DuckDB) for the mall customer jobs."""

from .profiles_sql import histogram_sql

_U7 = "('0x' || substr(md5('7:' || customer_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0"
_SPLIT = f"CASE WHEN {_U7} < 0.70 THEN 'train' WHEN {_U7} < 0.85 THEN 'test' ELSE 'validate' END"

MALL_ACQUIRE = "SELECT * FROM mall_customers"

MALL_SPLIT = f"SELECT customer_id, {_SPLIT} AS split FROM mall_customers"

ONE_HOT = """
SELECT customer_id, age, annual_income, spending_score,
  (gender IS NOT DISTINCT FROM 'Female')::INTEGER AS gender_Female
FROM mall_customers
"""

QUANTILES = "\nUNION ALL\n".join(
    f"SELECT {q} AS q, quantile_cont(age, {q}) AS value FROM mall_customers WHERE age IS NOT NULL"
    for q in ("0.05", "0.25", "0.75", "0.95")
)

_TRIM = """(SELECT quantile_cont(age, 0.05) AS p05, quantile_cont(age, 0.95) AS p95
            FROM mall_customers WHERE age IS NOT NULL)"""

QUANTILE_TRIM = f"SELECT m.* FROM mall_customers m, {_TRIM} q WHERE m.age > q.p05 AND m.age <= q.p95"

IQR_OUTLIERS = """
WITH q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3
           FROM mall_customers WHERE age IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT customer_id, age, CASE WHEN age < lower_fence THEN 'lower' ELSE 'upper' END AS side, lower_fence, upper_fence
FROM mall_customers, f WHERE age < lower_fence OR age > upper_fence
"""

MINMAX_SCALE = f"""
WITH s AS (SELECT *, {_SPLIT} AS split FROM mall_customers),
st AS (SELECT min(age) AS a0, max(age) AS a1, min(annual_income) AS i0, max(annual_income) AS i1
       FROM s WHERE split = 'train')
SELECT customer_id, split,
  CASE WHEN a1 = a0 AND age IS NOT NULL THEN 0.0 ELSE (age - a0)::DOUBLE / (a1 - a0) END AS age,
  CASE WHEN i1 = i0 AND annual_income IS NOT NULL THEN 0.0 ELSE (annual_income - i0)::DOUBLE / (i1 - i0) END AS annual_income
FROM s, st
"""

MALL_PREPARE = f"""
WITH t AS (SELECT m.*, (m.gender IS NOT DISTINCT FROM 'Female')::INTEGER AS gender_Female
           FROM mall_customers m, {_TRIM} q WHERE m.age > q.p05 AND m.age <= q.p95),
s AS (SELECT *, {_SPLIT} AS split FROM t),
st AS (SELECT min(age) AS a0, max(age) AS a1, min(annual_income) AS i0, max(annual_income) AS i1
       FROM s WHERE split = 'train')
SELECT customer_id,
  CASE WHEN split <> 'train' THEN age::DOUBLE WHEN a1 = a0 THEN 0.0 ELSE (age - a0)::DOUBLE / (a1 - a0) END AS age,
  CASE WHEN split <> 'train' THEN annual_income::DOUBLE WHEN annual_income IS NULL THEN NULL
       WHEN i1 = i0 THEN 0.0 ELSE (annual_income - i0)::DOUBLE / (i1 - i0) END AS annual_income,
  spending_score, gender_Female, split
FROM s, st
"""

VALUE_COUNTS_ALL = """
SELECT 'customer_id' AS column_name, customer_id::VARCHAR AS value, count(*)::BIGINT AS n FROM mall_customers GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*)::BIGINT FROM mall_customers GROUP BY 2
UNION ALL SELECT 'age', age::VARCHAR, count(*)::BIGINT FROM mall_customers GROUP BY 2
UNION ALL SELECT 'annual_income', annual_income::VARCHAR, count(*)::BIGINT FROM mall_customers GROUP BY 2
UNION ALL SELECT 'spending_score', spending_score::VARCHAR, count(*)::BIGINT FROM mall_customers GROUP BY 2
"""

MALL_SPENDING_HISTOGRAM = histogram_sql("mall_customers", "spending_score", 10)

MALL_EXACT_SPLIT = f"""
SELECT customer_id, CASE WHEN k <= 7 * n // 10 THEN 'train' WHEN k <= 7 * n // 10 + (n - 7 * n // 10) // 2 THEN 'test' ELSE 'validate' END AS split
FROM (SELECT customer_id, count(*) OVER () AS n, row_number() OVER (ORDER BY {_U7}, customer_id) AS k FROM mall_customers)
"""

REFERENCE_SQL = {
    "mall_exact_split": MALL_EXACT_SPLIT,
    "mall_acquire": MALL_ACQUIRE,
    "mall_split": MALL_SPLIT,
    "one_hot": ONE_HOT,
    "quantiles": QUANTILES,
    "quantile_trim": QUANTILE_TRIM,
    "iqr_outliers": IQR_OUTLIERS,
    "minmax_scale": MINMAX_SCALE,
    "mall_prepare": MALL_PREPARE,
    "value_counts_all": VALUE_COUNTS_ALL,
    "mall_spending_histogram": MALL_SPENDING_HISTOGRAM,
}
