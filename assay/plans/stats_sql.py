"""Reference SQL (DuckDB) for the significance tests on the clean housing and tax-model rows.

DuckDB has no incomplete beta function; I(x; a, b) is summed from its series
sum over n of x^(a+n) (1-x)^b G(a+b+n) / (G(a+1+n) G(b)), G the gamma function,
using the symmetry I(x; a, b) = 1 - I(1-x; b, a) where that converges faster.
"""

from .housing_sql import CLEAN_CTE
from .profiles_sql import _ACQUIRED_EXTRA, _PARCEL_COLUMNS
from .housing_sql import ACQUIRED_CTE
from .tax_model_sql import MODELLING_CTE


def _series(x: str, a: str, b: str) -> str:
    j = "series_j"
    return (f"(SELECT sum(exp(({a} + {j}) * ln({x}) + ({b}) * ln(1 - ({x})) + lgamma({a} + {b} + {j}) "
            f"- lgamma({a} + 1 + {j}) - lgamma({b}))) FROM range(2000) series_terms({j}))")


def ibeta(x: str, a: str, b: str) -> str:
    """SQL for the regularised incomplete beta I(x; a, b)."""
    return (f"(CASE WHEN ({x}) <= 0 THEN 0.0 WHEN ({x}) >= 1 THEN 1.0 "
            f"WHEN 1 - ({x}) < 0.5 AND (({a}) + ({b})) * (1 - ({x})) < 200 THEN 1 - {_series(f'(1 - ({x}))', b, a)} "
            f"ELSE {_series(x, a, b)} END)")


def t_p(t: str, dof: str) -> str:
    return ibeta(f"({dof}) / (({dof}) + ({t}) * ({t}))", f"(({dof}) / 2.0)", "0.5")


def _corr_p(r: str, m: str) -> str:
    t = f"({r} * sqrt(({m} - 2) / (1 - {r} * {r})))"
    return f"CASE WHEN {r} IS NULL OR {m} < 3 THEN NULL WHEN abs({r}) >= 1 THEN 0.0 ELSE {t_p(t, f'({m} - 2)')} END"


def _r(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 THEN "
            f"greatest(-1, least(1, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END")


PEARSON_TEST = CLEAN_CTE + f""",
pairs AS (SELECT garage_sqft::DOUBLE AS x, abs(logerror) AS y FROM train WHERE garage_sqft IS NOT NULL),
s AS (SELECT count(*)::BIGINT AS m, CASE WHEN count(*) >= 3 THEN {_r('x', 'y')} END AS r FROM pairs)
SELECT 'garage_sqft' AS x, 'abs_logerror' AS y, m, r, {_corr_p('r', 'm')} AS p_value FROM s
"""

_SCREENED = ["sqft", "garage_sqft", "lot_sqft", "age", "structure_price", "price", "land_price", "tax_amount",
             "bath", "latitude", "longitude", "fireplace", "garage", "hottub_spa", "pool"]

FEATURE_RANKING = CLEAN_CTE + f""",
long AS (UNPIVOT (SELECT abs(logerror) AS y, {', '.join(f'{c}::DOUBLE AS {c}' for c in _SCREENED)} FROM train)
         ON {', '.join(_SCREENED)} INTO NAME Potential_Target VALUE x),
s AS (SELECT Potential_Target, count(*)::BIGINT AS m,
        CASE WHEN count(*) >= 3 THEN {_r('x', 'y')} END AS Coefficient FROM long GROUP BY Potential_Target),
p AS (SELECT Potential_Target, Coefficient, {_corr_p('Coefficient', 'm')} AS P_Value FROM s)
SELECT Potential_Target, Coefficient, P_Value, 1 - P_Value AS Minus_P,
  CASE WHEN 1 - P_Value >= 0.95 THEN 'Yes' ELSE 'No' END AS Keep,
  row_number() OVER (ORDER BY 1 - P_Value DESC NULLS LAST, Potential_Target)::INTEGER AS rank
FROM p
"""

COUNTY_ERROR_ANOVA = CLEAN_CTE + f""",
g AS (SELECT county_name, count(*) AS ng, avg(logerror) AS mg, var_pop(logerror) AS vg FROM train
      WHERE county_name IS NOT NULL GROUP BY county_name),
grand AS (SELECT avg(logerror) AS mu FROM train WHERE county_name IS NOT NULL),
t AS (SELECT count(*)::BIGINT AS k, sum(ng)::BIGINT AS n, sum(ng * (mg - mu) * (mg - mu)) AS ssb, sum(ng * vg) AS ssw
      FROM g, grand),
f AS (SELECT *, CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_stat FROM t)
SELECT k, n, k - 1 AS df_between, n - k AS df_within, f_stat,
  CASE WHEN f_stat IS NULL THEN NULL
       ELSE {ibeta('(n - k) / ((n - k) + (k - 1) * f_stat)', '((n - k) / 2.0)', '((k - 1) / 2.0)')} END AS p_value
FROM f
"""

GROUP_TTEST = CLEAN_CTE + f""",
mu AS (SELECT avg(logerror) AS overall_mean FROM train),
g AS (SELECT county_name, count(*)::BIGINT AS n, avg(logerror) AS m, stddev_samp(logerror) AS s FROM train
      WHERE county_name IS NOT NULL GROUP BY county_name),
t AS (SELECT g.*, mu.overall_mean,
        CASE WHEN n >= 2 AND s > 0 THEN (m - overall_mean) / (s / sqrt(n)) END AS t_stat FROM g, mu)
SELECT county_name, n, m AS mean_logerror, overall_mean, t_stat, p_value, coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, CASE WHEN t_stat IS NULL THEN NULL ELSE {t_p('t_stat', '(n - 1)')} END AS p_value FROM t)
"""

SPEARMAN_TEST = MODELLING_CTE + f""",
ranked AS (
  SELECT rank() OVER (ORDER BY tax_value) + (count(*) OVER (PARTITION BY tax_value) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY sq_feet) + (count(*) OVER (PARTITION BY sq_feet) - 1) / 2.0 AS ry
  FROM rows),
s AS (SELECT count(*)::BIGINT AS m, CASE WHEN count(*) >= 3 THEN {_r('rx', 'ry')} END AS rho FROM ranked)
SELECT 'tax_value' AS x, 'sq_feet' AS y, m, rho, {_corr_p('rho', 'm')} AS p_value FROM s
"""

_ACQ = _PARCEL_COLUMNS + _ACQUIRED_EXTRA


def _present(c: str, t: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if t == "double" else f"({c} IS NOT NULL)"


DROP_ALL_NULL_COLUMNS = ACQUIRED_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, count(*) FILTER (WHERE {_present(c, t)})::BIGINT AS non_null, "
    f"count(*) FILTER (WHERE {_present(c, t)}) = 0 AS dropped FROM acquired"
    for c, t in _ACQ
)

DROP_SPARSE_COLUMNS = ACQUIRED_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, count(*) FILTER (WHERE NOT {_present(c, t)})::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE NOT {_present(c, t)}) / count(*)::DOUBLE AS null_share, "
    f"count(*) FILTER (WHERE NOT {_present(c, t)}) / count(*)::DOUBLE > 0.25 AS dropped FROM acquired"
    for c, t in _ACQ if c != "parcelid"
)

_HELD = " + ".join(f"{_present(c, t)}::INTEGER" for c, t in _ACQ if c != "parcelid")
DROP_SPARSE_ROWS = ACQUIRED_CTE + f"SELECT * FROM acquired WHERE {_HELD} >= {int(0.75 * (len(_ACQ) - 1))}"

REFERENCE_SQL = {
    "pearson_test": PEARSON_TEST,
    "feature_ranking": FEATURE_RANKING,
    "county_error_anova": COUNTY_ERROR_ANOVA,
    "group_ttest": GROUP_TTEST,
    "spearman_test": SPEARMAN_TEST,
    "drop_all_null_columns": DROP_ALL_NULL_COLUMNS,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS,
    "drop_sparse_rows": DROP_SPARSE_ROWS,
}
