"""Reference SQL (DuckDB) for the tax-model jobs that need no least-squares solve."""

_COLS = ["tax_value", "bedrooms", "baths", "bath_adv", "sq_feet", "squared_sq_feet", "lot_size", "year_built"]
_FINITE = " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in _COLS)

FINITE_ROWS = f"SELECT * FROM assessments WHERE {_FINITE}"

MODELLING_CTE = f"""
WITH rows AS (
  SELECT *, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || parcelid::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
        FROM assessments WHERE fips IN (6037, 6059, 6111) AND {_FINITE})
),
train AS (SELECT * FROM rows WHERE split = 'train')
"""

SEGMENT_SPLIT = MODELLING_CTE + "SELECT parcelid, fips, tax_value, bedrooms, baths, sq_feet FROM rows"

BASELINE_PREDICTIONS = MODELLING_CTE + """
SELECT parcelid, tax_value AS target, b.m AS baseline_mean, b.md AS baseline_median
FROM train, (SELECT trunc(avg(tax_value))::DOUBLE AS m, trunc(quantile_cont(tax_value, 0.5))::DOUBLE AS md FROM train) b
"""

TARGET_CORRELATIONS = MODELLING_CTE + """,
r AS (
  SELECT s.model_set, s.variable,
    CASE s.variable WHEN 'tax_value' THEN c.r_tax_value WHEN 'bedrooms' THEN c.r_bedrooms WHEN 'baths' THEN c.r_baths
      WHEN 'sq_feet' THEN c.r_sq_feet WHEN 'bath_adv' THEN c.r_bath_adv WHEN 'squared_sq_feet' THEN c.r_squared_sq_feet
      WHEN 'lot_size' THEN c.r_lot_size WHEN 'year_built' THEN c.r_year_built END AS r
  FROM (VALUES ('simple', 'tax_value'), ('simple', 'bedrooms'), ('simple', 'baths'), ('simple', 'sq_feet'),
               ('complex', 'tax_value'), ('complex', 'bedrooms'), ('complex', 'bath_adv'),
               ('complex', 'squared_sq_feet'), ('complex', 'lot_size'), ('complex', 'year_built')) s(model_set, variable),
  (SELECT """ + ", ".join(
    f"CASE WHEN stddev_pop({c}) > 0 AND stddev_pop(tax_value) > 0 THEN greatest(-1, least(1, covar_pop({c}, tax_value) / "
    f"(stddev_pop({c}) * stddev_pop(tax_value)))) END AS r_{c}" for c in _COLS) + """ FROM rows) c
)
SELECT model_set, variable, r,
  row_number() OVER (PARTITION BY model_set ORDER BY r DESC NULLS LAST, variable)::INTEGER AS rank
FROM r
"""

BOX_STATS = MODELLING_CTE + """,
long AS (UNPIVOT (SELECT """ + ", ".join(_COLS) + """ FROM rows) ON """ + ", ".join(_COLS) + """ INTO NAME variable VALUE value),
q AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.variable, count(*)::BIGINT AS n, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
  min(CASE WHEN l.value >= f.lo THEN l.value END) AS whisker_low,
  max(CASE WHEN l.value <= f.hi THEN l.value END) AS whisker_high,
  count(CASE WHEN l.value < f.lo OR l.value > f.hi THEN 1 END)::BIGINT AS n_outliers
FROM long l JOIN f ON l.variable = f.variable GROUP BY l.variable
"""


def _grouped_hist() -> str:
    from .housing_sql import _equal_bins

    parts = []
    for v, b in (("tax_value", 50), ("sq_feet", 50), ("bedrooms", 4), ("baths", 4)):
        parts.append(f"""
SELECT '{v}' AS variable, g.fips, s.b::INTEGER AS bin,
  e.lo + (s.b - 1) * ((e.hi - e.lo) / {b}.0) AS bin_low,
  CASE WHEN s.b = {b} THEN e.hi ELSE e.lo + s.b * ((e.hi - e.lo) / {b}.0) END AS bin_high,
  (SELECT count(*) FROM rows r WHERE r.fips = g.fips AND {_equal_bins('r.' + v, 'e.lo', 'e.hi', b)} = s.b)::BIGINT AS n
FROM (SELECT DISTINCT fips FROM rows) g, range(1, {b + 1}) s(b),
     (SELECT min({v}) AS lo, max({v}) AS hi FROM rows) e""")
    return MODELLING_CTE + "\nUNION ALL\n".join(parts)


GROUPED_HISTOGRAM = _grouped_hist()

DROP_INCOMPLETE_ROWS = "SELECT * FROM assessments WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c not in ("parcelid", "fips") else "")
    for c in ["parcelid", "fips", *_COLS]
)

REFERENCE_SQL = {
    "finite_rows": FINITE_ROWS,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "segment_split": SEGMENT_SPLIT,
    "baseline_predictions": BASELINE_PREDICTIONS,
    "target_correlations": TARGET_CORRELATIONS,
    "box_stats": BOX_STATS,
    "grouped_histogram": GROUPED_HISTOGRAM,
}


def _ols3(source: str, by: str | None) -> str:
    """Least squares of tax_value on bedrooms, baths, sq_feet from centred moments, solved
    in closed form (3 x 3 cofactors); one row per ``by`` value."""
    g = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    x = ["bedrooms", "baths", "sq_feet"]
    cov = ", ".join(f"covar_pop({x[i]}, {x[j]}) AS c{i + 1}{j + 1}" for i in range(3) for j in range(i, 3))
    cy = ", ".join(f"covar_pop({x[i]}, tax_value) AS y{i + 1}" for i in range(3))
    means = ", ".join(f"avg({x[i]}) AS m{i + 1}" for i in range(3))
    return f"""
mom AS (SELECT {g}count(*)::BIGINT AS n, avg(tax_value) AS my, {means}, {cov}, {cy} FROM {source}{group}),
inv AS (SELECT *, c22 * c33 - c23 * c23 AS i11, c13 * c23 - c12 * c33 AS i12, c12 * c23 - c13 * c22 AS i13,
               c11 * c33 - c13 * c13 AS i22, c12 * c13 - c11 * c23 AS i23, c11 * c22 - c12 * c12 AS i33 FROM mom),
det AS (SELECT *, c11 * i11 + c12 * i12 + c13 * i13 AS d FROM inv),
coef AS (SELECT {g}n, (i11 * y1 + i12 * y2 + i13 * y3) / d AS b1, (i12 * y1 + i22 * y2 + i23 * y3) / d AS b2,
                (i13 * y1 + i23 * y2 + i33 * y3) / d AS b3, my, m1, m2, m3 FROM det),
fit AS (SELECT {g}n, my - b1 * m1 - b2 * m2 - b3 * m3 AS b0, b1, b2, b3 FROM coef)"""


def _metrics(long: str) -> str:
    """Metrics per Model over a (Model, y, yhat, p) relation."""
    return f"""
mean_y AS (SELECT Model, avg(y) AS my FROM {long} GROUP BY Model),
metrics AS (
  SELECT l.Model, count(*)::BIGINT AS n, sum((l.yhat - m.my) * (l.yhat - m.my)) AS ESS,
    sum((l.y - l.yhat) * (l.y - l.yhat)) AS SSE, sum((l.y - m.my) * (l.y - m.my)) AS SST, any_value(l.p) AS p
  FROM {long} l JOIN mean_y m ON l.Model = m.Model GROUP BY l.Model)
SELECT Model, n, ESS, SSE, ESS + SSE AS TSS, SSE / n AS MSE, sqrt(SSE / n) AS RMSE,
  CASE WHEN SST > 0 THEN 1 - SSE / SST END AS R2,
  CASE WHEN n - p - 1 > 0 AND SST > 0 THEN 1 - (SSE / SST) * (n - 1) / (n - p - 1) END AS AdjR2
FROM metrics"""


_POOLED = MODELLING_CTE + "," + _ols3("train", None)

OLS_POOLED = _POOLED + """
SELECT term, coefficient, n FROM fit,
  LATERAL (VALUES ('intercept', b0), ('bedrooms', b1), ('baths', b2), ('sq_feet', b3)) t(term, coefficient)
"""

_SCORED = _POOLED + """,
scored AS (SELECT t.*, f.b0 + f.b1 * t.bedrooms + f.b2 * t.baths + f.b3 * t.sq_feet AS yhat FROM train t, fit f)"""

REGRESSION_METRICS = _SCORED + """,
long AS (SELECT 'simple_model' AS Model, tax_value AS y, yhat, 3 AS p FROM scored),""" + _metrics("long")

BEATS_BASELINE = _SCORED + """
SELECT sum((tax_value - yhat) * (tax_value - yhat)) AS sse_model,
  (SELECT sum((tax_value - m) * (tax_value - m)) FROM train, (SELECT avg(tax_value) AS m FROM train)) AS sse_baseline,
  sum((tax_value - yhat) * (tax_value - yhat)) < (SELECT sum((tax_value - m) * (tax_value - m))
    FROM train, (SELECT avg(tax_value) AS m FROM train)) AS better
FROM scored
"""

_BASE = """
base AS (SELECT trunc(avg(tax_value))::DOUBLE AS bm, trunc(quantile_cont(tax_value, 0.5))::DOUBLE AS bmd FROM train)"""

COMPARE_MODELS = _SCORED + "," + _BASE + """,
long AS (
  SELECT 'target' AS Model, tax_value AS y, tax_value AS yhat, 0 AS p FROM scored
  UNION ALL SELECT 'baseline_mean', tax_value, bm, 0 FROM scored, base
  UNION ALL SELECT 'baseline_median', tax_value, bmd, 0 FROM scored, base
  UNION ALL SELECT 'simple_model', tax_value, yhat, 3 FROM scored),""" + _metrics("long")

MODEL_LADDER_SIMPLE = _SCORED + "," + _BASE + "," + _ols3("train", "fips").replace("mom AS", "cmom AS").replace(
    "FROM mom", "FROM cmom").replace("inv AS", "cinv AS").replace("FROM inv", "FROM cinv").replace(
    "det AS", "cdet AS").replace("FROM det", "FROM cdet").replace("coef AS", "ccoef AS").replace(
    "FROM coef", "FROM ccoef").replace("fit AS", "cfit AS") + """,
long AS (
  SELECT 'target' AS Model, tax_value AS y, tax_value AS yhat, 0 AS p FROM scored
  UNION ALL SELECT 'baseline_mean', tax_value, bm, 0 FROM scored, base
  UNION ALL SELECT 'baseline_median', tax_value, bmd, 0 FROM scored, base
  UNION ALL SELECT 'simple_model', tax_value, yhat, 3 FROM scored
  UNION ALL SELECT CASE t.fips WHEN 6037 THEN 'la_simple_model' WHEN 6059 THEN 'or_simple_model'
                               ELSE 'vent_simple_model' END,
    t.tax_value, c.b0 + c.b1 * t.bedrooms + c.b2 * t.baths + c.b3 * t.sq_feet, 3
  FROM train t JOIN cfit c ON t.fips = c.fips),""" + _metrics("long")

REFERENCE_SQL.update({
    "ols_pooled": OLS_POOLED,
    "regression_metrics": REGRESSION_METRICS,
    "beats_baseline": BEATS_BASELINE,
    "compare_models": COMPARE_MODELS,
    "model_ladder_simple": MODEL_LADDER_SIMPLE,
})


def _ols_k(source: str, by: str, feats: list[str], prefix: str) -> str:
    """Least squares of tax_value on ``feats`` per ``by`` value: the normal equations on
    correlation scale, solved by Gauss-Jordan elimination, one CTE per pivot.  Defines
    ``<prefix>fit`` with columns by, n, b0, b1..bp."""
    p = len(feats)
    idx = range(p)
    cov = ", ".join(f"covar_pop({feats[i]}, {feats[j]}) AS c{i}_{j}" for i in idx for j in idx)
    parts = [f"""{prefix}mom AS (SELECT {by}, count(*)::BIGINT AS n, avg(tax_value) AS my,
  {', '.join(f'avg({f}) AS m{i}' for i, f in enumerate(feats))}, {cov},
  {', '.join(f'covar_pop({f}, tax_value) AS cy{i}' for i, f in enumerate(feats))} FROM {source} GROUP BY {by})"""]
    keep = f"{by}, n, my, " + ", ".join(f"m{i}, s{i}" for i in idx)
    parts.append(f"""{prefix}s0 AS (SELECT {by}, n, my, {', '.join(f'm{i}, sqrt(c{i}_{i}) AS s{i}' for i in idx)},
  {', '.join(f'c{i}_{j} / (sqrt(c{i}_{i}) * sqrt(c{j}_{j})) AS a{i}_{j}' for i in idx for j in idx)},
  {', '.join(f'cy{i} / sqrt(c{i}_{i}) AS r{i}' for i in idx)} FROM {prefix}mom)""")
    for k in idx:
        cols = []
        for i in idx:
            for j in idx:
                if i == k:
                    cols.append(f"a{k}_{j} / a{k}_{k} AS a{i}_{j}")
                else:
                    cols.append(f"a{i}_{j} - a{i}_{k} / a{k}_{k} * a{k}_{j} AS a{i}_{j}")
            cols.append(f"r{k} / a{k}_{k} AS r{i}" if i == k else f"r{i} - a{i}_{k} / a{k}_{k} * r{k} AS r{i}")
        parts.append(f"{prefix}s{k + 1} AS (SELECT {keep}, {', '.join(cols)} FROM {prefix}s{k})")
    betas = ", ".join(f"r{i} / s{i} AS b{i + 1}" for i in idx)
    parts.append(f"{prefix}beta AS (SELECT {keep}, {betas} FROM {prefix}s{p})")
    b0 = "my - " + " - ".join(f"b{i + 1} * m{i}" for i in idx)
    parts.append(f"{prefix}fit AS (SELECT {by}, n, {b0} AS b0, {', '.join(f'b{i + 1}' for i in idx)} FROM {prefix}beta)")
    return ",\n".join(parts)


def _pred(alias: str, fit: str, feats: list[str]) -> str:
    return f"{fit}.b0 + " + " + ".join(f"{fit}.b{i + 1} * {alias}.{f}" for i, f in enumerate(feats))


_COMPLEX = ["bedrooms", "bath_adv", "squared_sq_feet", "lot_size", "year_built"]
_COUNTY = "CASE {a}.fips WHEN 6037 THEN 'la_{k}_model' WHEN 6059 THEN 'or_{k}_model' ELSE 'vent_{k}_model' END"
_CX = MODELLING_CTE + ",\n" + _ols_k("train", "fips", _COMPLEX, "x")

OLS_BY_SEGMENT = _CX + """
SELECT fips, term, coefficient, n FROM xfit,
  LATERAL (VALUES ('intercept', b0), ('bedrooms', b1), ('bath_adv', b2), ('squared_sq_feet', b3),
                  ('lot_size', b4), ('year_built', b5)) t(term, coefficient)
"""

RESIDUALS = _CX + f"""
SELECT t.parcelid, t.fips, t.tax_value AS y, {_pred('t', 'xfit', _COMPLEX)} AS yhat,
  t.tax_value - ({_pred('t', 'xfit', _COMPLEX)}) AS residual
FROM train t JOIN xfit ON t.fips = xfit.fips
"""

_LADDER_HEAD = """
  SELECT 'target' AS Model, tax_value AS y, tax_value AS yhat, 0 AS p FROM scored
  UNION ALL SELECT 'baseline_mean', tax_value, bm, 0 FROM scored, base
  UNION ALL SELECT 'baseline_median', tax_value, bmd, 0 FROM scored, base
  UNION ALL SELECT 'simple_model', tax_value, yhat, 3 FROM scored"""

_CSIMPLE = _ols3("train", "fips").replace("mom AS", "cmom AS").replace("FROM mom", "FROM cmom").replace(
    "inv AS", "cinv AS").replace("FROM inv", "FROM cinv").replace("det AS", "cdet AS").replace(
    "FROM det", "FROM cdet").replace("coef AS", "ccoef AS").replace("FROM coef", "FROM ccoef").replace("fit AS", "cfit AS")

_SIMPLE_COUNTY = f"""
  UNION ALL SELECT {_COUNTY.format(a='t', k='simple')}, t.tax_value, c.b0 + c.b1 * t.bedrooms + c.b2 * t.baths + c.b3 * t.sq_feet, 3
  FROM train t JOIN cfit c ON t.fips = c.fips"""


def _complex_county(rows: str) -> str:
    return f"""
  UNION ALL SELECT {_COUNTY.format(a='t', k='complex')}, t.tax_value, {_pred('t', 'xfit', _COMPLEX)}, 5
  FROM {rows} t JOIN xfit ON t.fips = xfit.fips"""


MODEL_LADDER_COMPLEX = (_SCORED + "," + _BASE + "," + _CSIMPLE + ",\n" + _ols_k("train", "fips", _COMPLEX, "x")
                        + ",\nlong AS (" + _LADDER_HEAD + _SIMPLE_COUNTY + _complex_county("train") + "),"
                        + _metrics("long"))

MODEL_HOLDOUT = (_SCORED + "," + _BASE + ",\n" + _ols_k("train", "fips", _COMPLEX, "x")
                 + ",\ntest AS (SELECT * FROM rows WHERE split = 'test'),\nlong AS (" + _LADDER_HEAD
                 + _complex_county("test") + ")," + _metrics("long"))

EXPLAINED_SHARE = f"SELECT Model, AdjR2 AS explained, 1 - AdjR2 AS unexplained FROM ({MODEL_LADDER_COMPLEX})"

REFERENCE_SQL.update({
    "ols_by_segment": OLS_BY_SEGMENT,
    "residuals": RESIDUALS,
    "model_ladder_complex": MODEL_LADDER_COMPLEX,
    "model_holdout": MODEL_HOLDOUT,
    "explained_share": EXPLAINED_SHARE,
})
