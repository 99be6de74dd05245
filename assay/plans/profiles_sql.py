"""Reference SQL (DuckDB) for the parcel profiles and sales distributions."""

from .housing_sql import ACQUIRED_CTE

# Parcel columns in stored order, with their declared types.
_PARCEL_COLUMNS = [
    ("id", "bigint"), ("parcelid", "bigint"), ("airconditioningtypeid", "bigint"), ("architecturalstyletypeid", "bigint"),
    ("basementsqft", "double"), ("bathroomcnt", "double"), ("bedroomcnt", "double"), ("buildingclasstypeid", "bigint"),
    ("buildingqualitytypeid", "bigint"), ("calculatedbathnbr", "double"), ("decktypeid", "bigint"),
    ("finishedfloor1squarefeet", "double"), ("calculatedfinishedsquarefeet", "double"), ("finishedsquarefeet12", "double"),
    ("finishedsquarefeet13", "double"), ("fips", "double"), ("fireplacecnt", "double"), ("fullbathcnt", "double"),
    ("garagecarcnt", "double"), ("garagetotalsqft", "double"), ("hashottuborspa", "double"), ("heatingorsystemtypeid", "bigint"),
    ("latitude", "double"), ("longitude", "double"), ("lotsizesquarefeet", "double"), ("poolcnt", "double"),
    ("poolsizesum", "double"), ("pooltypeid10", "double"), ("pooltypeid2", "double"), ("pooltypeid7", "double"),
    ("propertycountylandusecode", "string"), ("propertylandusetypeid", "bigint"), ("propertyzoningdesc", "string"),
    ("rawcensustractandblock", "double"), ("regionidcity", "double"), ("regionidcounty", "double"),
    ("regionidneighborhood", "double"), ("regionidzip", "double"), ("roomcnt", "double"), ("storytypeid", "bigint"),
    ("threequarterbathnbr", "double"), ("typeconstructiontypeid", "bigint"), ("unitcnt", "double"),
    ("yardbuildingsqft17", "double"), ("yearbuilt", "double"), ("numberofstories", "double"), ("fireplaceflag", "string"),
    ("structuretaxvaluedollarcnt", "double"), ("taxvaluedollarcnt", "double"), ("assessmentyear", "double"),
    ("landtaxvaluedollarcnt", "double"), ("taxamount", "double"), ("taxdelinquencyflag", "string"),
    ("taxdelinquencyyear", "double"), ("censustractandblock", "double"),
]
_ACQUIRED_EXTRA = [("logerror", "double"), ("transactiondate", "date")] + [
    (f"{s}desc", "string") for s in ("airconditioning", "architecturalstyle", "buildingclass", "heatingorsystem",
                                     "propertylanduse", "story", "typeconstruction")]


def _missing(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"{c} IS NULL"


def _null_profile(cols, source: str, prefix: str = "") -> str:
    parts = [
        f"SELECT '{c}' AS name, {i + 1} AS position, count(*) FILTER (WHERE {_missing(c, t)})::BIGINT AS num_rows_missing, "
        f"count(*) FILTER (WHERE {_missing(c, t)}) / count(*)::DOUBLE AS pct_rows_missing FROM {source}"
        for i, (c, t) in enumerate(cols)
    ]
    return prefix + "\nUNION ALL\n".join(parts)


NULL_PROFILE = _null_profile(_PARCEL_COLUMNS, "parcels")
ACQUIRED_NULL_PROFILE = _null_profile(_PARCEL_COLUMNS + _ACQUIRED_EXTRA, "acquired", ACQUIRED_CTE)

SCHEMA_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, {i + 1} AS position, '{t}' AS data_type, count({c})::BIGINT AS non_null, "
    f"count(*)::BIGINT AS n_rows, {len(_PARCEL_COLUMNS)} AS n_columns FROM parcels"
    for i, (c, t) in enumerate(_PARCEL_COLUMNS)
)

DESCRIBE_NUMERIC = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {c}::DOUBLE AS v FROM parcels WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"
    for c, t in _PARCEL_COLUMNS if t != "string"
)

VALUE_COUNTS = """
SELECT value, n, row_number() OVER (ORDER BY n DESC, value::BLOB)::INTEGER AS rank
FROM (SELECT propertycountylandusecode AS value, count(*)::BIGINT AS n FROM parcels
      WHERE propertycountylandusecode IS NOT NULL GROUP BY 1)
"""

HEAD_ROWS = "SELECT * FROM parcels ORDER BY id LIMIT 5"

ZERO_VALUE_AUDIT = """
SELECT id, parcelid, 'calculatedfinishedsquarefeet' AS column_name FROM parcels WHERE calculatedfinishedsquarefeet = 0
UNION ALL SELECT id, parcelid, 'lotsizesquarefeet' FROM parcels WHERE lotsizesquarefeet = 0
UNION ALL SELECT id, parcelid, 'bedroomcnt' FROM parcels WHERE bedroomcnt = 0
"""

SQFT_IQR_OUTLIERS = """
WITH q AS (SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q1,
                  quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q3
           FROM parcels WHERE calculatedfinishedsquarefeet IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT id, parcelid, calculatedfinishedsquarefeet AS sqft,
  CASE WHEN calculatedfinishedsquarefeet < lower_fence THEN 'lower' ELSE 'upper' END AS side, lower_fence, upper_fence
FROM parcels, f
WHERE calculatedfinishedsquarefeet < lower_fence OR calculatedfinishedsquarefeet > upper_fence
"""


def histogram_sql(source: str, column: str, bins: int) -> str:
    from .housing_sql import _equal_bins

    return f"""
WITH v AS (SELECT {column}::DOUBLE AS x FROM {source} WHERE {column} IS NOT NULL),
ext AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (SELECT {_equal_bins('x', 'ext.lo', 'ext.hi', bins)} AS bin FROM v, ext),
spine AS (SELECT b AS bin, ext.lo + (b - 1) * ((ext.hi - ext.lo) / {bins}.0) AS bin_low,
                 CASE WHEN b = {bins} THEN ext.hi ELSE ext.lo + b * ((ext.hi - ext.lo) / {bins}.0) END AS bin_high
          FROM range(1, {bins + 1}) r(b), ext)
SELECT s.bin::INTEGER AS bin, s.bin_low, s.bin_high, count(b.bin)::BIGINT AS n
FROM spine s LEFT JOIN binned b ON b.bin = s.bin GROUP BY ALL
"""


HISTOGRAM = histogram_sql("valuations", "logerror", 20)

REFERENCE_SQL = {
    "null_profile": NULL_PROFILE,
    "acquired_null_profile": ACQUIRED_NULL_PROFILE,
    "schema_profile": SCHEMA_PROFILE,
    "describe_numeric": DESCRIBE_NUMERIC,
    "value_counts": VALUE_COUNTS,
    "head_rows": HEAD_ROWS,
    "zero_value_audit": ZERO_VALUE_AUDIT,
    "sqft_iqr_outliers": SQFT_IQR_OUTLIERS,
    "histogram": HISTOGRAM,
}
