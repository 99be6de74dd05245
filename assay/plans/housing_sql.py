"""Reference SQL (DuckDB) for the housing jobs, over the stored tables as views.

The cleaning text hard-codes the column decisions that the Spark job takes
from the data (which columns are empty or sparse on these tables), so it
checks the job's result on these tables, not its rules in general.
"""

# Every sale on each parcel's latest recorded date.
LATEST_PER_KEY = """
SELECT v.parcelid, v.logerror, v.transactiondate
FROM valuations v
JOIN (SELECT parcelid, max(transactiondate) AS d FROM valuations
      WHERE transactiondate IS NOT NULL GROUP BY parcelid) m
  ON v.parcelid = m.parcelid AND v.transactiondate = m.d
"""

GROUP_MAX = """
SELECT parcelid, max(transactiondate) AS max_transactiondate, count(*)::BIGINT AS n_sales
FROM valuations GROUP BY parcelid
"""

DISTINCT_ROWS = "SELECT DISTINCT parcelid, logerror, transactiondate FROM valuations"

_DESCRIBED = """
SELECT p.*, ac.airconditioningdesc, ar.architecturalstyledesc, bc.buildingclassdesc,
       hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
FROM parcels p
LEFT JOIN airconditioningtype ac ON p.airconditioningtypeid = ac.airconditioningtypeid
LEFT JOIN architecturalstyletype ar ON p.architecturalstyletypeid = ar.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON p.buildingclasstypeid = bc.buildingclasstypeid
LEFT JOIN heatingorsystemtype hs ON p.heatingorsystemtypeid = hs.heatingorsystemtypeid
LEFT JOIN propertylandusetype lu ON p.propertylandusetypeid = lu.propertylandusetypeid
LEFT JOIN storytype st ON p.storytypeid = st.storytypeid
LEFT JOIN typeconstructiontype tc ON p.typeconstructiontypeid = tc.typeconstructiontypeid
"""

LOOKUP_JOIN = _DESCRIBED

_DESCS = ("airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, "
          "propertylandusedesc, storydesc, typeconstructiondesc")

# Latest sale of each located single-family parcel up to the cut-off.
ACQUIRED_CTE = f"""
WITH latest AS ({LATEST_PER_KEY}),
described AS ({_DESCRIBED}),
acquired AS (
  SELECT d.* EXCLUDE ({_DESCS}), l.logerror, l.transactiondate, {', '.join('d.' + c for c in _DESCS.split(', '))}
  FROM described d JOIN latest l ON d.parcelid = l.parcelid
  WHERE d.propertylandusedesc = 'Single Family Residential'
    AND l.transactiondate <= DATE '2017-12-31'
    AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
)
"""

HOUSING_ACQUIRE = ACQUIRED_CTE + "SELECT * FROM acquired"

# Stages 1 to 4: empty and id columns dropped, renamed, zero-filled, deduplicated on
# every column but the key, pool flag folded in, sparse columns and incomplete rows dropped.
STAGE_FOUR_CTE = ACQUIRED_CTE + """,
filled AS (
  SELECT parcelid, basementsqft, bathroomcnt AS bath, bedroomcnt AS beds, calculatedbathnbr,
    finishedfloor1squarefeet, calculatedfinishedsquarefeet AS sqft, finishedsquarefeet12, finishedsquarefeet13,
    fips, coalesce(fireplacecnt, 0) AS fireplace, coalesce(fullbathcnt, 0) AS fullbath,
    coalesce(garagecarcnt, 0) AS garage, coalesce(garagetotalsqft, 0) AS garage_sqft,
    coalesce(hashottuborspa, 0) AS hottub_spa, latitude, longitude, lotsizesquarefeet AS lot_sqft,
    coalesce(poolcnt, 0) AS pool, poolsizesum, coalesce(pooltypeid10, 0) AS pool_10,
    coalesce(pooltypeid2, 0) AS pool_2, coalesce(pooltypeid7, 0) AS pool_7,
    propertycountylandusecode AS county_land_code, propertyzoningdesc, rawcensustractandblock,
    regionidcity AS city_id, regionidcounty, regionidneighborhood, regionidzip AS zip, roomcnt,
    threequarterbathnbr, coalesce(unitcnt, 0) AS unit, yardbuildingsqft17, yearbuilt AS year_built,
    numberofstories, fireplaceflag, structuretaxvaluedollarcnt AS structure_price, taxvaluedollarcnt AS price,
    assessmentyear, landtaxvaluedollarcnt AS land_price, taxamount AS tax_amount, taxdelinquencyflag,
    taxdelinquencyyear, censustractandblock, logerror, transactiondate, airconditioningdesc,
    architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, propertylandusedesc, storydesc,
    typeconstructiondesc
  FROM acquired
),
deduped AS (SELECT * EXCLUDE (parcelid), min(parcelid) AS parcelid FROM filled GROUP BY ALL),
stage_four AS (
  SELECT parcelid, bath, beds, calculatedbathnbr, sqft, finishedsquarefeet12, fips, fireplace, fullbath,
    garage, garage_sqft, hottub_spa, latitude, longitude, lot_sqft,
    CASE WHEN pool = 0 AND pool_10 = 1 THEN 1 ELSE pool END AS pool,
    county_land_code, rawcensustractandblock, city_id, regionidcounty, zip, roomcnt, unit, year_built,
    structure_price, price, assessmentyear, land_price, tax_amount, censustractandblock, logerror,
    transactiondate, propertylandusedesc
  FROM deduped
  WHERE bath IS NOT NULL AND beds IS NOT NULL AND calculatedbathnbr IS NOT NULL AND sqft IS NOT NULL
    AND finishedsquarefeet12 IS NOT NULL AND fips IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND lot_sqft IS NOT NULL AND county_land_code IS NOT NULL AND rawcensustractandblock IS NOT NULL
    AND city_id IS NOT NULL AND regionidcounty IS NOT NULL AND zip IS NOT NULL AND roomcnt IS NOT NULL
    AND year_built IS NOT NULL AND structure_price IS NOT NULL AND price IS NOT NULL
    AND assessmentyear IS NOT NULL AND land_price IS NOT NULL AND tax_amount IS NOT NULL
    AND censustractandblock IS NOT NULL AND transactiondate IS NOT NULL AND propertylandusedesc IS NOT NULL
)
"""

HANDLE_MISSING = STAGE_FOUR_CTE + "SELECT * FROM stage_four"

# Stages 5 to 7: rule filters, truncation toward zero, derived columns.
CLEAN_CTE = STAGE_FOUR_CTE + """,
ruled AS (
  SELECT * FROM stage_four
  WHERE zip <= 99950 AND bath <> 0 AND bath < 7 AND beds <> 0 AND beds < 7
    AND sqft >= 300 AND sqft <= 6000 AND logerror > -0.55 AND logerror < 0.55 AND unit NOT IN (2, 3)
),
truncated AS (
  SELECT parcelid, trunc(sqft)::BIGINT AS sqft, trunc(garage_sqft)::BIGINT AS garage_sqft,
    trunc(lot_sqft)::BIGINT AS lot_sqft, trunc(year_built)::BIGINT AS year_built,
    trunc(structure_price)::BIGINT AS structure_price, trunc(price)::BIGINT AS price,
    trunc(land_price)::BIGINT AS land_price, trunc(tax_amount)::BIGINT AS tax_amount,
    trunc(bath)::BIGINT AS bath, trunc(beds)::BIGINT AS beds, trunc(city_id)::BIGINT AS city_id,
    trunc(zip)::BIGINT AS zip, trunc(latitude)::BIGINT AS latitude, trunc(longitude)::BIGINT AS longitude,
    trunc(fireplace)::BIGINT AS fireplace, trunc(garage)::BIGINT AS garage,
    trunc(hottub_spa)::BIGINT AS hottub_spa, trunc(pool)::BIGINT AS pool, trunc(fips)::BIGINT AS fips,
    CASE trim(county_land_code) WHEN '010G' THEN '0106' WHEN '010M' THEN '0107'
         ELSE trim(county_land_code) END AS land_code,
    logerror
  FROM ruled
),
clean AS (
  SELECT parcelid, sqft, garage_sqft, lot_sqft, 2017 - year_built AS age, structure_price, price,
    land_price, tax_amount, bath, beds,
    CASE WHEN bath = 0 THEN NULL ELSE round_even(beds::DOUBLE / bath * 100, 0) / 100 END AS bed_bath_ratio,
    city_id, zip, latitude, longitude, fireplace, garage, hottub_spa, pool,
    CASE WHEN regexp_full_match(land_code, '[0-9]+') THEN TRY_CAST(land_code AS BIGINT) END AS county_land_code,
    CASE county_name WHEN 'LA' THEN 0 WHEN 'LA_city' THEN 1 WHEN 'Ventura' THEN 2 WHEN 'Orange' THEN 3 END::INTEGER
      AS county_number,
    county_name, logerror
  FROM (SELECT *, CASE WHEN fips = 6037 AND city_id = 12447 THEN 'LA_city' WHEN fips = 6037 THEN 'LA'
                       WHEN fips = 6059 THEN 'Orange' WHEN fips = 6111 THEN 'Ventura' END AS county_name
        FROM truncated)
),
split AS (
  SELECT *, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || parcelid::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u FROM clean)
),
train AS (SELECT * EXCLUDE (u, split) FROM split WHERE split = 'train')
"""

HOUSING_CLEAN = CLEAN_CTE + "SELECT * FROM clean"

SPLIT_THREE_WAY = CLEAN_CTE + "SELECT parcelid, logerror, split FROM split"

_SCALED9 = ["garage_sqft", "age", "beds", "garage", "fireplace", "bath", "bed_bath_ratio", "lot_sqft", "tax_amount"]
_ALL23 = ["sqft", "garage_sqft", "lot_sqft", "age", "structure_price", "price", "land_price", "tax_amount",
          "bath", "beds", "bed_bath_ratio", "city_id", "zip", "latitude", "longitude", "fireplace", "garage",
          "hottub_spa", "pool", "county_land_code", "county_number", "county_name", "logerror"]


def _scaled(col: str, stats: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {stats}.s_{col} = 0 THEN 0.0 "
            f"ELSE ({col} - {stats}.m_{col}) / {stats}.s_{col} END AS {col}")


def _stats(cols: list[str]) -> str:
    return ", ".join([f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols])


HOUSING_SPLIT_SCALED = CLEAN_CTE + f""",
st AS (SELECT {_stats(_SCALED9)} FROM split WHERE split = 'train')
SELECT parcelid, split, {', '.join(_scaled(c, 'st') if c in _SCALED9 else c for c in _ALL23)}
FROM split, st
"""

_SELF11 = _ALL23[:11]
STANDARD_SCALE_SELF = CLEAN_CTE + f""",
st AS (SELECT {_stats(_SELF11)} FROM train)
SELECT parcelid, {', '.join(_scaled(c, 'st') if c in _SELF11 else c for c in _ALL23)}
FROM train, st
"""

BIN_VALUES = CLEAN_CTE + """
SELECT parcelid, age, logerror,
  CASE WHEN age > 0 AND age <= 20 THEN '(0, 20]' WHEN age > 20 AND age <= 40 THEN '(20, 40]'
       WHEN age > 40 AND age <= 60 THEN '(40, 60]' WHEN age > 60 AND age <= 80 THEN '(60, 80]'
       WHEN age > 80 AND age <= 100 THEN '(80, 100]' WHEN age > 100 AND age <= 130 THEN '(100, 130]' END AS age_bin,
  CASE WHEN logerror > -0.55 AND logerror <= -0.25 THEN '(-0.55, -0.25]'
       WHEN logerror > -0.25 AND logerror <= 0 THEN '(-0.25, 0]'
       WHEN logerror > 0 AND logerror <= 0.25 THEN '(0, 0.25]'
       WHEN logerror > 0.25 AND logerror <= 0.55 THEN '(0.25, 0.55]' END AS log_bin
FROM clean
"""

INDICATOR_COLUMNS = CLEAN_CTE + """
SELECT * EXCLUDE (county_name),
  (county_name IS NOT DISTINCT FROM 'Orange')::INTEGER AS Orange,
  (county_name IS NOT DISTINCT FROM 'Ventura')::INTEGER AS Ventura,
  (county_name IS NOT DISTINCT FROM 'LA')::INTEGER AS LA
FROM clean
"""

_CI = """
SELECT {g}, count(*)::BIGINT AS n, avg(logerror) AS mean_logerror,
  CASE WHEN count(*) >= 2 THEN stddev_samp(logerror) END AS std_logerror,
  CASE WHEN count(*) >= 2 THEN avg(logerror) - 1.959964 * stddev_samp(logerror) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(logerror) + 1.959964 * stddev_samp(logerror) / sqrt(count(*)) END AS ci_high
FROM {src} GROUP BY {g}
"""

COUNTY_ERROR_SUMMARY = CLEAN_CTE + _CI.format(g="county_name", src="clean")

AGE_ERROR_MEANS = CLEAN_CTE + _CI.format(
    g="age_bin",
    src="""(SELECT *, CASE WHEN age > 0 AND age <= 20 THEN '(0, 20]' WHEN age > 20 AND age <= 40 THEN '(20, 40]'
       WHEN age > 40 AND age <= 60 THEN '(40, 60]' WHEN age > 60 AND age <= 80 THEN '(60, 80]'
       WHEN age > 80 AND age <= 100 THEN '(80, 100]' WHEN age > 100 AND age <= 130 THEN '(100, 130]' END AS age_bin
       FROM train)""",
)


def _equal_bins(x: str, lo: str, hi: str, bins: int) -> str:
    """Equal-width bin number as in the Spark job, snapped to the reported edges."""
    w = f"((({hi}) - ({lo})) / {bins}.0)"
    g = f"least(greatest(floor(({x} - ({lo})) / {w})::INTEGER + 1, 1), {bins})"
    low = f"(({lo}) + ({g} - 1) * {w})"
    high = f"(CASE WHEN {g} = {bins} THEN 'inf'::DOUBLE ELSE ({lo}) + {g} * {w} END)"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN ({hi}) = ({lo}) THEN 1 WHEN {x} < {low} THEN {g} - 1 "
            f"WHEN {x} >= {high} THEN {g} + 1 ELSE {g} END")


COUNTY_ERROR_HISTOGRAM = CLEAN_CTE + f""",
ext AS (SELECT min(logerror) AS lo, max(logerror) AS hi FROM train),
binned AS (SELECT county_name, {_equal_bins('logerror', 'ext.lo', 'ext.hi', 10)} AS bin FROM train, ext),
spine AS (SELECT b AS bin, ext.lo + (b - 1) * ((ext.hi - ext.lo) / 10.0) AS bin_low,
                 CASE WHEN b = 10 THEN ext.hi ELSE ext.lo + b * ((ext.hi - ext.lo) / 10.0) END AS bin_high
          FROM range(1, 11) r(b), ext),
groups AS (SELECT DISTINCT county_name FROM train)
SELECT g.county_name, s.bin::INTEGER AS bin, s.bin_low, s.bin_high, count(b.bin)::BIGINT AS n
FROM groups g CROSS JOIN spine s
LEFT JOIN binned b ON b.county_name IS NOT DISTINCT FROM g.county_name AND b.bin = s.bin
GROUP BY ALL
"""


def _grid(x: str, y: str) -> str:
    return CLEAN_CTE + f""",
ext AS (SELECT min({x}) AS xlo, max({x}) AS xhi, min({y}) AS ylo, max({y}) AS yhi FROM train
        WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
SELECT county_name, {_equal_bins(x, 'ext.xlo', 'ext.xhi', 100)} AS x_bin,
       {_equal_bins(y, 'ext.ylo', 'ext.yhi', 100)} AS y_bin, count(*)::BIGINT AS n
FROM train, ext WHERE {x} IS NOT NULL AND {y} IS NOT NULL
GROUP BY ALL
"""


LOCATION_MAP_GRID = _grid("longitude", "latitude")
ZIP_ERROR_GRID = _grid("logerror", "zip")

BATH_ERROR_BOXES = CLEAN_CTE + """,
q AS (SELECT bath, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
             quantile_cont(logerror, 0.75) AS q3 FROM train GROUP BY bath),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT t.bath, count(*)::BIGINT AS n, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
  min(CASE WHEN t.logerror >= f.lo THEN t.logerror END) AS whisker_low,
  max(CASE WHEN t.logerror <= f.hi THEN t.logerror END) AS whisker_high,
  count(CASE WHEN t.logerror < f.lo OR t.logerror > f.hi THEN 1 END)::BIGINT AS n_outliers
FROM train t JOIN f ON t.bath = f.bath GROUP BY t.bath
"""

_RAW_NON_ID = """parcelid, basementsqft, bathroomcnt, bedroomcnt, calculatedbathnbr, finishedfloor1squarefeet,
  calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, fips, fireplacecnt, fullbathcnt,
  garagecarcnt, garagetotalsqft, hashottuborspa, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum,
  pooltypeid10, pooltypeid2, pooltypeid7, propertycountylandusecode, propertyzoningdesc, rawcensustractandblock,
  regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, threequarterbathnbr, unitcnt,
  yardbuildingsqft17, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt,
  assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock,
  logerror, transactiondate, """ + _DESCS

DROP_SUFFIX_COLUMNS = ACQUIRED_CTE + f"SELECT {_RAW_NON_ID} FROM acquired"

RULE_FILTER = ACQUIRED_CTE + """
SELECT * EXCLUDE (unitcnt) FROM acquired
WHERE regionidzip <= 99950 AND bathroomcnt <> 0 AND bathroomcnt < 7 AND bedroomcnt <> 0 AND bedroomcnt < 7
  AND calculatedfinishedsquarefeet >= 300 AND calculatedfinishedsquarefeet <= 6000
  AND logerror > -0.55 AND logerror < 0.55 AND (unitcnt IS NULL OR unitcnt NOT IN (2, 3))
"""

FILL_NULLS = ACQUIRED_CTE + """
SELECT * EXCLUDE (fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, poolcnt,
                  pooltypeid10, pooltypeid2, pooltypeid7, unitcnt),
  coalesce(fireplacecnt, 0) AS fireplacecnt, coalesce(fullbathcnt, 0) AS fullbathcnt,
  coalesce(garagecarcnt, 0) AS garagecarcnt, coalesce(garagetotalsqft, 0) AS garagetotalsqft,
  coalesce(hashottuborspa, 0) AS hashottuborspa,
  CASE WHEN coalesce(poolcnt, 0) = 0 AND coalesce(pooltypeid10, 0) = 1 THEN 1 ELSE coalesce(poolcnt, 0) END AS poolcnt,
  coalesce(unitcnt, 0) AS unitcnt
FROM acquired
"""

RECODE_VALUES = """
SELECT id, propertycountylandusecode,
  CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS county_land_code
FROM (SELECT id, propertycountylandusecode,
        CASE trim(propertycountylandusecode) WHEN '010G' THEN '0106' WHEN '010M' THEN '0107'
             ELSE trim(propertycountylandusecode) END AS c FROM parcels)
"""

COUNTY_LABEL = """
SELECT id, fips, regionidcity, county_name,
  CASE county_name WHEN 'LA' THEN 0 WHEN 'LA_city' THEN 1 WHEN 'Ventura' THEN 2 WHEN 'Orange' THEN 3 END::INTEGER
    AS county_number
FROM (SELECT id, fips, regionidcity,
        CASE WHEN fips = 6037 AND regionidcity = 12447 THEN 'LA_city' WHEN fips = 6037 THEN 'LA'
             WHEN fips = 6059 THEN 'Orange' WHEN fips = 6111 THEN 'Ventura' END AS county_name FROM parcels)
"""

GROUPED_DENSITY = CLEAN_CTE + """,
g AS (SELECT county_name, count(*) AS m, stddev_samp(logerror) * pow(count(*), -0.2) AS h,
             min(logerror) AS lo, max(logerror) AS hi FROM train WHERE county_name IS NOT NULL
      GROUP BY county_name HAVING count(*) >= 2),
grid AS (SELECT county_name, m, h, p.point,
           CASE WHEN p.point = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + p.point * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS x
         FROM g, range(200) p(point) WHERE h > 0)
SELECT grid.county_name, grid.point::INTEGER AS point, grid.x,
  sum(exp(-0.5 * ((grid.x - t.logerror) / grid.h) * ((grid.x - t.logerror) / grid.h))) / (grid.m * grid.h * sqrt(2 * pi()))
    AS density
FROM grid JOIN train t ON t.county_name = grid.county_name
GROUP BY grid.county_name, grid.point, grid.x, grid.m, grid.h
"""

INNER_JOIN = """
SELECT p.*, v.logerror, v.transactiondate FROM parcels p JOIN valuations v ON p.parcelid = v.parcelid
"""

ACQUISITION_REJECTS = f"""
WITH last AS (SELECT parcelid, max(transactiondate) AS latest FROM valuations GROUP BY parcelid),
facts AS (SELECT parcelid, bool_or(coalesce(single, false)) AS single,
                 bool_or(coalesce(single, false) AND latitude IS NOT NULL AND longitude IS NOT NULL) AS located
          FROM (SELECT *, propertylandusedesc = 'Single Family Residential' AS single FROM ({_DESCRIBED})) GROUP BY parcelid)
SELECT * FROM (
  SELECT v.parcelid, v.logerror, v.transactiondate,
    CASE WHEN v.transactiondate IS NULL THEN 'no_date' WHEN v.transactiondate < latest THEN 'superseded'
         WHEN v.transactiondate > DATE '2017-12-31' THEN 'after_cutoff' WHEN single IS NULL THEN 'unknown_parcel'
         WHEN NOT single THEN 'other_use' WHEN NOT located THEN 'no_location' END AS reason
  FROM valuations v LEFT JOIN last USING (parcelid) LEFT JOIN facts USING (parcelid))
WHERE reason IS NOT NULL
"""

EXACT_SPLIT = CLEAN_CTE + """,
ranked AS (SELECT parcelid, logerror, count(*) OVER () AS n,
             row_number() OVER (ORDER BY substr(md5('42:' || parcelid), 1, 8), parcelid, logerror) AS k FROM clean)
SELECT parcelid, logerror,
  CASE WHEN k <= (n + 4) // 5 THEN 'test' WHEN k <= (n + 4) // 5 + (3 * (n - (n + 4) // 5) + 9) // 10 THEN 'validate' ELSE 'train' END AS split
FROM ranked
"""

REFERENCE_SQL = {
    "acquisition_rejects": ACQUISITION_REJECTS,
    "exact_split": EXACT_SPLIT,
    "inner_join": INNER_JOIN,
    "grouped_density": GROUPED_DENSITY,
    "latest_sale_stream": LATEST_PER_KEY,
    "latest_per_key": LATEST_PER_KEY,
    "group_max": GROUP_MAX,
    "distinct_rows": DISTINCT_ROWS,
    "lookup_join": LOOKUP_JOIN,
    "housing_acquire": HOUSING_ACQUIRE,
    "housing_acquire_cached": HOUSING_ACQUIRE,
    "handle_missing": HANDLE_MISSING,
    "housing_clean": HOUSING_CLEAN,
    "split_three_way": SPLIT_THREE_WAY,
    "housing_split_scaled": HOUSING_SPLIT_SCALED,
    "standard_scale_self": STANDARD_SCALE_SELF,
    "bin_values": BIN_VALUES,
    "indicator_columns": INDICATOR_COLUMNS,
    "county_error_summary": COUNTY_ERROR_SUMMARY,
    "age_error_means": AGE_ERROR_MEANS,
    "county_error_histogram": COUNTY_ERROR_HISTOGRAM,
    "location_map_grid": LOCATION_MAP_GRID,
    "zip_error_grid": ZIP_ERROR_GRID,
    "bath_error_boxes": BATH_ERROR_BOXES,
    "drop_suffix_columns": DROP_SUFFIX_COLUMNS,
    "rule_filter": RULE_FILTER,
    "fill_nulls": FILL_NULLS,
    "recode_values": RECODE_VALUES,
    "county_label": COUNTY_LABEL,
}
