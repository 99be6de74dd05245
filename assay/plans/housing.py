"""Housing valuation error: acquire, clean, split and scale.

The acquisition keeps the latest recorded sale of each located
single-family parcel, with the descriptions of its seven codes.  Cleaning
runs seven stages in a fixed order (empty and id columns, renames, zero
fills, missing-value handling, rule filters, integer truncation, derived
columns) and ends on a fixed 23-column modelling table keyed by parcel.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.nulls import is_floating, missing
from ..operators import clean as cl
from ..operators import features as fe
from ..operators import relational as rel
from ..operators.scale import standard_scale
from ..operators.split import HOUSING_SPLIT, exact_split, features_and_target, split_three_way
from ..session import fresh_path, keyed_path, shared_dir
from ..sources import CODE_TABLE_STEMS, cached_source, csv_scan, csv_sink, newest_csv, read_code_tables, read_table, replace_csv

# Acquisition presets: the land use kept and the last sale date considered.
LAND_USE = "Single Family Residential"
CUTOFF = "2017-12-31"
DESCS = [f"{stem}desc" for stem in CODE_TABLE_STEMS]

# Raw extract names to modelling names (22 renames).
RENAMES = {
    "calculatedfinishedsquarefeet": "sqft",
    "bathroomcnt": "bath",
    "bedroomcnt": "beds",
    "fireplacecnt": "fireplace",
    "fullbathcnt": "fullbath",
    "garagecarcnt": "garage",
    "garagetotalsqft": "garage_sqft",
    "hashottuborspa": "hottub_spa",
    "lotsizesquarefeet": "lot_sqft",
    "poolcnt": "pool",
    "pooltypeid10": "pool_10",
    "pooltypeid2": "pool_2",
    "pooltypeid7": "pool_7",
    "propertycountylandusecode": "county_land_code",
    "regionidcity": "city_id",
    "regionidzip": "zip",
    "unitcnt": "unit",
    "yearbuilt": "year_built",
    "structuretaxvaluedollarcnt": "structure_price",
    "taxvaluedollarcnt": "price",
    "landtaxvaluedollarcnt": "land_price",
    "taxamount": "tax_amount",
}
RAW_NAME = {v: k for k, v in RENAMES.items()}

# Amenity counts where a missing value means none.
FILL_ZERO = ["fireplace", "fullbath", "garage", "garage_sqft", "hottub_spa", "pool", "pool_10", "pool_2", "pool_7", "unit"]
POOL_FLAGS = ["pool_10", "pool_2", "pool_7"]

# Lettered land-use codes and their numeric stand-ins.
LAND_CODE_RECODE = {"010G": "0106", "010M": "0107"}

# County labels: fips 6037 splits into the city of Los Angeles (city 12447) and the rest.
LA_FIPS, ORANGE_FIPS, VENTURA_FIPS, LA_CITY_ID = 6037, 6059, 6111, 12447
COUNTY_NUMBER = {"LA": 0, "LA_city": 1, "Ventura": 2, "Orange": 3}

AS_OF_YEAR = 2017
SEED = 42
REQUIRED_COLUMN_SHARE = 0.75
REQUIRED_ROW_SHARE = 0.75

# The modelling table, in order.
CLEAN_COLUMNS = [
    "sqft", "garage_sqft", "lot_sqft", "age", "structure_price", "price", "land_price", "tax_amount",
    "bath", "beds", "bed_bath_ratio", "city_id", "zip", "latitude", "longitude", "fireplace", "garage",
    "hottub_spa", "pool", "county_land_code", "county_number", "county_name", "logerror",
]
CLEAN_SCHEMA = (
    "parcelid bigint, sqft bigint, garage_sqft bigint, lot_sqft bigint, age bigint, structure_price bigint, "
    "price bigint, land_price bigint, tax_amount bigint, bath bigint, beds bigint, bed_bath_ratio double, "
    "city_id bigint, zip bigint, latitude bigint, longitude bigint, fireplace bigint, garage bigint, "
    "hottub_spa bigint, pool bigint, county_land_code bigint, county_number int, county_name string, logerror double"
)

# Standard-scaled with train statistics for modelling.
SCALED_FEATURES = ["garage_sqft", "age", "beds", "garage", "fireplace", "bath", "bed_bath_ratio", "lot_sqft", "tax_amount"]
# Scaled with their own statistics for clustering (the first eleven columns).
SELF_SCALED = CLEAN_COLUMNS[:11]


# ---------------------------------------------------------------- building blocks


def county_name(fips: Column, city: Column) -> Column:
    """'LA_city', 'LA', 'Orange' or 'Ventura' from the county code and city; null otherwise."""
    return fe.case_label(
        [
            ((fips == LA_FIPS) & (city == LA_CITY_ID), "LA_city"),
            (fips == LA_FIPS, "LA"),
            (fips == ORANGE_FIPS, "Orange"),
            (fips == VENTURA_FIPS, "Ventura"),
        ]
    )


def county_number(name: Column) -> Column:
    return fe.label_to_code(name, COUNTY_NUMBER, "int")


def housing_bounds(names: dict | None = None, columns: Iterable[str] | None = None) -> dict[str, list[Column]]:
    """Fixed bounds on zip, baths, bedrooms, living area and error, excluding duplex and
    triplex units, in the order in which a row is judged.  ``names`` maps modelling names to
    the columns to test; with ``columns``, bounds on columns not among them are left out."""
    n = {k: (names or {}).get(k, k) for k in ["zip", "bath", "beds", "sqft", "logerror", "unit"]}
    c = {k: F.col(v) for k, v in n.items()}
    bounds = {
        "zip": [c["zip"] <= 99950],
        "bath": [c["bath"] != 0, c["bath"] < 7],
        "beds": [c["beds"] != 0, c["beds"] < 7],
        "sqft": [c["sqft"] >= 300, c["sqft"] <= 6000],
        "logerror": [c["logerror"] > -0.55, c["logerror"] < 0.55],
        "unit": [cl.not_in(c["unit"], [2, 3])],
    }
    return bounds if columns is None else {k: v for k, v in bounds.items() if n[k] in set(columns)}


def housing_rules(names: dict | None = None, columns: Iterable[str] | None = None) -> list[Column]:
    """All bounds in one list."""
    return [rule for rules in housing_bounds(names, columns).values() for rule in rules]


RAW_RULE_NAMES = {k: RAW_NAME.get(k, k) for k in ["zip", "bath", "beds", "sqft", "unit"]}


def describe_codes(parcels: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Every parcel with the seven code descriptions (null for a null or unknown code)."""
    return rel.lookup_join(
        parcels,
        codes,
        {s: f"{s}typeid" for s in codes},
        {s: f"{s}desc" for s in codes},
    )


def acquire(
    parcels: DataFrame,
    valuations: DataFrame,
    codes: dict[str, DataFrame],
    cutoff: str = CUTOFF,
    land_use: str = LAND_USE,
) -> DataFrame:
    """The latest sale of each located parcel of ``land_use`` up to ``cutoff``.

    The cut-off is applied after the latest date is found, so a parcel whose
    latest sale falls after it is left out.  Location and land use are filtered
    first, so only the kept parcels pass the other code tables and the one large join.
    """
    located = parcels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = {"propertylanduse": codes["propertylanduse"]}
    located = rel.predicate_filter(describe_codes(located, first), F.col("propertylandusedesc") == land_use)
    located = describe_codes(located, {stem: table for stem, table in codes.items() if stem not in first})
    latest = rel.latest_per_key(valuations, "parcelid", "transactiondate").where(
        F.col("transactiondate") <= F.lit(cutoff).cast("date")
    )
    joined = located.join(latest, "parcelid", "inner")
    return joined.select(*parcels.columns, "logerror", "transactiondate", *[d for d in DESCS if d in joined.columns])


def deduplicated(acquired: DataFrame) -> DataFrame:
    """Stages 1 to 3 and the start of stage 4: rows equal in every column but parcelid become one
    (with the smallest), pool flags are folded, and empty and sparse columns dropped.

    The deduplicated table is checkpointed to the shared folder: the column
    decisions and row filters read it instead of recomputing the acquisition,
    and a lost executor does not send the job back to the sources.
    """
    shared_dir(acquired.sparkSession)
    df = prepare_marked(acquired)
    had = [c for c in df.columns if c.startswith("__had_")]
    out = rel.dedupe_keep_min(df, "parcelid", carry_max=had)
    if "pool" in out.columns and "pool_10" in out.columns:
        out = cl.merge_flag(out, "pool", "pool_10", drop=[c for c in POOL_FLAGS if c in out.columns])
    out = out.checkpoint(eager=True)
    cols = [c for c in out.columns if c != "parcelid" and c not in had]
    stats = out.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c)).alias(c) for c in had],
    ).first()
    n, limit = stats["__n"], 1 - REQUIRED_COLUMN_SHARE
    present = {c: stats[f"__nn_{i}"] for i, c in enumerate(cols)}
    empty = [c for c in cols if not (stats[f"__had_{c}"] if f"__had_{c}" in had else present[c])]
    sparse = [c for c in cols if n and (n - present[c]) / n > limit]
    return out.drop(*had, *{*empty, *sparse})


def prepare_marked(acquired: DataFrame, keys: Iterable[str] = ("parcelid",)) -> DataFrame:
    """Stages 2 and 3 with stage 1's id drop, marking which filled columns held a value.

    Whether a column holds any value at all is the same before and after the
    dedupe (it keeps every distinct value of each compared column), so the
    empty-column decision of stage 1 is taken later in the same aggregate as
    the sparse-column decision; for zero-filled columns the marks record
    whether a value was present before the fill.
    """
    kept = cl.drop_suffix_columns(acquired, "id", keep=keys)
    fill = {RAW_NAME.get(c, c) for c in FILL_ZERO}
    cols, marks = [], []
    # One projection: rename, fill, NaN to null and the pre-fill marks together,
    # so the wide acquisition plan is analysed once instead of once per step.
    for f in kept.schema.fields:
        name = RENAMES.get(f.name, f.name)
        c = F.col(f.name)
        gone = c.isNull() | F.isnan(c) if is_floating(f.dataType) else c.isNull()
        if f.name in fill:
            cols.append(F.when(gone, F.lit(0).cast(f.dataType)).otherwise(c).alias(name))
            marks.append((~gone).alias(f"__had_{name}"))
        elif is_floating(f.dataType):
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(name))
        else:
            cols.append(c.alias(name))
    return kept.select(*cols, *marks)


def finish(df: DataFrame) -> DataFrame:
    """Stages 5 to 7: rule filters (then drop unit) and the modelling columns."""
    return modelling_columns(cl.rule_filter(df, housing_rules(columns=df.columns), drop=["unit"]))


def modelling_columns(out: DataFrame, keys: Sequence[str] = ("parcelid",)) -> DataFrame:
    """Truncate numbers but the error to integers, derive age, bed/bath ratio, the numeric land code and the county labels."""
    # The table has the same columns for every extract: one that held no value or too few comes back,
    # an amenity as 0 and any other as null.
    wanted = {*CLEAN_COLUMNS, "year_built", "fips"} - {"age", "bed_bath_ratio", "county_name", "county_number"}
    out = out.withColumns(
        {
            c: F.lit(0 if c in FILL_ZERO else None).cast("string" if c == "county_land_code" else "double")
            for c in sorted(wanted - set(out.columns))
        }
    )
    out = fe.truncate_to_integer(out, fe.numeric_columns(out, exclude=["logerror", *keys]))
    out = out.withColumns(
        {
            "bed_bath_ratio": fe.ratio_half_even(F.col("beds"), F.col("bath")),
            "county_land_code": fe.recode_values(F.col("county_land_code"), LAND_CODE_RECODE),
            "county_name": county_name(F.col("fips"), F.col("city_id")),
        }
    )
    out = fe.derive_age(out, "year_built", AS_OF_YEAR).withColumn("county_number", county_number(F.col("county_name")))
    return out.select(*keys, *CLEAN_COLUMNS)


def stage_four(acquired: DataFrame) -> DataFrame:
    """Stages 1 to 4 from acquired rows: deduplicated, without sparse columns, sparse rows and incomplete rows."""
    return cl.drop_incomplete_rows(cl.drop_sparse_rows(deduplicated(acquired), REQUIRED_ROW_SHARE, exclude=["parcelid"]))


def clean(acquired: DataFrame) -> DataFrame:
    """The full cleaning chain from acquired rows to the modelling table."""
    return finish(stage_four(acquired))


def with_split(df: DataFrame) -> DataFrame:
    return split_three_way(df, "parcelid", SEED, HOUSING_SPLIT)


def train_rows(clean_df: DataFrame) -> DataFrame:
    return with_split(clean_df).where(F.col("split") == "train").drop("split")


def split_scaled(clean_df: DataFrame) -> DataFrame:
    """Split, then standard-scale the nine modelling features with train statistics."""
    df = standard_scale(with_split(clean_df), SCALED_FEATURES, fit_on=F.col("split") == "train")
    return df.select("parcelid", "split", *CLEAN_COLUMNS)


def self_scaled_train(clean_df: DataFrame) -> DataFrame:
    """Train rows with the first eleven columns scaled by their own statistics."""
    return standard_scale(train_rows(clean_df), SELF_SCALED)


# ---------------------------------------------------------------- jobs


def load_acquired(spark: SparkSession, folder: str) -> DataFrame:
    return acquire(read_table(spark, folder, "parcels"), read_table(spark, folder, "valuations"), read_code_tables(spark, folder))


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean(load_acquired(spark, folder))


def housing_acquire(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sale of each located single-family parcel up to the cut-off, with descriptions."""
    return load_acquired(spark, folder)


def housing_acquire_cached(spark: SparkSession, folder: str, copy_path: str | None = None) -> DataFrame:
    """The acquired rows from a saved copy, made on the first call (keyed by the source folder)."""
    path = copy_path or keyed_path(spark, "housing_acquire_copy", os.path.abspath(folder))
    return cached_source(spark, path, lambda: load_acquired(spark, folder))


def housing_clean(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The 23-column modelling table, written as CSV in place of any earlier one and read back.

    The CSV has one location for each source folder (or ``location``).  A run adds a new copy there, and
    readers take the newest complete one, so a table is replaced at once and never half-way.
    """
    location = location or keyed_path(spark, "housing_clean_csv", os.path.abspath(folder))
    replace_csv(load_clean(spark, folder), location)
    return newest_csv(spark, location, CLEAN_SCHEMA)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table after a trip through CSV: every value, null and type as before."""
    path = fresh_path(spark, "round-trip-csv")
    csv_sink(load_clean(spark, folder), path)
    return csv_scan(spark, path, CLEAN_SCHEMA)


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every acquired row that cleaning loses, with the first rule that removed it."""
    acquired = load_acquired(spark, folder)
    key = ["parcelid", "logerror", "transactiondate"]
    kept = deduplicated(acquired)
    merged = acquired.select(*key).exceptAll(kept.select(*key)).withColumn("reason", F.lit("duplicate"))
    reason = F.when(reduce(or_, [missing(kept, c) for c in kept.columns]), "incomplete")
    for name, rules in housing_bounds(columns=kept.columns).items():
        reason = reason.when(~F.coalesce(reduce(and_, rules), F.lit(False)), name)
    return merged.union(kept.select(*key, reason.alias("reason")).where(F.col("reason").isNotNull()))


def acquisition_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded sale that is not among the acquired rows, with the first rule that kept it out.

    Parcels are reduced to one row of facts each before they meet the sales.
    """
    sales, parcels = read_table(spark, folder, "valuations"), read_table(spark, folder, "parcels")
    latest = rel.group_max(sales, "parcelid", "transactiondate", "latest")
    uses = describe_codes(parcels, {"propertylanduse": read_code_tables(spark, folder)["propertylanduse"]})
    right_use = F.coalesce(F.col("propertylandusedesc") == LAND_USE, F.lit(False))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    facts = uses.groupBy("parcelid").agg(F.max(right_use).alias("right_use"), F.max(right_use & located).alias("located"))
    reason = (
        F.when(F.col("transactiondate").isNull(), "no_date")
        .when(F.col("transactiondate") < F.col("latest"), "superseded")
        .when(F.col("transactiondate") > F.lit(CUTOFF).cast("date"), "after_cutoff")
        .when(F.col("right_use").isNull(), "unknown_parcel")
        .when(~F.col("right_use"), "other_use")
        .when(~F.col("located"), "no_location")
    )
    judged = sales.join(latest, "parcelid", "left").join(facts, "parcelid", "left").withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).select(*sales.columns, "reason")


def surveyed_housing_prepare(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The sold houses of the surveyed extract without sparse columns, and then without sparse rows.

    The whole table is written as CSV to the new folder ``location`` (by default one in the shared folder); returned are
    the columns that tell its rows apart.
    """
    acquired = acquire(read_table(spark, folder, "surveyed_parcels"), read_table(spark, folder, "valuations"), read_code_tables(spark, folder))
    path = fresh_path(spark, "surveyed-acquired")
    acquired.write.parquet(path)  # read three times below
    dense = cl.drop_sparse_columns(spark.read.schema(acquired.schema).parquet(path), REQUIRED_COLUMN_SHARE)
    kept = cl.drop_sparse_rows(dense, REQUIRED_ROW_SHARE)
    csv_sink(kept, location or fresh_path(spark, "surveyed-housing-csv"))
    return kept.select("id", "parcelid", "logerror", "transactiondate")


def exact_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test, validate and train rows of the modelling table in exact sizes: a fifth, three tenths of the rest, and the others."""
    path = fresh_path(spark, "clean-keys")
    load_clean(spark, folder).select("parcelid", "logerror").write.parquet(path)
    rows = spark.read.parquet(path)
    n = rows.count()
    n_test = (n + 4) // 5
    n_validate = (3 * (n - n_test) + 9) // 10
    return exact_split(rows, "parcelid", SEED, [("test", n_test), ("validate", n_validate), ("train", n)], ties=["logerror"])


def split_features_target(spark: SparkSession, folder: str, features_view: str = "housing_features", target_view: str = "housing_target") -> DataFrame:
    """Features and target of every split as two tables that share parcelid and sale_no.

    ``sale_no`` numbers a parcel's rows by rising error, as a parcel may have several.  Each table is written to the
    shared folder and registered as the view that the caller names; returned are both, stacked.
    """
    sale_no = F.row_number().over(Window.partitionBy("parcelid").orderBy("logerror"))
    rows = with_split(load_clean(spark, folder)).withColumn("sale_no", sale_no)
    tables = []
    for table, view in zip(features_and_target(rows, ["parcelid", "sale_no"], "logerror"), (features_view, target_view)):
        path = fresh_path(spark, "features-target")
        table.write.parquet(path)
        tables.append(spark.read.parquet(path))
        tables[-1].createOrReplaceTempView(view)
    features, target = tables
    both = rel.union_by_name(features.withColumn("part", F.lit("features")), target.withColumn("part", F.lit("target")))
    return both.select("part", "split", "parcelid", "sale_no", *CLEAN_COLUMNS)


def handle_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value handling of the renamed, filled acquired rows."""
    return stage_four(load_acquired(spark, folder))


def _report_and_reduce(df: DataFrame, report: DataFrame, view: str) -> DataFrame:
    """Register ``df`` without the columns that the report drops as the view ``view``; return the report."""
    rows = report.collect()  # one for each column
    df.drop(*[r["name"] for r in rows if r["dropped"]]).createOrReplaceTempView(view)
    return df.sparkSession.createDataFrame(rows, report.schema)


def drop_all_null_columns(spark: SparkSession, folder: str, view: str = "acquired_without_empty_columns") -> DataFrame:
    """Which acquired columns hold no value at all: name, non_null, dropped.

    The rows without these columns are registered as ``view``.
    """
    acquired = load_acquired(spark, folder)
    return _report_and_reduce(acquired, cl.non_null_report(acquired), view)


def drop_suffix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired rows without code and key columns ending in 'id' (parcelid kept)."""
    return cl.drop_suffix_columns(load_acquired(spark, folder), "id", keep=["parcelid"])


def drop_sparse_columns(spark: SparkSession, folder: str, view: str = "acquired_without_sparse_columns") -> DataFrame:
    """Null count and share per acquired column, and whether it is too sparse to keep.

    The rows without the sparse columns are registered as ``view``.
    """
    acquired = load_acquired(spark, folder)
    report = cl.null_share_report(acquired, REQUIRED_COLUMN_SHARE, exclude=["parcelid"])
    return _report_and_reduce(acquired, report, view)


def drop_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired rows holding at least three quarters of their values."""
    return cl.drop_sparse_rows(load_acquired(spark, folder), REQUIRED_ROW_SHARE, exclude=["parcelid"])


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired rows inside the fixed bounds, without the unit count column."""
    return cl.rule_filter(load_acquired(spark, folder), housing_rules(RAW_RULE_NAMES), drop=["unitcnt"])


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired rows with missing amenity counts as zero and the extra pool flag folded in."""
    raw_fill = [RAW_NAME[c] for c in FILL_ZERO]
    df = cl.fill_zero(load_acquired(spark, folder), raw_fill)
    return cl.merge_flag(df, "poolcnt", "pooltypeid10", drop=[RAW_NAME[c] for c in POOL_FLAGS])


def inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded sale matched to its parcel; sales of unknown parcels drop."""
    return rel.inner_join(read_table(spark, folder, "parcels"), read_table(spark, folder, "valuations"), "parcelid")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired rows under the modelling names (22 renames; other names unchanged)."""
    return rel.rename_columns(load_acquired(spark, folder), RENAMES)


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcel with its seven code descriptions."""
    return describe_codes(read_table(spark, folder, "parcels"), read_code_tables(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale on each parcel's latest recorded date."""
    return rel.latest_per_key(read_table(spark, folder, "valuations"), "parcelid", "transactiondate")


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recorded sale date and number of sales of each parcel."""
    return rel.group_max(read_table(spark, folder, "valuations"), "parcelid", "transactiondate", "max_transactiondate", "n_sales")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded sales without exact repeats."""
    return rel.distinct_rows(read_table(spark, folder, "valuations"))


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """County land-use codes as integers."""
    p = read_table(spark, folder, "parcels")
    return p.select("id", "propertycountylandusecode",
                    fe.recode_values(F.col("propertycountylandusecode"), LAND_CODE_RECODE).alias("county_land_code"))


def county_label(spark: SparkSession, folder: str) -> DataFrame:
    """County name and number of each parcel."""
    p = read_table(spark, folder, "parcels")
    name = county_name(F.col("fips"), F.col("regionidcity"))
    return p.select("id", "fips", "regionidcity", name.alias("county_name")).withColumn(
        "county_number", county_number(F.col("county_name"))
    )


def split_three_way_job(spark: SparkSession, folder: str) -> DataFrame:
    """The train / validate / test split of the modelling table by parcel."""
    return with_split(load_clean(spark, folder)).select("parcelid", "logerror", "split")


def housing_split_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Split modelling table with nine features standard-scaled on train statistics."""
    return split_scaled(load_clean(spark, folder))


def standard_scale_self(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with the first eleven columns scaled by their own statistics."""
    return self_scaled_train(load_clean(spark, folder))


def bin_values(spark: SparkSession, folder: str) -> DataFrame:
    """Age and error bands (closed on the right) of the modelling rows."""
    df = load_clean(spark, folder)
    df = fe.bin_values(df, "age", AGE_EDGES, "age_bin")
    df = fe.bin_values(df, "logerror", ERROR_EDGES, "log_bin")
    return df.select("parcelid", "age", "logerror", "age_bin", "log_bin")


def indicator_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows with the county label replaced by Orange, Ventura and LA indicators."""
    return fe.indicator_columns(load_clean(spark, folder), "county_name", ["Orange", "Ventura", "LA"])


# Age bands (years) and valuation-error bands used for exploration.
AGE_EDGES = [0, 20, 40, 60, 80, 100, 130]
ERROR_EDGES = [-0.55, -0.25, 0, 0.25, 0.55]
