"""Housing jobs on a small hand-made extract with known answers, and the laws between jobs."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assay.operators import cluster as km
from assay.operators import features as fe
from assay.plans import housing, housing_analysis, mall, profiles
from assay.sources import CODE_TABLE_STEMS, csv_scan, csv_sink, newest_csv, replace_csv
from assay.sources.schemas import schema_of

FULL = {
    "propertylandusetypeid": 261, "fips": 6037.0, "latitude": 34_000_000.7, "longitude": -118_000_000.2, "calculatedfinishedsquarefeet": 1500.9,
    "bathroomcnt": 2.0, "bedroomcnt": 3.0, "fullbathcnt": 2.0, "garagecarcnt": 2.0, "garagetotalsqft": 400.0, "lotsizesquarefeet": 6000.0,
    "regionidcity": 12447.0, "regionidzip": 96000.0, "regionidcounty": 3101.0, "unitcnt": 1.0, "yearbuilt": 1960.0, "hashottuborspa": 1.0,
    "structuretaxvaluedollarcnt": 1e5, "taxvaluedollarcnt": 3e5, "landtaxvaluedollarcnt": 2e5, "taxamount": 3500.55, "roomcnt": 0.0,
    "propertycountylandusecode": "010G", "assessmentyear": 2016.0, "calculatedbathnbr": 2.0, "finishedsquarefeet12": 1500.0,
    "rawcensustractandblock": 6.0e7, "censustractandblock": 6.0e13,
}


def county(spark, folder, parcels, sales):
    """Write a county's tables: parcels as (parcelid, changes to FULL), sales as (parcelid, error, date)."""
    schema = StructType.fromDDL(schema_of("parcels"))
    rows = [[{"id": i, "parcelid": key, **FULL, **changes}.get(c) for c in schema.names] for i, (key, changes) in enumerate(parcels)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/parcels.parquet")
    spark.createDataFrame(sales, schema_of("valuations")).write.parquet(f"{folder}/valuations.parquet")
    for stem in CODE_TABLE_STEMS:
        code = schema_of(f"{stem}type")
        text = "Single Family Residential" if stem == "propertylanduse" else "plain"
        spark.createDataFrame([(261, text)], code).write.parquet(f"{folder}/{stem}type.parquet")
    return str(folder)


DAY = dt.date(2017, 5, 1)
PARCELS = [
    (1, {}), (2, {}),  # twins
    (3, {"yearbuilt": None}), (4, {"regionidzip": 399675.0}), (5, {"bathroomcnt": 0.0}), (6, {"bedroomcnt": 9.0}),
    (7, {"calculatedfinishedsquarefeet": 200.0}), (8, {"taxamount": 1.0}), (9, {"unitcnt": 2.0}), (10, {"propertylandusetypeid": 1}),
    (11, {"latitude": None}), (12, {"taxamount": 2.0, "fips": 6059.0}), (13, {"taxamount": 3.0}), (14, {"taxamount": 4.0, "bathroomcnt": 0.5}),
    *[(100 + i, {"taxamount": 100.0 + i, "fips": 6111.0}) for i in range(20)],
]
SALES = [(k, 0.01, DAY) for k, _ in PARCELS if k not in (8, 13)] + [
    (8, 0.9, DAY), (12, 0.3, dt.date(2017, 1, 1)), (13, 0.02, DAY), (13, 0.02, dt.date(2018, 2, 1)), (999, 0.1, DAY),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return county(spark, tmp_path_factory.mktemp("county"), PARCELS, SALES)


def test_acquisition(spark, folder):
    got = {r.parcelid: r for r in housing.housing_acquire(spark, folder).collect()}
    # Not 10 (other land use), 11 (no place), 13 (sold again after the cut-off), 999 (no parcel).
    assert set(got) == {k for k, _ in PARCELS} - {10, 11, 13}
    assert got[12].logerror == 0.01 and got[12].propertylandusedesc == "Single Family Residential" and got[12].storydesc is None


def test_cleaning_and_its_rejects(spark, folder):
    got = {r.parcelid: r for r in housing.housing_clean(spark, folder).collect()}
    assert set(got) == {1, 12, 14, *range(100, 120)}
    row = got[1]
    assert (row.sqft, row.age, row.latitude, row.longitude, row.tax_amount) == (1500, 57, 34_000_000, -118_000_000, 3500)
    assert (row.county_name, row.county_number, row.county_land_code, row.bed_bath_ratio) == ("LA_city", 1, 106, 1.5)
    assert (got[12].county_name, got[12].county_number, got[100].county_name) == ("Orange", 3, "Ventura")
    assert got[14].bath == 0 and got[14].bed_bath_ratio is None
    rejects = {r.parcelid: r.reason for r in housing.cleaning_rejects(spark, folder).collect()}
    assert rejects == {2: "duplicate", 3: "incomplete", 4: "zip", 5: "bath", 6: "beds", 7: "sqft", 8: "logerror", 9: "unit"}


def test_an_amenity_without_values_counts_as_none(spark, tmp_path):
    bare = county(spark, tmp_path, [(k, {"hashottuborspa": None, "taxamount": float(k)}) for k in range(1, 6)], [(k, 0.0, DAY) for k in range(1, 6)])
    got = housing.housing_clean(spark, bare)
    assert got.columns == ["parcelid", *housing.CLEAN_COLUMNS]
    assert [r.hottub_spa for r in got.collect()] == [0] * 5


def test_clean_csv_is_replaced_by_a_second_run(spark, folder, tmp_path):
    location = str(tmp_path / "table")
    first = housing.housing_clean(spark, folder, location).count()
    replace_csv(spark.createDataFrame([(1, "x")], "k long, s string"), location)
    assert newest_csv(spark, location, "k long, s string").collect() == [(1, "x")]
    assert housing.housing_clean(spark, folder, location).count() == first == newest_csv(spark, location).count()


def test_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " a ", 'say "hi", \\"ok\\"', "two\nlines\r\nand\rmore", "null", "é\t🎉", "\\", '"', "a,b"]
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(texts, [0.1, 1 / 3, 1e-300, -0.0, 1.7e308, None, 2.0**53, math.pi, 5e-324, 1.0]))]
    df = spark.createDataFrame(rows + rows[:2], "k long, s string, x double")
    csv_sink(df, f"{tmp_path}/csv")
    back = csv_scan(spark, f"{tmp_path}/csv", "k long, s string, x double")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_reduced_tables_lack_the_dropped_columns(spark, folder):
    acquired = housing.housing_acquire(spark, folder)
    for job, view in ((housing.drop_all_null_columns, "acquired_without_empty_columns"), (housing.drop_sparse_columns, "acquired_without_sparse_columns")):
        dropped = {r["name"] for r in job(spark, folder).where("dropped").collect()}
        table = spark.table(view)
        assert dropped and table.columns == [c for c in acquired.columns if c not in dropped]
        assert table.exceptAll(acquired.select(*table.columns)).count() == 0 and table.count() == acquired.count()


def test_rejects_and_clean_rows_make_up_the_acquired_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    rejects, clean = housing.cleaning_rejects(spark, odd), housing.load_clean(spark, odd)
    assert rejects.count() + clean.count() == housing.housing_acquire(spark, odd).count()


def test_features_and_target_join_back(spark, data_dir):
    both = housing.split_features_target(spark, f"{data_dir}/odd")
    key = ["split", "parcelid", "sale_no"]
    features = both.where("part = 'features'").drop("part", "logerror")
    target = both.where("part = 'target'").select(*key, "logerror")
    assert both.where("part = 'features' and logerror is not null").count() == 0
    joined = features.join(target, key).select("parcelid", *housing.CLEAN_COLUMNS)
    clean = housing.load_clean(spark, f"{data_dir}/odd")
    assert joined.exceptAll(clean).count() == 0 and clean.exceptAll(joined).count() == 0


def test_given_centroids_label_the_rows(spark, folder):
    got = housing_analysis.assign_clusters(spark, folder, centers=[(0.0, 0.0), (34_000_000.0, -118_000_003.0)]).collect()
    assert {(r.location_cluster, r.distance) for r in got} == {(1, 3.0)}


def test_size_clusters_are_a_fixed_point(spark, data_dir):
    odd = f"{data_dir}/odd"
    table = housing_analysis.kmeans_numeric(spark, odd).orderBy("cluster").toPandas()
    train = housing.train_rows(housing.load_clean(spark, odd)).select(*housing_analysis.SIZE).toPandas().to_numpy(float)
    points = (train - train.mean(0)) / train.std(0)
    centers = table[housing_analysis.SIZE].to_numpy()
    apart = ((points[:, None] - centers[None]) ** 2).sum(-1)
    label = apart.argmin(1)
    assert len(table) == 7 and table["n"].tolist() == np.bincount(label, minlength=7).tolist() and table["n"].min() > 0
    assert np.allclose([points[label == j].mean(0) for j in range(7)], centers, atol=1e-8)
    assert np.allclose(table["wcss"], [apart[label == j, j].sum() for j in range(7)], rtol=1e-6)
    assert centers[:, 0].tolist() == sorted(centers[:, 0])


def test_cluster_jobs_agree_with_the_labelled_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    labelled = housing_analysis.labelled_splits(spark, odd).toPandas()
    means = {(r.clustering, r.cluster): r for r in housing_analysis.cluster_error_means(spark, odd).collect()}
    sizes = {(r.clustering, r.cluster): r for r in housing_analysis.cluster_analysis(spark, odd).collect()}
    grid = housing_analysis.cluster_map_grid(spark, odd).groupBy("clustering", "cluster").agg(F.sum("n").alias("n")).collect()
    grid = {(r.clustering, r.cluster): r.n for r in grid}
    for name in ("location", "size"):
        for cluster, rows in labelled.groupby(f"{name}_cluster"):
            train = rows[rows["split"] == "train"]
            assert means[name, cluster].mean_logerror == pytest.approx(train["logerror"].mean())
            assert grid[name, cluster] == means[name, cluster].n == len(train)
            assert [sizes[name, cluster][f"n_{s}"] for s in ("train", "validate", "test")] == [(rows["split"] == s).sum() for s in ("train", "validate", "test")]


def test_error_model_against_numpy(spark, data_dir):
    rows = housing_analysis.split_rows(spark, f"{data_dir}/sf0.01").toPandas().dropna(subset=housing_analysis.ERROR_FEATURES)
    x = np.c_[np.ones(len(rows)), rows[housing_analysis.ERROR_FEATURES].to_numpy(float)]
    x[:, 1:] /= np.maximum(1, np.abs(x[:, 1:]).max(0))
    y, train = rows["logerror"].to_numpy(), (rows["split"] == "train").to_numpy()
    fitted = x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    got = {(r.model, r.split): r for r in housing_analysis.valuation_error_model(spark, f"{data_dir}/sf0.01").collect()}
    for split in ("train", "validate", "test"):
        at = (rows["split"] == split).to_numpy()
        for model, guess in (("linear_model", fitted[at]), ("baseline_mean", np.full(at.sum(), y[train].mean()))):
            row, sse = got[model, split], ((y[at] - guess) ** 2).sum()
            assert row.n == at.sum() and row.SSE == pytest.approx(sse, rel=1e-7) and row.RMSE == pytest.approx(math.sqrt(sse / at.sum()))
            assert row.R2 == pytest.approx(1 - sse / ((y[at] - y[at].mean()) ** 2).sum(), abs=6e-4)
        assert got["baseline_mean", split].beats_baseline is False
        assert got["linear_model", split].beats_baseline == (got["linear_model", split].SSE < got["baseline_mean", split].SSE)


def test_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame([(float(i % 3),) for i in range(30)], "x double")
    fit = km.kmeans_fit(df, ["x"], 5)
    assert fit.centers == [[0.0], [1.0], [2.0]] and fit.sizes == [10, 10, 10] and fit.total_wcss == 0
    assert km.kmeans_fit(df.limit(0), ["x"], 5).centers == []


def test_one_hot_with_many_levels(spark):
    df = spark.range(1500).select(F.col("id"), F.concat(F.lit("v"), F.col("id").cast("string")).alias("c"))
    assert len(fe.one_hot(df, ["c"]).columns) == 1501


def test_customers_prepared_by_hand(spark, tmp_path):
    rows = [(i, "Female" if i % 3 else None if i % 2 else "Male", age, 10 * i, 50) for i, age in enumerate([-1, 20, 30, 30, 40, 50, 60, 150])]
    spark.createDataFrame(rows, schema_of("mall_customers")).write.parquet(f"{tmp_path}/mall_customers.parquet")
    got = {r.customer_id: r for r in mall.mall_prepare(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(1, 7))  # the youngest and the oldest lie beyond the 5th and 95th percentiles
    assert [got[i].gender_Female for i in range(1, 7)] == [int(i % 3 > 0) for i in range(1, 7)]


def test_numeric_summary_by_hand(spark, folder):
    got = {r["name"]: r for r in profiles.describe_numeric(spark, folder).collect()}
    baths = [{**FULL, **c}["bathroomcnt"] for _, c in PARCELS]
    row = got["bathroomcnt"]
    assert (row["count"], row["min"], row["max"], row["q50"]) == (len(baths), min(baths), max(baths), float(np.quantile(baths, 0.5)))
    assert row["mean"] == pytest.approx(np.mean(baths)) and row["std"] == pytest.approx(np.std(baths, ddof=1))
    assert got["basementsqft"]["count"] == 0 and got["basementsqft"]["mean"] is None
