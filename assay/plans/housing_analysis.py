"""Questions asked of the clean housing table: does valuation error differ by county,
age, baths, location or cluster, and which features move with it?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as cl
from ..operators import cluster as km
from ..operators import features as fe
from ..operators import profile as pr
from ..operators import regress as rg
from ..operators import stats as st
from ..operators.scale import standard_scale
from ..sources import read_code_tables, read_table
from . import housing as h

# Features screened against the absolute valuation error.
SCREENED = [
    "sqft", "garage_sqft", "lot_sqft", "age", "structure_price", "price", "land_price", "tax_amount",
    "bath", "latitude", "longitude", "fireplace", "garage", "hottub_spa", "pool",
]
LOCATION = ["latitude", "longitude"]
SIZE = ["sqft", "garage_sqft", "lot_sqft", "age"]
LOCATION_K, SIZE_K = 6, 7
# Features of the valuation-error model.
ERROR_FEATURES = [
    "garage_sqft", "age", "beds", "garage", "fireplace", "bath", "land_price", "bed_bath_ratio", "lot_sqft", "tax_amount", "hottub_spa",
]


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return h.train_rows(h.load_clean(spark, folder))


def county_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std and 95% interval of logerror per county label."""
    return pr.group_mean_ci(h.load_clean(spark, folder), "county_name", "logerror").orderBy("county_name")


def county_error_anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of logerror across county labels on train rows."""
    return st.anova_oneway(_train(spark, folder), "county_name", "logerror")


def group_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Each county label's mean error against the overall train mean."""
    return st.group_ttest(_train(spark, folder), "county_name", "logerror")


def feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen features screened by Pearson correlation with |logerror| on train rows."""
    tr = fe.derive_abs(_train(spark, folder), "logerror")
    return st.pearson_screen(tr, "abs_logerror", SCREENED)


def pearson_test(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and p between |logerror| and garage area on train rows."""
    tr = fe.derive_abs(_train(spark, folder), "logerror")
    return st.pearson_test(tr, "garage_sqft", "abs_logerror")


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted lines of |logerror| on living and garage area with 95% slope intervals."""
    tr = fe.derive_abs(_train(spark, folder), "logerror")
    return st.trend_line(tr, "abs_logerror", ["sqft", "garage_sqft"])


def age_error_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error with a 95% interval per house-age band of train rows."""
    tr = fe.bin_values(_train(spark, folder), "age", h.AGE_EDGES, "age_bin")
    return pr.group_mean_ci(tr, "age_bin", "logerror").orderBy("age_bin")


def bath_error_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of logerror per bathroom count of train rows."""
    out = pr.box_stats(_train(spark, folder), ["logerror"], by=["bath"])
    return out.drop("variable").orderBy("bath")


def county_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram of logerror per county label on shared edges, train rows."""
    out = pr.grouped_histogram(_train(spark, folder), {"logerror": 10}, "county_name")
    return out.drop("variable")


def grouped_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of logerror per county label on a 200-point grid, train rows."""
    return pr.grouped_density(_train(spark, folder), "logerror", "county_name", 200)


def location_map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows per county label on a 100 x 100 longitude / latitude grid."""
    return pr.scatter_grid(_train(spark, folder), "longitude", "latitude", "county_name", 100)


def zip_error_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows per county label on a 100 x 100 logerror / zip grid."""
    return pr.scatter_grid(_train(spark, folder), "logerror", "zip", "county_name", 100)


# ------------------------------------------------------------------ clustering


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows with their splits, unscaled: location is clustered as it is, and size scales its own features."""
    return h.with_split(h.load_clean(spark, folder))


def size_scaled(rows: DataFrame) -> DataFrame:
    """Living area, garage area, lot size and age standardised with train statistics."""
    return standard_scale(rows, SIZE, fit_on=F.col("split") == "train")


def location_fit(rows: DataFrame) -> km.KMeansFit:
    return km.kmeans_fit(rows.where(F.col("split") == "train"), LOCATION, LOCATION_K, h.SEED)


def kmeans_location(spark: SparkSession, folder: str) -> DataFrame:
    """Six clusters of train rows on raw latitude and longitude: centroids, sizes, WCSS."""
    return km.kmeans_table(spark, location_fit(split_rows(spark, folder)))


def kmeans_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Seven clusters of train rows on standardised size features: centroids, sizes, WCSS."""
    train = size_scaled(split_rows(spark, folder)).where(F.col("split") == "train")
    return km.kmeans_table(spark, km.kmeans_fit(train, SIZE, SIZE_K, h.SEED))


def assign_clusters(spark: SparkSession, folder: str, centers: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """Every split row labelled with its nearest location centroid.

    ``centers`` holds (latitude, longitude) pairs, numbered from 0, such as those stored from an earlier fit; without
    it, the six centroids are fitted on the train rows.
    """
    rows = split_rows(spark, folder)
    centers = location_fit(rows).centers if centers is None else centers
    out = km.assign_clusters(rows, LOCATION, centers, "location_cluster", "distance")
    return out.select("parcelid", "logerror", "split", "location_cluster", "distance")


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """WCSS for k = 1..10 on the eleven self-scaled features, with drops to the next k."""
    tr = h.self_scaled_train(h.load_clean(spark, folder))
    return km.kmeans_elbow(tr, h.SELF_SCALED, 1, 10, h.SEED)


def labelled_splits(spark: SparkSession, folder: str) -> DataFrame:
    """All split rows with their place, county, and location and size cluster numbers.

    Both fits use the train rows and run as concurrent jobs.
    """
    scaled = size_scaled(split_rows(spark, folder))
    train = scaled.where(F.col("split") == "train")
    loc, size = km.kmeans_fits(train, [(LOCATION, LOCATION_K), (SIZE, SIZE_K)], h.SEED)
    out = km.assign_clusters(scaled, LOCATION, loc.centers, "location_cluster", None)
    out = km.assign_clusters(out, SIZE, size.centers, "size_cluster", None)
    return out.select("parcelid", "logerror", "split", "location_cluster", "size_cluster", *LOCATION, "county_name")


def cluster_map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows per location and size cluster and county label on a 100 x 100 longitude / latitude grid."""
    train = labelled_splits(spark, folder).where(F.col("split") == "train")
    both = F.array(*[F.struct(F.lit(name).alias("clustering"), F.col(f"{name}_cluster").alias("cluster")) for name in ("location", "size")])
    each = train.select(*LOCATION, "county_name", F.inline(both))
    return pr.scatter_grid(each, "longitude", "latitude", ["clustering", "cluster", "county_name"], 100)


def score_all_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """The valuation error that the linear model expects for every single-family parcel, sold or not.

    The model is that of ``valuation_error_model``.  A parcel gets its features as cleaning makes them, but none is left out:
    where a feature is missing, the prediction is null.
    """
    train = cl.drop_incomplete_rows(_train(spark, folder).select("logerror", *ERROR_FEATURES))
    fit = rg.fit_ols(train, "logerror", ERROR_FEATURES)
    use = {"propertylanduse": read_code_tables(spark, folder)["propertylanduse"]}
    parcels = read_table(spark, folder, "parcels")
    homes = h.describe_codes(parcels, use).where(F.col("propertylandusedesc") == h.LAND_USE).select(parcels.columns)
    rows = h.modelling_columns(h.prepare_marked(homes, ("id", "parcelid")), ("id", "parcelid"))
    return rg.predict_ols(rows, fit, "predicted_logerror").select("id", "parcelid", "predicted_logerror")


def valuation_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """Does a linear model of the valuation error beat the mean error, on train and on unseen rows?

    Both are fitted on train rows with every feature present, and scored on each split in one pass.
    """
    rows = cl.drop_incomplete_rows(split_rows(spark, folder).select("split", "logerror", *ERROR_FEATURES))
    train = rows.where(F.col("split") == "train")
    mean, fit = train.agg(F.avg("logerror")).first()[0], rg.fit_ols(train, "logerror", ERROR_FEATURES)
    if mean is None:  # nothing to fit on, so nothing to score
        rows = rows.limit(0)
    error = lambda predicted: F.sum((F.col("logerror") - predicted) * (F.col("logerror") - predicted))
    sums = rg.predict_ols(rows, fit, "yhat").groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) * F.var_pop("logerror")).alias("spread"),
        (F.min("logerror") == F.max("logerror")).alias("constant"), error(F.lit(mean)).alias("mean_sse"), error(F.col("yhat")).alias("model_sse"),
    )
    models = F.array(
        F.struct(F.lit("baseline_mean").alias("model"), F.col("mean_sse").alias("SSE")),
        F.struct(F.lit("linear_model").alias("model"), F.col("model_sse").alias("SSE")),
    )
    return sums.select("*", F.inline(models)).select(
        "model", "split", "n", "SSE", F.sqrt(F.col("SSE") / F.col("n")).alias("RMSE"),
        F.when(~F.col("constant"), F.round(1 - F.col("SSE") / F.col("spread"), 3)).alias("R2"),
        ((F.col("model") == "linear_model") & (F.col("SSE") < F.col("mean_sse"))).alias("beats_baseline"),
    )


def _per_clustering(labelled: DataFrame, fn) -> DataFrame:
    parts = []
    for name, col in (("location", "location_cluster"), ("size", "size_cluster")):
        part = fn(labelled.withColumnRenamed(col, "cluster"))
        parts.append(part.select(F.lit(name).alias("clustering"), "*"))
    return parts[0].unionByName(parts[1])


def cluster_error_ttests(spark: SparkSession, folder: str) -> DataFrame:
    """One-sample t-tests of each location and size cluster of train against the train mean."""
    tr = labelled_splits(spark, folder).where(F.col("split") == "train")
    return _per_clustering(tr, lambda d: st.group_ttest(d, "cluster", "logerror")).orderBy("clustering", "cluster")


def cluster_error_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error with a 95% interval per location and size cluster of train rows."""
    tr = labelled_splits(spark, folder).where(F.col("split") == "train")
    return _per_clustering(tr, lambda d: pr.group_mean_ci(d, "cluster", "logerror")).orderBy("clustering", "cluster")


def cluster_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the split rows with their sizes in each split and the train t-test.

    One row per (clustering, cluster): rows in train, validate and test, the
    train mean error, and the one-sample t-test against the overall train mean.
    """
    labelled = labelled_splits(spark, folder)

    def per(d: DataFrame) -> DataFrame:
        counts = d.groupBy("cluster").pivot("split", ["train", "validate", "test"]).count()
        counts = counts.select(
            "cluster", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(f"n_{s}") for s in ("train", "validate", "test")]
        )
        tests = st.group_ttest(d.where(F.col("split") == "train"), "cluster", "logerror").drop("n")
        return counts.join(tests, "cluster", "left")

    return _per_clustering(labelled, per).orderBy("clustering", "cluster")
