"""The surveyed extract and the scores of all parcels, against pandas and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.plans import housing, housing_analysis
from assay.sources import csv_scan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surveyed_housing(spark, data_dir, tmp_path, folder):
    folder, saved = f"{data_dir}/{folder}", str(tmp_path / "csv")
    got = housing.surveyed_housing_prepare(spark, folder, saved).toPandas()
    acquired = housing.acquire(
        housing.read_table(spark, folder, "surveyed_parcels"), housing.read_table(spark, folder, "valuations"), housing.read_code_tables(spark, folder)
    ).toPandas()
    assert acquired.shape[1] == 64
    dense = acquired.loc[:, acquired.isna().mean() <= 0.25]
    want = dense[dense.notna().sum(axis=1) >= int(0.75 * dense.shape[1])]
    keys = ["id", "parcelid", "logerror", "transactiondate"]
    assert 0 < len(got) < len(acquired)
    assert sorted(got[keys].astype(str).itertuples(index=False)) == sorted(want[keys].astype(str).itertuples(index=False))
    stored = csv_scan(spark, saved)
    assert stored.columns == list(dense.columns) and stored.count() == len(want)


def test_scores_of_all_parcels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = housing_analysis.score_all_parcels(spark, folder).cache()
    homes = housing.lookup_join(spark, folder).where("propertylandusedesc = 'Single Family Residential'")
    assert scores.select("id").exceptAll(homes.select("id")).isEmpty() and scores.count() == homes.count()

    rows = housing.with_split(housing.load_clean(spark, folder)).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[housing_analysis.ERROR_FEATURES].to_numpy(float)])
    train = (rows["split"] == "train").to_numpy() & ~np.isnan(x).any(axis=1)
    scale = np.abs(x[train]).max(axis=0)
    beta, *_ = np.linalg.lstsq(x[train] / scale, rows["logerror"].to_numpy()[train], rcond=None)
    want = dict(zip(rows["parcelid"], x @ (beta / scale)))
    got = {r.parcelid: r.predicted_logerror for r in scores.where(F.col("parcelid").isin([int(p) for p in want])).collect()}
    assert set(got) == set(want)
    assert all(np.isclose(got[p], v) if not np.isnan(v) else got[p] is None for p, v in want.items())
