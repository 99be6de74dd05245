"""Hand-sized cases for the cleaning, feature, quantile and split operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assay.operators import clean as cl
from assay.operators import features as fe
from assay.operators import relational as rel
from assay.operators.outliers import iqr_outliers, quantile_trim
from assay.operators.profile import histogram, null_profile, value_counts
from assay.operators import ranks
from assay.operators.ranks import exact_quantiles, quantile_row, value_ranks, with_average_rank
from assay.operators.scale import apply_minmax, apply_standard, fit_minmax, fit_standard
from assay.operators.split import HOUSING_SPLIT, exact_split, split_three_way


def test_latest_per_key_keeps_ties_and_repeats(spark):
    rows = [(1, 0.1, "2017-01-01"), (1, 0.2, "2017-05-01"), (1, 0.3, "2017-05-01"), (1, 0.3, "2017-05-01"),
            (2, 0.5, None), (3, 0.7, "2016-12-30"), (3, 0.8, None)]
    df = spark.createDataFrame(rows, "parcelid long, logerror double, d string").withColumn("transactiondate", F.to_date("d")).drop("d")
    got = sorted((r.parcelid, r.logerror) for r in rel.latest_per_key(df, "parcelid", "transactiondate").collect())
    assert got == [(1, 0.2), (1, 0.3), (1, 0.3), (3, 0.7)]


def test_dedupe_keeps_smallest_key_and_nulls_compare_equal(spark):
    df = spark.createDataFrame([(5, None, "a"), (3, None, "a"), (4, 1.0, "a"), (9, None, None), (8, None, None)],
                               "k long, x double, s string")
    got = sorted(tuple(r) for r in rel.dedupe_keep_min(df, "k").collect())
    assert got == [(3, None, "a"), (4, 1.0, "a"), (8, None, None)]


def test_drop_suffix_columns(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4.0)], "id long, parcelid long, pooltypeid10 double, regionidzip double")
    assert cl.drop_suffix_columns(df, "id", keep=["parcelid"]).columns == ["parcelid", "pooltypeid10", "regionidzip"]


def test_drop_sparse_columns_is_strict(spark):
    # 4 rows, 0.75 required: a column with 1 null (share 0.25) stays, 2 nulls goes.
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, 1.0), (4, 1.0, 1.0)], "k long, a double, b double")
    assert cl.drop_sparse_columns(df, 0.75, exclude=["k"]).columns == ["k", "a"]


def test_drop_sparse_rows_counts_nan_as_missing(spark):
    # 5 columns, 0.75 required: threshold int(3.75) = 3.
    rows = [(1, 1.0, 2.0, 3.0, None, None), (2, 1.0, float("nan"), 3.0, None, None), (3, 1.0, 2.0, None, None, None)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, d double, e double")
    assert cl.row_threshold(5, 0.75) == 3
    assert [r.k for r in cl.drop_sparse_rows(df, 0.75, exclude=["k"]).collect()] == [1]


def test_rule_filter_bounds(spark):
    from assay.plans.housing import housing_rules

    rows = [(1, 96000.0, 2.0, 3.0, 300.0, 0.1, None), (2, 96000.0, 2.0, 3.0, 6000.0, -0.2, 4.0),
            (3, 96000.0, 2.0, 3.0, 1000.0, 0.55, None), (4, 96000.0, 2.0, 3.0, 1000.0, 0.0, 2.0),
            (5, 96000.0, 0.5, 3.0, 1000.0, 0.0, None), (6, None, 2.0, 3.0, 1000.0, 0.0, None)]
    df = spark.createDataFrame(rows, "k long, zip double, bath double, beds double, sqft double, logerror double, unit double")
    kept = cl.rule_filter(df, housing_rules(), drop=["unit"])
    assert sorted(r.k for r in kept.collect()) == [1, 2, 5]
    assert "unit" not in kept.columns


def test_truncate_ratio_recode_and_bands(spark):
    df = spark.createDataFrame([(2.7, 1, 8, "010G"), (-2.7, 3, 0, "010M"), (0.0, 1, 3, " 0100 "), (1.0, 1, 1, "010F"),
                                (1.0, 1, 1, "010g"), (1.0, 1, 1, None), (1.0, 1, 1, "93")],
                               "x double, beds long, bath long, code string")
    out = fe.truncate_to_integer(df, ["x"]).select(
        "x", fe.ratio_half_even(F.col("beds"), F.col("bath")).alias("r"),
        fe.recode_values(F.col("code"), {"010G": "0106", "010M": "0107"}).alias("c"),
    ).collect()
    assert [r.x for r in out[:2]] == [2, -2]
    assert out[0].r == 0.12 and out[1].r is None
    assert [r.c for r in out] == [106, 107, 100, None, None, None, 93]
    ages = spark.createDataFrame([(0,), (20,), (21,), (131,), (None,)], "age long")
    labels = [r.b for r in fe.bin_values(ages, "age", [0, 20, 40, 60, 80, 100, 130], "b").collect()]
    assert labels == [None, "(0, 20]", "(20, 40]", None, None]
    err = spark.createDataFrame([(-0.3,), (0.0,)], "e double")
    assert [r.b for r in fe.bin_values(err, "e", [-0.55, -0.25, 0, 0.25, 0.55], "b").collect()] == ["(-0.55, -0.25]", "(-0.25, 0]"]


def test_indicators_and_one_hot(spark):
    df = spark.createDataFrame([(1, "LA"), (2, "LA_city"), (3, None), (4, "Orange")], "k long, county_name string")
    got = {r.k: (r.Orange, r.Ventura, r.LA) for r in fe.indicator_columns(df, "county_name", ["Orange", "Ventura", "LA"]).collect()}
    assert got == {1: (0, 0, 1), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, 0, 0)}
    people = spark.createDataFrame([(1, "Male"), (2, "Female"), (3, None), (4, "Other")], "k long, gender string")
    out = fe.one_hot(people, ["gender"], {"gender": "Male"})
    assert out.columns == ["k", "gender_Female", "gender_Other"]
    assert {r.k: (r.gender_Female, r.gender_Other) for r in out.collect()} == {1: (0, 0), 2: (1, 0), 3: (0, 0), 4: (0, 1)}


def test_quantiles_match_the_linear_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    q = quantile_row(df, "x", [0.05, 0.25, 0.95])
    assert q[0.05] == pytest.approx(1.15) and q[0.25] == pytest.approx(1.75) and q[0.95] == pytest.approx(8.25)


def test_ranks_and_quantiles_equal_numpy_over_many_partitions(spark, many_partitions):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=3000), 2)  # many ties
    groups = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g long, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in range(3):
        want = np.quantile(vals[groups == g], probs)
        for q, w in zip(probs, want):
            assert got[(g, q)] == pytest.approx(w, abs=1e-12)
    smaller = {r.value: r.before for r in value_ranks(df.where("g = 0"), "v").collect()}
    sub = vals[groups == 0]
    for v, before in smaller.items():
        assert before == int((sub < v).sum())


def test_quantiles_between_sketched_brackets(spark, monkeypatch):
    monkeypatch.setattr(ranks, "SMALL_GROUP", 100)
    monkeypatch.setattr(ranks, "SKETCH_ACCURACY", 200)
    rng = np.random.default_rng(4)
    vals = np.where(rng.random(20_000) < 0.35, 7.0, np.round(rng.normal(size=20_000) * 50, 2))  # a third on one value
    groups = np.minimum(rng.integers(0, 40, size=20_000) // 13, 2)
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": vals}))
    probs = [0.9, 0.0, 0.05, 0.5, 0.501, 1.0]
    cells = ranks._bracketed_counts(df, "v", probs, [])
    assert cells.count() < len(np.unique(vals)) / 2  # most values are counted together
    assert {r.q: r.value for r in exact_quantiles(df, "v", probs).collect()} == pytest.approx(dict(zip(probs, np.quantile(vals, probs))))
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    assert got == pytest.approx({(g, q): np.quantile(vals[groups == g], q) for g in range(3) for q in probs})


def test_average_ranks(spark, many_partitions):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "x double")
    assert sorted(tuple(r) for r in with_average_rank(df, "x", "rank").collect()) == [(10.0, 1.0), (20.0, 2.5), (20.0, 2.5), (30.0, 4.0)]
    vals = pd.Series(np.where(np.arange(5000) % 3 == 0, 4, np.arange(5000) % 11))  # a third on one value, over several partitions
    got = with_average_rank(spark.createDataFrame(pd.DataFrame({"x": vals, "k": range(5000)})), "x", "rank").toPandas().set_index("k")["rank"]
    assert (got.sort_index().to_numpy() == vals.rank().to_numpy()).all()


def test_quantile_trim_and_iqr(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 22)], "k long, x double")
    kept = sorted(r.k for r in quantile_trim(df, "x").collect())
    assert kept == list(range(3, 21))
    out = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 100.0), (6, -50.0)], "k long, x double")
    sides = {r.k: r.side for r in iqr_outliers(out, "x", ["k"]).collect()}
    assert sides == {5: "upper", 6: "lower"}


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    std = apply_standard(df, fit_standard(df, ["a", "c"])).collect()
    assert [r.a for r in std[:3]] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert std[3].a is None and all(r.c == 0.0 for r in std)
    mm = apply_minmax(df, fit_minmax(df, ["a", "c"])).collect()
    assert [r.a for r in mm[:3]] == [0.0, 0.5, 1.0] and all(r.c == 0.0 for r in mm)


def test_split_is_stable_and_disjoint(spark):
    df = spark.range(5000).withColumnRenamed("id", "parcelid")
    a = split_three_way(df, "parcelid", 42, HOUSING_SPLIT)
    b = split_three_way(df.repartition(7).union(df.limit(10)), "parcelid", 42, HOUSING_SPLIT)
    first = {r.parcelid: r.split for r in a.collect()}
    for r in b.collect():
        assert first[r.parcelid] == r.split
    shares = a.groupBy("split").count().collect()
    total = sum(r["count"] for r in shares)
    share = {r.split: r["count"] / total for r in shares}
    assert abs(share["train"] - 0.56) < 0.03 and abs(share["validate"] - 0.24) < 0.03 and abs(share["test"] - 0.2) < 0.03


def test_exact_split_sizes(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    out = exact_split(df, "k", 42, [("test", 21), ("validate", 24), ("train", 56)])
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"test": 21, "validate": 24, "train": 56}


def test_null_profile_histogram_and_value_counts(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "a"), (None, "b"), (4.0, None)], "x double, s string")
    prof = {r.name: (r.position, r.num_rows_missing, r.pct_rows_missing) for r in null_profile(df).collect()}
    assert prof == {"x": (1, 2, 0.5), "s": (2, 1, 0.25)}
    h = histogram(df, "x", 3).collect()
    assert [(r.bin, r.n) for r in h] == [(1, 1), (2, 0), (3, 1)]
    assert h[-1].bin_high == 4.0
    vc = [(r.value, r.n, r.rank) for r in value_counts(df, "s").collect()]
    assert vc == [("b", 2, 1), ("a", 1, 2)]


def test_constant_histogram(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [(r.bin, r.n) for r in histogram(df, "x", 4).collect()] == [(1, 2), (2, 0), (3, 0), (4, 0)]


def test_value_counts_numbering_with_many_equal_counts(spark):
    rng = np.random.default_rng(8)
    codes = [f"c{int(v):04d}" for v in rng.integers(0, 700, 3000)]
    df = spark.createDataFrame([(c,) for c in codes], "s string").repartition(5)
    got = [(r.value, r.n, r.rank) for r in value_counts(df, "s").collect()]
    counts = {}
    for c in codes:
        counts[c] = counts.get(c, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == [(v, n, i + 1) for i, (v, n) in enumerate(want)]
