"""Sources round-trip through fresh folders; the latest-sale stream survives late rows and restarts."""

import datetime as dt
import os
import random

import pytest

from assay.operators.relational import latest_per_key
from assay.sources import cached_source, csv_scan, csv_sink, has_complete_copy, read_table
from assay.streaming.latest_sale import current_latest, sales_stream, start_latest_sales


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a,b", None), (2, None, None, 7)], "k long, x double, s string, n long")
    path = str(tmp_path / "out")
    csv_sink(df, path)
    with pytest.raises(Exception):
        csv_sink(df, path)  # an existing output is never removed
    back = csv_scan(spark, path, "k long, x double, s string, n long")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
    inferred = csv_scan(spark, path)
    assert inferred.count() == 2


def test_cached_source_reuses_a_complete_copy(spark, tmp_path):
    path = str(tmp_path / "copy")
    calls = []
    rows = spark.createDataFrame([(1, dt.date(2017, 1, 2), None)], "k long, d date, s string")

    def build():
        calls.append(1)
        return rows

    # A save stopped part-way leaves part files but no commit marker.
    os.makedirs(os.path.join(path, "copy-stopped"))
    open(os.path.join(path, "copy-stopped", "part-00000.parquet"), "w").close()
    assert not has_complete_copy(spark, path)
    first = cached_source(spark, path, build)
    assert calls == [1] and has_complete_copy(spark, path)
    again = cached_source(spark, path, build)
    assert calls == [1]
    assert os.path.exists(os.path.join(path, "copy-stopped", "part-00000.parquet"))
    assert again.schema == first.schema and again.collect() == rows.collect()


def _write_batches(valuations, folder, n_files):
    import pyarrow as pa
    import pyarrow.parquet as pq

    rows = valuations.collect()
    random.Random(4).shuffle(rows)
    step = len(rows) // n_files + 1
    schema = pa.schema([("parcelid", pa.int64()), ("logerror", pa.float64()), ("transactiondate", pa.date32())])
    for i in range(n_files):
        part = rows[i * step:(i + 1) * step]
        table = pa.Table.from_pylist([r.asDict() for r in part], schema=schema)
        pq.write_table(table, f"{folder}/valuations_{i:02d}.parquet")


def test_stream_equals_batch_latest_with_restart(spark, data_dir, tmp_path):
    valuations = read_table(spark, f"{data_dir}/odd", "valuations")
    # Late rows: an older sale of a parcel arrives after its newer one.
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    _write_batches(valuations, source, 6)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = start_latest_sales(sales_stream(spark, source, "valuations_0[0-2].parquet", max_files=1), sink, ckpt)
    q.awaitTermination()
    assert current_latest(spark, sink).count() > 0
    # Restart on the same checkpoint with the remaining files visible.
    q = start_latest_sales(sales_stream(spark, source, "valuations_*.parquet", max_files=1), sink, ckpt)
    q.awaitTermination()
    got = current_latest(spark, sink)
    want = latest_per_key(valuations, "parcelid", "transactiondate")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == want.count()
