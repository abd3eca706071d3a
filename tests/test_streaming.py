"""Streaming jobs: a run stopped part way and restarted ends where one batch run does."""

import os
import tempfile

from pyspark.sql import functions as F

from spendlens.streaming import delivery
from spendlens.streaming import tables as vt


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _restart_run(spark, source, stage, start, table_fields):
    run = tempfile.mkdtemp(prefix="spendlens-stream-")
    staged, incoming = f"{run}/staged", f"{run}/incoming"
    stage(source, staged)
    os.makedirs(incoming)
    files = _files(staged)
    half = len(files) // 2
    for name in files[:half]:
        os.link(os.path.join(staged, name), os.path.join(incoming, name))
    start(spark, incoming, f"{run}/table", f"{run}/ckpt", source.schema)
    # The second run resumes from the checkpoint and sees only the new files.
    for name in files[half:]:
        os.link(os.path.join(staged, name), os.path.join(incoming, name))
    start(spark, incoming, f"{run}/table", f"{run}/ckpt", source.schema)
    return _sorted(vt.latest(spark, f"{run}/table").select(*table_fields).collect())


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is not None, v) for v in r))


def test_delivery_totals_survive_restart(spark, tiny_dir):
    source = spark.read.parquet(os.path.join(tiny_dir, "ad_delivery.parquet"))
    fields = delivery.KEYS + ["rows"] + delivery.SUMMED
    got = _restart_run(spark, source, delivery.stage_in_load_order, delivery.start_totals, fields)
    want = _sorted(delivery.daily_totals(source).select(*fields).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert all(abs(a - b) < 1e-6 * max(1.0, abs(b)) for a, b in zip(g[4:], w[4:]))
    assert sum(r[3] for r in got) == source.count()


def test_replayed_batch_rebuilds_the_same_version(spark):
    table = tempfile.mkdtemp(prefix="spendlens-versions-")
    a = spark.createDataFrame([(1, "x", 1.0)], "k long, s string, v double")
    b = spark.createDataFrame([(1, "x", 2.0), (2, None, 3.0)], "k long, s string, v double")
    vt.write_version(a, table, 0)
    for _ in range(2):
        vt.write_version(vt.replace_by_key(vt.latest(spark, table, below=1), b, ["k", "s"]), table, 1)
    rows = sorted(map(tuple, vt.latest(spark, table).orderBy("k").collect()), key=str)
    assert rows == sorted([(1, "x", 2.0), (2, None, 3.0)], key=str)
    assert vt.versions(spark, table) == [0, 1]
    assert vt.latest(spark, table).where(F.col("k") == 1).count() == 1
