"""Warehouse merge: change sets by natural key and repeatable loads."""

import datetime as dt
import tempfile

from spendlens.plans import warehouse
from spendlens.streaming import tables


def test_change_set_inserts_updates_and_deletes_within_scope(spark):
    stored = spark.createDataFrame(
        [("A", 1, 10.0), ("A", 2, 20.0), ("A", None, 5.0), ("B", 1, 7.0)], "src string, k long, v double")
    batch = spark.createDataFrame(
        [("A", 1, 10.0), ("A", 2, 25.0), ("A", 3, 30.0), ("A", None, 5.0)], "src string, k long, v double")
    changes = warehouse.diff_by_key(stored, batch, ["src", "k"], ["v"], scope=["src"])
    got = sorted((r["src"], r["k"] if r["k"] is not None else -1, r["action"], r["v"]) for r in changes.collect())
    # B is outside the batch's scope, so its row is neither deleted nor listed.
    assert got == [("A", -1, "same", 5.0), ("A", 1, "same", 10.0), ("A", 2, "update", 25.0),
                   ("A", 3, "insert", 30.0)]
    batch2 = spark.createDataFrame([("A", 1, 10.0)], "src string, k long, v double")
    changes2 = warehouse.diff_by_key(stored, batch2, ["src", "k"], ["v"], scope=["src"])
    actions = sorted((r["k"] if r["k"] is not None else -1, r["action"]) for r in changes2.collect())
    assert actions == [(-1, "delete"), (1, "same"), (2, "delete")]
    nxt = warehouse.next_snapshot(stored, changes2, ["src", "k"], ["v"])
    assert sorted((r["src"], r["k"]) for r in nxt.collect()) == [("A", 1), ("B", 1)]


def test_second_load_changes_nothing(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="spendlens-warehouse-")
    first = warehouse.load_warehouse(spark, tiny_dir, out)
    assert first["event_insert"] == warehouse.prepare_export(spark, tiny_dir).count()
    second = warehouse.load_warehouse(spark, tiny_dir, out)
    assert all(v == 0 for v in second.values()), second


def test_later_load_keeps_uploads_and_unchanged_events(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="spendlens-warehouse-")
    warehouse.load_warehouse(spark, tiny_dir, out, dt.datetime(2024, 7, 1))
    batches = tables.latest(spark, f"{out}/event").select("batch_id").distinct().collect()
    later = warehouse.load_warehouse(spark, tiny_dir, out, dt.datetime(2024, 7, 2))
    assert later.pop("upload_insert") == 1
    assert all(v == 0 for v in later.values()), later
    assert tables.latest(spark, f"{out}/upload").count() == 2
    assert tables.latest(spark, f"{out}/event").select("batch_id").distinct().collect() == batches


def test_partial_load_leaves_other_sources_alone(spark, tiny_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="spendlens-warehouse-")
    whole = warehouse.prepare_export(spark, tiny_dir).persist()
    monkeypatch.setattr(warehouse, "prepare_export", lambda *_: whole)
    warehouse.load_warehouse(spark, tiny_dir, out)
    gone = whole.where("placement is not null and day is not null").first()
    part = whole.where((whole["source_key"] == gone.source_key)
                       & ~(whole["placement"].eqNullSafe(gone.placement) & whole["day"].eqNullSafe(gone.day)))
    monkeypatch.setattr(warehouse, "prepare_export", lambda *_: part)
    counts = warehouse.load_warehouse(spark, tiny_dir, out, dt.datetime(2024, 7, 2))
    assert (counts["event_delete"], counts["dimension_delete"], counts["upload_delete"]) == (1, 0, 0)
    assert tables.latest(spark, f"{out}/event").count() == whole.count() - 1


def test_ids_tell_a_missing_name_from_any_text(spark):
    dims = spark.createDataFrame([("vendor", None), ("vendor", ""), ("vendor", "null"), ("campaign", "null")],
                                 "level string, name string")
    assert len({r.id for r in warehouse.with_surrogate_ids(dims).collect()}) == 4
