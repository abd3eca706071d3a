"""Unit and time normalisation, change sets and foreign keys, against plain-Python versions."""

import datetime as dt
import json

from pyspark.sql import functions as F

from spendlens.plans import changesets
from spendlens.plans.warehouse import dimension_rows, prepare_export, with_surrogate_ids


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_applied_changes_actions(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")

    def rows(df):
        return sorted(df.collect(), key=lambda r: (r.k is not None, r.k or 0, r.v))

    assert [tuple(r) for r in rows(changesets.applied_changes(stored, changes, "append"))] == \
        [(None, "N"), (None, "n"), (1, "a"), (2, "B"), (2, "b"), (3, "C")]
    assert [tuple(r) for r in rows(changesets.applied_changes(stored, changes, "update", ["k"]))] == \
        [(None, "N"), (1, "a"), (2, "B")]
    assert [tuple(r) for r in rows(changesets.applied_changes(stored, changes, "upsert", ["k"]))] == \
        [(None, "N"), (1, "a"), (2, "B"), (3, "C")]
    assert [tuple(r) for r in rows(changesets.applied_changes(stored, changes, "delete", ["k"]))] == [(1, "a")]
    assert [tuple(r) for r in rows(changesets.applied_changes(stored, changes, "delete",
                                                               predicate=F.col("k") > 1))] == \
        [(None, "n"), (1, "a")]


def test_foreign_keys_point_at_parents(spark, tiny_dir):
    got = changesets.resolve_foreign_keys(spark, tiny_dir).collect()
    dims = with_surrogate_ids(dimension_rows(prepare_export(spark, tiny_dir))).collect()
    ids = {(r.level, r.name): r.id for r in dims}
    placements = {r.id: r for r in dims if r.level == "placement"}
    assert len(got) == len(placements)
    for r in got:
        p = placements[r.placement_id]
        assert r.campaign_id == (None if p.campaign is None else ids[("campaign", p.campaign)])
        assert r.vendor_id == (None if p.vendor is None else ids[("vendor", p.vendor)])


def test_foreign_keys_price_delivery_once(spark, tiny_dir):
    """The result reads the names of the export, not delivery again for each parent."""
    assert not [f for f in changesets.resolve_foreign_keys(spark, tiny_dir).inputFiles() if "ad_delivery" in f]
