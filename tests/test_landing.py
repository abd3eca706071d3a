"""Files that land whole, on rows the tests build: sheets, grouped headers, archives, dated folders."""

import base64
import datetime as dt
import gzip
import io
import zipfile

import pytest

from spendlens.functions.text import strip_space
from spendlens.plans import lookups
from spendlens.sources import dated
from spendlens.sources.runs import RunLog
from spendlens.tables import read_table

NOON = dt.datetime(2024, 3, 1, 12)
MAPPING = [(1, "Manual_A", "date", "Day"), (2, "Manual_A", "placement", "Ad, full"), (3, "Manual_A", "placement", "Name"),
           (4, "Manual_A", "impressions", "Imps"), (5, "Manual_A", "net_cost", "Cost"), (6, "Manual_A", "net_cost", "Fee"),
           (7, "Manual_A", "net_cost", "Fee"), (8, "Manual_B", "clicks", "Clicks")]


def landed(spark, *files):
    rows = [(i, name, source, kind, NOON, content) for i, (name, source, kind, content) in enumerate(files, 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, source_key string, kind string, modified_at timestamp, content string")


def test_a_failed_run_is_never_read(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    good = spark.createDataFrame([(1,)], "k int")
    broken = good.selectExpr("if(k = 1, raise_error('stopped on purpose by the test'), k) AS k")
    assert log.read("a") is None
    with pytest.raises(Exception, match="stopped on purpose"):
        log.write({"a": good, "b": broken})
    assert log.entries() == []
    log.write({"a": good, "b": good}, batch="x", part="p")
    assert log.read("a").count() == 1 and [e.part for e in log.entries("x")] == ["p"] and not log.entries("y")


def zipped(text):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("report.csv", text)
    return held.getvalue()


def folder_contents(root):
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*.csv.gz")}


def test_dated_folders_come_back_whole(spark, tiny_dir, tmp_path):
    root = tmp_path / "dated"
    delivery = read_table(spark, tiny_dir, "ad_delivery")
    odd = delivery.limit(3).selectExpr(*[f"'Größe \"a\", \n, \"\"' AS {c}" if c == "ad_name" else "'' AS placement" if c == "placement"
                                         else f"CAST(NULL AS double) AS {c}" if c == "clicks" else c for c in delivery.columns])
    rows = delivery.unionByName(odd)
    written = dated.write_dated_folders(rows, f"file://{root}", rows_per_file=50).collect()
    assert sum(r.rows for r in written) == rows.count()
    back = dated.read_dated_folders(spark, f"file://{root}", rows.schema)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
    first = folder_contents(root)
    assert {tuple(r) for r in dated.write_dated_folders(rows, f"file://{root}", rows_per_file=50).collect()} == {tuple(r) for r in written}
    assert folder_contents(root) == first
    dated.write_dated_folders(rows.limit(0), f"file://{root}").collect()
    assert folder_contents(root) == first
    dated.write_dated_folders(rows, f"file://{root}").collect()
    back = dated.read_dated_folders(spark, f"file://{root}", rows.schema)
    assert back.exceptAll(rows).isEmpty() and back.count() == rows.count()


def test_title_lookup_takes_batches_in_any_order(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, at(1), 7, " Old Name "), (2, at(3), 7, " NaN"), (3, at(2), 7, "New  name"), (4, at(2), 8, ""), (5, at(9), None, "x"),
            (6, at(4), 9, "tie a"), (7, at(4), 9, "tie b"), (8, at(5), 9, None)]
    schema = "obs_id long, observed_at timestamp, store_id long, title_name string"
    expected = [(7, "New  name"), (9, "tie b")]
    for name, order in (("a", [rows[:3], rows[3:], rows[:2]]), ("b", [rows[5:], rows[2:5], rows[:2]])):
        for batch in order:
            known = lookups.merge_title_lookup(spark, spark.createDataFrame(batch, schema), str(tmp_path / name))
        assert sorted(map(tuple, known.select("store_id", "title_name").collect())) == expected


def test_strip_space(spark):
    assert spark.createDataFrame([("　a b \n",)], "t string").select(strip_space("t")).first()[0] == "a b"
