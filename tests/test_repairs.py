"""Repairs, message tags, projections and components on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions import messages
from spendlens.operators.components import component_labels, connected_components
from spendlens.plans import quality, repairs
from spendlens.tables import Tables


def given_up(spark, sources, days=None):
    """(source, action, placement-days) for clicks; each source reports one placement on its ``days``, by default the first."""
    metrics = {m: 0.0 for m in quality.TOPLINE_METRICS} | {"clicks": 5.0}
    rows = [dict(metrics, source_key=name, vendor="V", placement="P", day=dt.date(2024, 1, day))
            for name, _ in sources for day in (days or {}).get(name, [1])]
    specs = spark.createDataFrame(sources, "source_key string, source_type string")
    found = quality.resolve_double_counting_of(spark.createDataFrame(rows), specs).collect()
    return sorted((r.source_key, r.action, r.placement_days) for r in found if r.metric == "clicks")


def test_one_source_keeps_a_doubled_metric(spark):
    assert given_up(spark, [("s1", "adserver"), ("s2", "adserver")]) == [("s2", "unmap", 1)]
    assert given_up(spark, [("m", "manual"), ("s", "adserver"), ("p", "platform")]) == [("m", "unmap", 1), ("s", "unmap", 1)]
    assert given_up(spark, [("m", "manual")]) == []


def test_days_that_no_other_source_has_stay(spark):
    assert given_up(spark, [("m", "manual"), ("p", "platform")], {"m": [1, 2, 3]}) == [("m", "zero", 1)]


def test_platforms_never_give_a_metric_up(spark):
    assert given_up(spark, [("p1", "platform"), ("p2", "platform")]) == []
    assert given_up(spark, [("p1", "platform"), ("p2", "platform"), ("s", "adserver")]) == [("s", "unmap", 1)]


def test_repairs_end_without_new_rules_and_keep_all_rows(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    facts, rules = repairs.repaired_delivery(t)
    assert facts.count() == t.ad_delivery.count()
    assert {r.check for r in rules.select("check").distinct().collect()} >= {"double_counting", "shared_package_caps"}
    left = quality.doubled_cells(facts.withColumn("net_cost", F.col("reported_net_cost")), t.source_specs).where("given_up")
    assert left.isEmpty()
    # No placement-day loses a metric altogether: some source still reports it.
    days = lambda rows: rows.where("placement is not null and clicks > 0").select("placement", "day").distinct()
    assert days(t.ad_delivery).exceptAll(days(facts)).isEmpty()


def test_later_turns_price_the_repaired_delivery_as_stored(spark, tiny_dir, monkeypatch):
    read, costed = [], repairs.costed
    monkeypatch.setattr(repairs, "costed", lambda delivery, *rest: read.append(delivery.inputFiles()) or costed(delivery, *rest))
    repairs.repaired_delivery(Tables(spark, tiny_dir))
    assert len(read) > 1 and not [f for files in read[1:] for f in files if "ad_delivery" in f]


def test_snapshots_are_compared(spark):
    schema = "source_key string, placement string, day date, " + ", ".join(f"{m} double" for m in quality.TOPLINE_METRICS)
    row = lambda placement, day, clicks: ("S", placement, dt.date(2024, 1, day), 1.0, clicks, 1.0, 1.0, 1.0)
    old = spark.createDataFrame([row("A_V_x", 1, 5.0), row("B_V_x", 2, 5.0)], schema)
    new = spark.createDataFrame([row("A_V_y", 2, 4.0), row("A_V_z", 3, 5.0)], schema).withColumn("extra", F.lit(1))
    found = {(r.check, r.detail): (r.old_value, r.new_value) for r in quality.compare_snapshots_of(old, new).collect()}
    assert found[("row_count", None)] == (2, 2) and found[("shrinking_total", "clicks")] == (10, 9)
    assert found[("plan_coverage", None)] == (2, 1) and found[("placements_dropped", None)] == (2, 0)
    assert ("column_added", "extra") in found and ("shrinking_total", "impressions") not in found


def test_message_tags(spark):
    # Messages made up for the test.
    texts = {"The export crashes. Please look": (True, False, False, None),
             "Write a short letter to Ann. Thanks": (False, True, False, "Write a short letter to Ann"),
             "How do I rename a file?": (False, False, True, None),
             "good morning": (False, False, False, None), "": (False, False, False, None), None: (False, False, False, None)}
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", messages.reports_or_wishes("text"), messages.asks_for_writing("text"),
        messages.asks_for_usage("text"), messages.leading_command("text"))
    assert {r[0]: tuple(r[1:]) for r in df.collect()} == texts


def test_components_of_a_long_chain(spark):
    members = spark.range(1, 402).withColumnRenamed("id", "member")
    links = members.where("member < 400").select("member", F.col("member").alias("hub")).union(
        members.where("member < 400").select(F.col("member") + 1, F.col("member")))
    found = {r.member: r.label for r in component_labels(links, members).collect()}
    assert found == {n: 1 if n <= 400 else n for n in range(1, 402)}
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_facts_are_dealt_out_before_cells_are_summed(spark):
    """Nearly every row is a cell of its own, so tasks that read facts can't hold the sums."""
    facts = spark.createDataFrame([("AdServer_a", "v", "p", "2024-01-01", 9.0), ("b", "v", "p", "2024-01-01", 1.0)],
                                  "source_key string, vendor string, placement string, day string, clicks double")
    facts = facts.selectExpr("*", "0D as impressions", "0D as net_cost", "0D as video_views", "0D as views_100")
    for found in (quality.server_platform_discrepancy_of(facts), quality.double_counting_of(facts)):
        assert "RepartitionByExpression" in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.count() == 1
