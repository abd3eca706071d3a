"""Pricing by buy model where its totals are too many to send to every task."""

import datetime as dt

import pytest

from spendlens.operators.costing import with_buy_model_cost
from spendlens.session import BROADCAST_MAX_BYTES_CONF

DAY, NEXT = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
SCHEMA = ("placement string, day date, buy_model string, buy_rate double, placement_date date, net_cost double, "
          + ", ".join(f"{m} double" for m in ("impressions", "clicks", "viewable_impressions", "video_views", "views_100", "landing_pages", "engagements", "conversions")))


def row(placement, day, model, rate, placed, impressions, clicks):
    return (placement, day, model, rate, placed, 7.0, impressions, clicks, *[0.0] * 6)


@pytest.mark.parametrize("bound", ["0", str(1 << 20)])
def test_only_flat_rows_are_shuffled_for_their_shares(spark, bound):
    rows = [row("a", DAY, "FLAT", 100.0, DAY, 10.0, 1.0), row("a", DAY, "FLAT", 100.0, NEXT, 10.0, 3.0), row("a", NEXT, "FLAT", 100.0, DAY, 10.0, 3.0),
            row("a", DAY, "CPM", 2.0, None, 1000.0, 5.0), row("b", None, "FLATCount", 50.0, None, 1.0, 1.0), row("b", None, "FLATCount", 50.0, None, 1.0, 4.0),
            row(None, DAY, "FlatImp", 30.0, DAY, 20.0, 0.0), row(None, DAY, None, None, None, 20.0, 0.0)]
    spark.conf.set(BROADCAST_MAX_BYTES_CONF, bound)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        priced = with_buy_model_cost(spark.createDataFrame(rows, SCHEMA))
        assert sorted(r.net_cost for r in priced.collect()) == [0.0, 0.0, 2.0, 7.0, 10.0, 25.0, 30.0, 40.0]
        plan = priced._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("Union" in plan) == (bound == "0")
