"""Conforming delivery rows: types, rules, filters, reshapes and trailing refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import money_amount, percent_decode, strip_video_prefix
from ..functions.text import squish
from ..session import bounded_side
from ..sources.runs import RunLog
from ..tables import METRICS, Tables


def normalize_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget text such as '$1,250.00', '12.5k' or '0.125m' as a number."""
    b = Tables(spark, base_dir).budget_lines
    return b.select("plan_key", "budget_text", money_amount("budget_text").alias("amount"))


def normalize_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery metrics as doubles with null as 0; placement and ad name white space cleaned."""
    d = Tables(spark, base_dir).ad_delivery
    typed = d.withColumns({m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in METRICS})
    typed = typed.withColumns({"placement": squish("placement"), "ad_name": squish("ad_name")})
    return typed.select("source_key", "pull_id", "day", "placement", "ad_name", "impressions", "clicks",
                        "net_cost", "video_views", "views_100", "conversions", "revenue")


def _specs(t: Tables, *cols: str) -> DataFrame:
    return bounded_side(t.source_specs.select(F.col("source_key").alias("_spec_key"), *cols))


def scale_metrics_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks and cost multiplied by the source's configured factor."""
    t = Tables(spark, base_dir)
    d = t.ad_delivery
    s = _specs(t, "metric_factor")
    j = d.join(s, d["source_key"] == s["_spec_key"], "left")
    factor = F.coalesce(F.col("metric_factor"), F.lit(1.0))
    return j.select("source_key", "day", "placement",
                    *[(F.coalesce(F.col(m), F.lit(0.0)) * factor).alias(m)
                      for m in ["impressions", "clicks", "net_cost"]])


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows inside their source's configured date bounds (inclusive, null open)."""
    t = Tables(spark, base_dir)
    d = t.ad_delivery
    s = _specs(t, F.col("start_date").alias("_lo"), F.col("end_date").alias("_hi"))
    j = d.join(s, d["source_key"] == s["_spec_key"], "left")
    lo_ok = F.col("_lo").isNull() | (F.col("day") >= F.col("_lo"))
    hi_ok = F.col("_hi").isNull() | (F.col("day") <= F.col("_hi"))
    keep = F.col("_spec_key").isNull() | F.coalesce(lo_ok & hi_ok, F.lit(False))
    return j.where(keep).select("source_key", "pull_id", "day", "placement", "impressions", "net_cost")


def filter_pattern(spark: SparkSession, base_dir: str, pattern: str = "_CTV_",
                   exclude: bool = False) -> DataFrame:
    """Delivery rows whose placement contains (or, excluding, lacks) a literal pattern."""
    d = Tables(spark, base_dir).ad_delivery.where(F.col("placement").isNotNull())
    hit = F.col("placement").contains(pattern)
    return d.where(~hit if exclude else hit).select("source_key", "pull_id", "day", "placement", "impressions")


def scan_parquet_slice(spark: SparkSession, base_dir: str,
                       months: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 3, 1)),
                       countries: tuple[str, ...] = ("ZZ",)) -> DataFrame:
    """Market audience rows for a month range, total device and platform, chosen countries."""
    m = Tables(spark, base_dir).market_audience
    return (m.where(F.col("month").between(F.lit(months[0]), F.lit(months[1]))
                    & (F.col("device") == "Total") & (F.col("platform") == "Total")
                    & F.col("country_code").isin(list(countries)))
            .select("title", "month", "country_code", "mau", "sources"))


def trailing_window_rows(delivery: DataFrame, end: dt.date, days: int) -> DataFrame:
    """History strictly before ``end - days``; inside the window only each (source, day)'s latest pull."""
    start = F.lit(end - dt.timedelta(days=days))
    in_window = F.coalesce(F.col("day") >= start, F.lit(False))
    latest = (delivery.where(in_window).groupBy("source_key", "day")
              .agg(F.max("pull_id").alias("pull_id")))
    latest = bounded_side(latest)
    history = delivery.where(~in_window)
    fresh = delivery.where(in_window).join(latest, ["source_key", "day", "pull_id"], "left_semi")
    return history.unionByName(fresh)


def refresh_trailing_window(spark: SparkSession, base_dir: str, end: dt.date = dt.date(2024, 6, 30),
                            days: int = 14) -> DataFrame:
    """Current delivery after replacing the trailing window with the latest pull."""
    d = Tables(spark, base_dir).ad_delivery
    return trailing_window_rows(d, end, days).select(
        "source_key", "pull_id", "day", "placement", "impressions", "clicks", "net_cost")


def write_refreshed_delivery(spark: SparkSession, base_dir: str, out_dir: str, end: dt.date = dt.date(2024, 6, 30),
                             days: int = 14) -> DataFrame:
    """Write delivery with its trailing window refreshed as a new snapshot in ``out_dir``, one source at a time.

    If a run stops midway, the next one with the same ``end`` and ``days`` goes on
    with the first source that isn't finished.  Returns the whole snapshot.
    """
    delivery, log, batch = Tables(spark, base_dir).ad_delivery, RunLog(spark, out_dir), f"{end}-{days}"
    done = {run.part for run in log.entries(batch)}
    for source, in sorted(delivery.select("source_key").distinct().collect()):
        if source not in done:
            log.write({"delivery": trailing_window_rows(delivery.where(F.col("source_key") == source), end, days)}, batch, source)
    return log.read("delivery", batch)


def planned_days(plan: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and one ``day`` of each planned placement's flight, with an even share of its budget and impressions."""
    ok = plan.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    n = (F.datediff("end_date", "start_date") + 1).cast("double")
    return ok.select(*keep, F.explode(F.sequence("start_date", "end_date")).alias("day"),
                     (F.col("planned_net_cost") / n).alias("planned_net_cost"),
                     (F.col("planned_impressions") / n).alias("planned_impressions"))


def spread_over_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each planned placement's budget and impressions spread evenly over its flight days."""
    return planned_days(Tables(spark, base_dir).plan_placements, "plan_row_id")


VIDEO_QUARTILES = ["views_25", "views_50", "views_75", "views_100"]


def melt_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video quartile columns as long rows of (variable, value)."""
    d = Tables(spark, base_dir).ad_delivery
    ids = ["source_key", "pull_id", "day", "placement"]
    wide = d.select(*ids, *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in VIDEO_QUARTILES])
    return wide.unpivot(ids, VIDEO_QUARTILES, "variable", "value")


def clean_ad_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct ad name without its video file prefix."""
    d = Tables(spark, base_dir).ad_delivery.select("ad_name").distinct()
    return d.select("ad_name", strip_video_prefix("ad_name").alias("clean"))


def decode_url_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct clickthrough URL percent-decoded as UTF-8."""
    u = (Tables(spark, base_dir).placement_dictionary.where(F.col("clickthrough_url").isNotNull())
         .select("clickthrough_url").distinct())
    return u.select("clickthrough_url", percent_decode("clickthrough_url").alias("decoded"))
