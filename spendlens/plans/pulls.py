"""When delivery arrives, and which days to ask the platforms for next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import bounded_side
from ..tables import Tables


def delivery_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, how much of its delivery has arrived a number of days after the day it is for.

    It shows how long a refresh window has to be.
    """
    lag = F.datediff(F.to_date("loaded_at"), "day").alias("lag")
    by_lag = (Tables(spark, base_dir).ad_delivery.where(F.col("day").isNotNull()).groupBy("source_key", lag)
              .agg(F.count("*").alias("rows"), F.sum(F.coalesce("impressions", F.lit(0.0))).alias("impressions")))
    source = Window.partitionBy("source_key")
    so_far = source.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = by_lag.select("source_key", "lag", F.sum("rows").over(so_far).alias("arrived_rows"),
                            F.sum("impressions").over(so_far).alias("arrived_impressions"),
                            F.sum("rows").over(source).alias("_rows"), F.sum("impressions").over(source).alias("_impressions"))
    return arrived.select("source_key", "lag", "arrived_rows", "arrived_impressions", (F.col("arrived_rows") / F.col("_rows")).alias("row_share"),
                          F.try_divide("arrived_impressions", F.nullif("_impressions", F.lit(0.0))).alias("impression_share"))


def plan_source_pulls(spark: SparkSession, base_dir: str, end: dt.date = dt.date(2024, 6, 30), window: int = 14, margin: int = 3) -> DataFrame:
    """The next requests to each platform: days without delivery and the refresh window, each within the platform's limit."""
    t = Tables(spark, base_dir)
    last = F.least(F.coalesce("end_date", F.lit(end)), F.lit(end))
    days = (t.source_specs.where((F.col("source_type") == "platform") & (F.col("start_date") <= last))
            .select("source_key", "max_pull_days", F.explode(F.sequence("start_date", last)).alias("day")))
    delivered = bounded_side(t.ad_delivery.where(F.col("day").isNotNull()).select("source_key", "day", F.lit(False).alias("missing")).distinct())
    wanted = (days.join(delivered, ["source_key", "day"], "left").withColumn("missing", F.coalesce("missing", F.lit(True)))
              .where(F.col("missing") | (F.col("day") >= F.lit(end - dt.timedelta(days=window)))))
    # Days that follow each other keep the same distance from their number.
    runs = wanted.withColumn("run", F.date_sub("day", F.row_number().over(Window.partitionBy("source_key").orderBy("day"))))
    place = F.row_number().over(Window.partitionBy("source_key", "run").orderBy("day")) - 1
    longest = F.greatest(F.col("max_pull_days") - margin, F.lit(1))
    request = F.when(F.col("max_pull_days").isNull(), F.lit(0)).otherwise(F.floor(place / longest))
    return (runs.withColumn("request", request).groupBy("source_key", "run", "request")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").cast("int").alias("days"),
                 F.count_if("missing").cast("int").alias("missing_days")).drop("run", "request"))
