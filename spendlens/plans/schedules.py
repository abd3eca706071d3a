"""Pricing delivery by negotiated rate schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import schedules as s
from ..tables import Tables


def cost_date_tiered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery whose rate changes on agreed dates, with the rate of the day and the cost."""
    t = Tables(spark, base_dir)
    priced = s.with_schedule(t.ad_delivery.drop("net_cost"), t.rate_schedules).where(F.col("buy_model").isin(list(s.TIERED_MODELS)))
    return (priced.withColumn("rate", s.tiered_rate())
            .select("source_key", "pull_id", "day", "placement", "buy_model", "rate", (F.col("rate") * s.tiered_units()).alias("net_cost")))


def cost_hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquisition delivery priced by two kinds of units, or by its reported cost grossed up."""
    t = Tables(spark, base_dir)
    priced = s.with_schedule(t.acquisition_delivery, t.rate_schedules).where(F.col("buy_model").isin(s.HYBRID_MODELS))
    return priced.select("row_id", "source_key", "day", "placement", "buy_model", s.hybrid_cost().alias("net_cost"))


def acquisition_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and month, the cost of acquisition delivery and what a conversion, new user and sign-up cost."""
    t = Tables(spark, base_dir)
    cost = (F.when(F.col("buy_model").isin(list(s.TIERED_MODELS)), s.tiered_rate() * s.tiered_units())
            .when(F.col("buy_model").isin(s.HYBRID_MODELS), s.hybrid_cost()).otherwise(F.col("net_cost")))
    units = ["conversions", "new_users", "sign_ups"]
    total = lambda value: F.sum(F.coalesce(value, F.lit(0.0)))
    report = (s.with_schedule(t.acquisition_delivery, t.rate_schedules, "left")
              .groupBy(F.substring_index("placement", "_", 1).alias("campaign"), F.trunc("day", "month").alias("month"))
              .agg(total(cost).alias("net_cost"), *[total(F.col(u)).alias(u) for u in units]))
    return report.select("*", *[F.try_divide("net_cost", F.nullif(F.col(u), F.lit(0.0))).alias(f"cost_per_{u.removesuffix('s')}") for u in units])
