"""Delivery against plan: budgets, flights, daily pacing, projections and caps.

Plan-key tables (budgets, flights, daily totals) are small aggregates of the
facts; they are joined to each other, never to the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import costing as cost
from ..operators.metrics import ratio
from ..tables import Tables
from .costing import costed_facts, enriched_facts

AS_OF = dt.date(2024, 6, 30)


def _budget_sums(t: Tables) -> DataFrame:
    return (t.budget_lines.groupBy("plan_key")
            .agg(F.sum(F.coalesce(F.col("planned_net_cost"), F.lit(0.0))).alias("budget")))


def _spend_by_key(c: DataFrame) -> DataFrame:
    return (c.where(F.col("plan_key").isNotNull())
            .groupBy("plan_key").agg(F.sum("net_cost").alias("spend")))


def _spend_against_budget(spark: SparkSession, base_dir: str, c: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    c = costed_facts(spark, base_dir) if c is None else c
    both = _spend_by_key(c).join(_budget_sums(t), "plan_key", "full")
    return both.select("plan_key", F.coalesce("spend", F.lit(0.0)).alias("spend"),
                       F.coalesce("budget", F.lit(0.0)).alias("budget"))


def delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncapped spend against budget per plan key: under, full or over."""
    s = _spend_against_budget(spark, base_dir)
    r = F.coalesce(ratio("spend", "budget"), F.lit(0.0))
    status = F.when(F.col("ratio") > 1.5, "over").when(F.col("ratio") > 1, "full").otherwise("under")
    return s.withColumn("ratio", r).withColumn("status", status)


def _flights(spark: SparkSession, base_dir: str, c: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    c = costed_facts(spark, base_dir) if c is None else c
    planned = (t.budget_lines.groupBy("plan_key")
               .agg(F.min("start_date").alias("_s"), F.max("end_date").alias("_e")))
    delivered = (c.where((F.col("net_cost") > 0) & F.col("plan_key").isNotNull())
                 .groupBy("plan_key").agg(F.min("day").alias("_ds"), F.max("day").alias("_de")))
    j = planned.join(delivered, "plan_key", "left")
    fallback = F.col("_s").isNull() | F.col("_e").isNull() | (F.col("_s") == F.col("_e"))
    return j.select("plan_key",
                    F.when(fallback, F.col("_ds")).otherwise(F.col("_s")).alias("start_date"),
                    F.when(fallback, F.col("_de")).otherwise(F.col("_e")).alias("end_date"))


def flight_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight start and end per planned key, falling back to the delivered date span."""
    return _flights(spark, base_dir)


def daily_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each plan key's daily final cost against an even daily goal, newest first."""
    t = Tables(spark, base_dir)
    c = costed_facts(spark, base_dir)
    daily = (c.where(F.col("plan_key").isNotNull() & F.col("day").isNotNull())
             .groupBy("plan_key", "day").agg(F.sum("net_cost_final").alias("cost")))
    plan = _flights(spark, base_dir, c).join(_budget_sums(t), "plan_key", "left")
    j = daily.join(plan, "plan_key", "left")
    span = F.datediff("end_date", "start_date")
    in_flight = F.coalesce(F.col("day").between(F.col("start_date"), F.col("end_date")), F.lit(False))
    goal = (F.when(in_flight & (span != 0), F.coalesce(F.col("budget"), F.lit(0.0)) / span)
            .otherwise(F.lit(0.0)))
    j = j.withColumn("goal", goal)
    pacing = F.when(F.col("goal") != 0, (F.col("cost") / F.col("goal") - 1) * 100).otherwise(F.lit(0.0))
    return (j.select("plan_key", "day", "cost", "goal", pacing.alias("pacing"))
            .orderBy(F.desc("day"), "plan_key"))


def pacing_alerts(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                  threshold: float = 20.0) -> DataFrame:
    """Plan keys whose pacing yesterday was at least 20% above or below goal."""
    p = daily_pacing(spark, base_dir)
    y = as_of - dt.timedelta(days=1)
    hits = p.where((F.col("day") == F.lit(y)) & (F.col("goal") > 0) & (F.abs("pacing") >= threshold))
    return hits.select("plan_key", "pacing",
                       F.when(F.col("pacing") > 0, "over").otherwise("under").alias("direction"))


def pacing_projection(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                      run_days: int = 3) -> DataFrame:
    """Projected completion date, or a status, per plan key from its recent daily spend."""
    c = costed_facts(spark, base_dir)
    s = _spend_against_budget(spark, base_dir, c)
    daily = (c.where(F.col("plan_key").isNotNull() & F.col("day").isNotNull())
             .groupBy("plan_key", "day").agg(F.sum("net_cost").alias("cost")))
    recent = daily.withColumn("_r", F.row_number().over(Window.partitionBy("plan_key").orderBy(F.desc("day"))))
    rate = (recent.where(F.col("_r") <= run_days).groupBy("plan_key").agg(F.avg("cost").alias("rate")))
    j = s.join(rate, "plan_key", "left")
    days_needed = F.ceil((F.col("budget") - F.col("spend")) / F.col("rate"))
    yesterday = F.lit(as_of - dt.timedelta(days=1))
    horizon = F.lit(as_of + dt.timedelta(days=365))
    # A tiny rate needs more days than a date can count; two years are beyond the horizon anyway.
    projected = F.when((F.col("rate") > 0) & (days_needed < 730), F.date_add(yesterday, days_needed.cast("int")))
    j = j.withColumn("_proj", projected)
    status = (F.when(F.col("budget") <= 0, "No Planned")
              .when(F.col("spend") / F.col("budget") > 1.5, "Over Delivered")
              .when(F.col("spend") >= F.col("budget"), "Delivered")
              .when(F.col("_proj").isNull() | (F.col("_proj") > horizon), "Greater than 1 Year")
              .otherwise("Projected"))
    j = j.withColumn("status", status)
    return j.select("plan_key", "status",
                    F.when(F.col("status") == "Projected", F.col("_proj")).alias("completion"),
                    F.coalesce(ratio("spend", "budget", 100.0), F.lit(0.0)).alias("pct_delivered"))


def serving_cost_alerts(spark: SparkSession, base_dir: str, share: float = 0.06,
                        programmatic_share: float = 0.09) -> DataFrame:
    """Vendors whose ad-serving cost is above the allowed share of their net cost."""
    e = cost.with_unit_rate_cost(enriched_facts(spark, base_dir)).withColumn("serving_cost", cost.serving_cost())
    g = (e.where(F.col("vendor").isNotNull()).groupBy("vendor")
         .agg(F.sum("serving_cost").alias("serving"), F.sum("net_cost").alias("net"),
              F.max(F.coalesce(F.col("vendor_type") == "Programmatic", F.lit(False))).alias("_prog")))
    g = g.where(F.col("net") > 0).withColumn("share", F.col("serving") / F.col("net"))
    limit = F.when(F.col("_prog"), F.lit(programmatic_share)).otherwise(F.lit(share))
    return g.where(F.col("share") > limit).select("vendor", "serving", "net", "share")


def package_cap_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-rate spend against the net-cost cap of each capped package."""
    t = Tables(spark, base_dir)
    caps = (t.package_caps.where(F.col("cap_metric") == "Net Cost")
            .groupBy("package").agg(F.sum("cap").alias("cap")))
    e = cost.with_unit_rate_cost(enriched_facts(spark, base_dir))
    spend = e.where(F.col("package").isNotNull()).groupBy("package").agg(F.sum("net_cost").alias("spend"))
    j = caps.join(spend, "package", "left").withColumn("spend", F.coalesce("spend", F.lit(0.0)))
    j = j.withColumn("ratio", ratio("spend", "cap"))
    status = F.when(F.col("ratio") > 1.5, "over").when(F.col("ratio") >= 1, "full").otherwise("under")
    return j.select("package", "cap", "spend", "ratio", status.alias("status"))


def not_live_values(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Planned placements past their placement date with no delivery at all."""
    t = Tables(spark, base_dir)
    live = (t.ad_delivery
            .where((F.col("impressions") > 0) | (F.col("clicks") > 0) | (F.col("net_cost") > 0))
            .select(F.col("placement").alias("placement_name")).where(F.col("placement_name").isNotNull())
            .distinct())
    due = t.plan_placements.where(F.col("placement_date") < F.lit(as_of))
    return due.join(live, "placement_name", "left_anti").select("plan_row_id", "vendor", "country", "package")
