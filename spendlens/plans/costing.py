"""Costed delivery: the fact table every spend report is built on.

``costed_facts`` is the shared plan: delivery rows enriched with their
dictionary row, priced by buy model, capped at the plan budget, with agency and
programmatic fees.  The jobs below select from it or stop part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import costing as cost
from ..operators.enrich import enrich_delivery, plan_key
from ..session import stored
from ..sources.runs import RunLog
from ..tables import Tables

ROW_ID = ["source_key", "pull_id", "day", "placement"]


def enriched(delivery: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Delivery rows with dictionary dimensions and metrics null as 0."""
    e = enrich_delivery(delivery, dictionary)
    return e.withColumn("reported_net_cost", F.col("net_cost")).withColumn("plan_key", plan_key())


def enriched_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed delivery rows with dictionary dimensions and metrics null as 0."""
    t = Tables(spark, base_dir)
    return enriched(t.ad_delivery, t.placement_dictionary)


def costed(delivery: DataFrame, dictionary: DataFrame, budget_lines: DataFrame, agency_threshold: float = 0.0) -> DataFrame:
    """Every delivery row priced, capped and with fees (wide, all dimensions kept)."""
    priced = cost.with_buy_model_cost(enriched(delivery, dictionary))
    capped = cost.with_running_cap(priced, "plan_key", cost.plan_budgets(budget_lines))
    scale = cost.threshold_scale(capped, agency_threshold)
    return (capped
            .withColumn("agency_fee", cost.agency_fee(scale=scale))
            .withColumn("programmatic_fee", cost.programmatic_fee())
            .withColumn("total_cost", cost.sum_of("net_cost_final", "agency_fee", "programmatic_fee")))


def costed_facts(spark: SparkSession, base_dir: str, agency_threshold: float = 0.0) -> DataFrame:
    """The landed delivery rows priced, capped and with fees."""
    t = Tables(spark, base_dir)
    return costed(t.ad_delivery, t.placement_dictionary, t.budget_lines, agency_threshold)


COSTED_COLUMNS = ["source_key", "day", "placement", "plan_key", "buy_model", "net_cost",
                  "net_cost_final", "agency_fee", "programmatic_fee", "total_cost"]


def costed_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """One costed row per delivery row: buy-model cost, capped cost, fees and total."""
    return costed_facts(spark, base_dir).select(*COSTED_COLUMNS)


def write_costed_delivery(spark: SparkSession, base_dir: str, out_dir: str) -> RunLog:
    """Write the costed facts to ``out_dir``, a folder per source and month, and report unmapped placements.

    The returned log reads the latest tables: ``facts``, and ``unmapped`` with the
    delivered placements that have no dictionary entry.  A failed run leaves the
    earlier tables in place.
    """
    facts, log = stored(costed_facts(spark, base_dir), "costed-facts"), RunLog(spark, out_dir)
    unmapped = (facts.where(~F.col("has_entry")).groupBy("source_key", "placement")
                .agg(F.count("*").alias("rows"), F.sum("impressions").alias("impressions"), F.sum("net_cost").alias("net_cost")))
    by_month = facts.select(*COSTED_COLUMNS, F.date_format("day", "yyyy-MM").alias("month"))
    log.write({"facts": by_month.repartition("source_key", "month", F.pmod(F.xxhash64("placement", "day"), F.lit(8))), "unmapped": unmapped},
              partition_by=("source_key", "month"))
    return log


def cost_report(facts: DataFrame) -> DataFrame:
    """Per campaign and vendor of costed facts: delivery, costs after caps and fees, CPM and CPC."""
    out = (facts.groupBy("campaign", "vendor")
           .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                F.sum("net_cost").alias("net_cost"), F.sum("net_cost_final").alias("net_cost_final"),
                F.sum("agency_fee").alias("agency_fee"), F.sum("total_cost").alias("total_cost")))
    return out.select(
        "*",
        F.try_divide(F.col("net_cost_final") * 1000.0, F.nullif(F.col("impressions"), F.lit(0.0))).alias("cpm"),
        F.try_divide(F.col("net_cost_final"), F.nullif(F.col("clicks"), F.lit(0.0))).alias("cpc"))


def campaign_vendor_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each campaign and vendor delivered and cost."""
    return cost_report(costed_facts(spark, base_dir))


def cost_unit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows priced by unit-rate buy models; other rows keep the reported cost."""
    e = cost.with_unit_rate_cost(enriched_facts(spark, base_dir))
    return e.select(*ROW_ID, "buy_model", "net_cost")


def placement_day_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """A flat-fee row's share of clicks and impressions of its placement-day."""
    e = cost.with_flat_shares(enriched_facts(spark, base_dir))
    return e.select(*ROW_ID, "click_share", "imp_share")


def cost_flat_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat-fee rows priced by their placement-day share."""
    e = cost.with_flat_shares(enriched_facts(spark, base_dir))
    return (e.where(cost.is_flat())
            .select(*ROW_ID, "buy_model", cost.flat_fee_cost().alias("net_cost")))


def cumulative_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and running buy-model cost per plan key."""
    priced = cost.with_buy_model_cost(enriched_facts(spark, base_dir))
    daily = (priced.where(F.col("plan_key").isNotNull() & F.col("day").isNotNull())
             .groupBy("plan_key", "day")
             .agg(F.sum(F.col("net_cost").try_cast(cost.MONEY)).alias("day_cost")))
    w = Window.partitionBy("plan_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("plan_key", "day", F.col("day_cost").cast("double").alias("day_cost"),
                        F.sum("day_cost").over(w).cast("double").alias("running_cost"))


def cap_to_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each costed row with its cost before and after the plan-budget cap."""
    return costed_facts(spark, base_dir).select(*ROW_ID, "plan_key", "net_cost", "net_cost_final")


def cap_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running cap applied per package from the package cap table."""
    t = Tables(spark, base_dir)
    priced = cost.with_unit_rate_cost(enriched_facts(spark, base_dir))
    caps = (t.package_caps.where(F.col("cap_metric") == "Net Cost")
            .groupBy("package").agg(F.sum(F.col("cap").cast(cost.MONEY)).alias("budget")))
    capped = cost.with_running_cap(priced, "package", caps, out="net_cost_capped")
    return capped.select(*ROW_ID, "package", "net_cost", "net_cost_capped")


def agency_fees(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Agency fee per costed row; a positive threshold scales every rate by (S - T) / S."""
    c = costed_facts(spark, base_dir, agency_threshold=threshold)
    return c.select(*ROW_ID, "net_cost_final", "agency_fee")


def programmatic_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programmatic fee per costed row."""
    return costed_facts(spark, base_dir).select(*ROW_ID, "programmatic_fee")


def serving_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-serving cost per delivery row from the dictionary ad rate."""
    e = enriched_facts(spark, base_dir)
    return e.select(*ROW_ID, cost.serving_cost().alias("serving_cost"))


def total_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final cost plus agency, programmatic and ad-serving fees."""
    c = costed_facts(spark, base_dir).withColumn("serving_cost", cost.serving_cost())
    return c.select(*ROW_ID, cost.sum_of("net_cost_final", "agency_fee", "programmatic_fee",
                                          "serving_cost").alias("total_cost"))


def price_purchases(spark: SparkSession, base_dir: str, price: float = 19.49) -> DataFrame:
    """Purchase revenue at a unit price, and purchases plus conversions."""
    d = Tables(spark, base_dir).ad_delivery
    return d.select(*ROW_ID, cost.purchase_revenue(price).alias("purchase_revenue"),
                    cost.total_purchases().alias("total_purchases"))
