"""What the media plan agreed against what was delivered: amounts, buy terms and the spelling of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import squish
from ..operators import costing as cost
from ..session import bounded_side
from ..tables import Tables
from .cleaning import planned_days
from .costing import costed_facts, enriched

TERMS = ["buy_model", "buy_rate", "placement_date"]


def plan_vs_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned and delivered impressions and cost per campaign, vendor and month; a side without rows counts as 0.

    Both sides are summed apart and then together, so that groups without a
    campaign, vendor or month meet like any other.
    """
    amounts = ["planned_impressions", "impressions", "planned_net_cost", "net_cost_final"]

    def monthly(rows: DataFrame) -> DataFrame:
        there = [a for a in amounts if a in rows.columns]
        sums = (rows.groupBy(squish("campaign").alias("campaign"), squish("vendor").alias("vendor"), F.trunc("day", "month").alias("month"))
                .agg(*[F.sum(a).alias(a) for a in there]))
        return sums.select("campaign", "vendor", "month", *[F.col(a) if a in there else F.lit(0.0).alias(a) for a in amounts])

    planned = planned_days(Tables(spark, base_dir).plan_placements, "campaign", "vendor")
    delivered = costed_facts(spark, base_dir).select("campaign", "vendor", "day", "impressions", "net_cost_final")
    both = (monthly(planned).unionByName(monthly(delivered)).groupBy("campaign", "vendor", "month")
            .agg(*[F.coalesce(F.sum(a), F.lit(0.0)).alias(a) for a in amounts]))
    return both.withColumn("spent_share", F.try_divide("net_cost_final", F.nullif(F.col("planned_net_cost"), F.lit(0.0))))


def plan_terms(plan: DataFrame) -> DataFrame:
    """(planned_name, terms) of each planned placement; of several rows the one with the largest id counts."""
    return (plan.where(F.col("placement_name").isNotNull()).groupBy(F.col("placement_name").alias("planned_name"))
            .agg(F.max(F.struct("plan_row_id", *TERMS)).alias("terms")))


def audit_buy_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered placements priced under other terms than planned, with their cost under both.

    The plan's terms replace those of every placement that has some before it is
    priced again, since flat fees are shared between the sources of a placement.
    """
    t = Tables(spark, base_dir)
    priced = cost.with_buy_model_cost(enriched(t.ad_delivery, t.placement_dictionary), "dictionary_cost")
    planned = bounded_side(plan_terms(t.plan_placements))
    known = priced.join(planned, F.col("has_entry") & (F.col("placement") == F.col("planned_name")), "left")
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"terms.{c}")), F.lit(c)) for c in TERMS]
    agreed = (known.withColumn("differs", F.when(F.col("terms").isNotNull(), F.array_compact(F.array(*differing))))
              .withColumns({c: F.when(F.col("terms").isNotNull(), F.col(f"terms.{c}")).otherwise(F.col(c)) for c in TERMS}))
    return (cost.with_buy_model_cost(agreed, "plan_cost").where(F.size("differs") > 0)
            .groupBy("source_key", "placement", "differs")
            .agg(F.sum("dictionary_cost").alias("dictionary_cost"), F.sum("plan_cost").alias("plan_cost")))


def _spelling(value: str) -> Column:
    """The text with white space of any script at its ends removed and inside taken together."""
    return F.trim(F.regexp_replace(value, r"(?U)\s+", " "))


def propose_recode_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that give spelling variants of campaigns and vendors the spelling that budgets use.

    Spellings that differ in case or white space only belong together.  The right
    one is on most budget rows, or on most dictionary rows where budgets have none.
    """
    t = Tables(spark, base_dir)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        """The number of rows per column and value as stored."""
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("campaign", "vendor")]))
        return (rows.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias(name))
                .withColumn("spelling", _spelling("value")).where("spelling <> ''"))

    values = counted(t.placement_dictionary, "dictionary_rows")
    spellings = (values.unionByName(counted(t.budget_lines, "budget_rows"), allowMissingColumns=True)
                 .groupBy("column_name", "spelling")
                 .agg(F.coalesce(F.sum("budget_rows"), F.lit(0)).alias("budgets"), F.coalesce(F.sum("dictionary_rows"), F.lit(0)).alias("entries")))
    order = F.struct(-F.col("budgets"), F.when(F.col("budgets") > 0, 0).otherwise(-F.col("entries")), "spelling")
    right = spellings.groupBy("column_name", F.lower("spelling").alias("folded")).agg(F.min_by("spelling", order).alias("new_value"))
    ruled = t.recode_rules.where("function = 'Exact'").select("column_name", "value").distinct()
    return (values.withColumn("folded", F.lower("spelling")).join(right, ["column_name", "folded"]).where("value <> new_value")
            .join(ruled, ["column_name", "value"], "left_anti")
            .select("column_name", "value", "new_value", "dictionary_rows"))
