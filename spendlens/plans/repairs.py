"""All data-quality checks in one log, the repair rules they propose, and delivery priced with the repairs made."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_side, stored
from ..tables import Tables
from . import quality as q
from . import setup_checks
from .costing import COSTED_COLUMNS, costed

FINDING_COLUMNS = ["check", "subject", "detail", "value"]
FRESH_AS_OF = dt.date(2024, 7, 1)
_FACT_COLUMNS = ["source_key", "placement", "day", "campaign", "vendor", "plan_key", "package", "buy_model", "buy_rate", "placement_date",
                 "serving", "ad_rate", *q.TOPLINE_METRICS, "net_cost_final"]


def _finding(found: DataFrame, check: str, subject: Column, detail: Column, value: Column | None = None) -> DataFrame:
    return found.select(F.lit(check).alias("check"), subject.cast("string").alias("subject"), detail.cast("string").alias("detail"),
                        (F.lit(None) if value is None else value).cast("double").alias("value"))


def findings_log(facts: DataFrame, t: Tables) -> DataFrame:
    """Every check's results in one long, filterable table; ``facts`` are costed and stored."""
    c = F.col
    found = [
        _finding(q.unplanned_spend_of(facts, t.budget_lines), "unplanned_spend", c("plan_key"), F.array_join("sources", ","), c("net_cost")),
        _finding(q.missing_metrics_of(facts), "missing_metrics", c("vendor"), c("metric")),
        _finding(q.metric_outliers_of(facts), "metric_outliers", F.concat_ws(" / ", "vendor", "campaign"), c("flag"), c("value")),
        _finding(q.server_platform_discrepancy_of(facts), "server_platform_discrepancy", c("placement"), c("day"), c("gap")),
        _finding(q.double_counting_of(facts), "double_counting", c("vendor"),
                 F.concat_ws(" ", "metric", "kind", F.array_join("sources", ",")), c("placements")),
        _finding(q.flat_fee_gaps_of(facts), "flat_fee_gaps", c("placement"), F.concat_ws(" ", "issue", c("first_click_day").cast("string"))),
        _finding(q.placements_not_in_plan_of(facts, t.plan_placements), "placements_not_in_plan", c("placement"), c("vendor")),
        _finding(q.partners_not_delivered_of(t.plan_placements, facts), "partners_not_delivered", c("vendor"), F.lit(None)),
        _finding(q.shared_package_caps_of(t.package_caps, t.placement_dictionary), "shared_package_caps", c("package"), F.array_join("vendors", ",")),
        _finding(setup_checks.missing_serving_model_of(facts, t.placement_dictionary), "missing_serving_model", c("placement"),
                 F.concat_ws(" ", "source_key", "serving")),
        _finding(setup_checks.missing_ad_rate_of(facts), "missing_ad_rate", c("serving"), c("ad_rate"), c("placements")),
        _finding(q.source_freshness_of(t.source_specs, t.report_lines, t.ad_delivery, FRESH_AS_OF).where(c("tier").isin("older", "never")),
                 "source_freshness", c("source_key"), F.concat_ws(" ", "tier", c("last_arrival").cast("string"))),
        _finding(q.source_date_spans_of(facts, t.source_specs), "source_date_spans", c("source_key"), c("cutover"), c("span")),
    ]
    return reduce(DataFrame.unionByName, found)


def _stored_facts(t: Tables) -> DataFrame:
    return stored(costed(t.ad_delivery, t.placement_dictionary, t.budget_lines).select(*_FACT_COLUMNS), "checked-facts")


def collect_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All check results in one findings log."""
    t = Tables(spark, base_dir)
    return findings_log(_stored_facts(t), t)


def analyze_and_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check over the costed facts plus proposed repair rules, in one log.

    Rows of kind 'finding' are check results.  Rows of kind 'rule' are repairs:
    metrics that a source gives up, new names for shared packages, dates of flat
    fees, and planned names for unplanned placements.
    """
    t = Tables(spark, base_dir)
    facts, c = _stored_facts(t), F.col
    rules = [
        _finding(q.resolve_double_counting_of(facts, t.source_specs), "resolve_double_counting",
                 F.concat_ws(" / ", "source_key", "vendor"), F.concat_ws(" ", "action", "metric"), c("placement_days")),
        _finding(q.split_shared_packages_of(q.shared_package_caps_of(t.package_caps, t.placement_dictionary)), "split_shared_packages",
                 F.concat_ws(" / ", "package", "vendor"), c("new_package")),
        _finding(setup_checks.date_repair_rules(q.flat_fee_gaps_of(facts)), "repair_flat_fee_dates", c("placement"), c("new_value")),
        _finding(q.match_placement_names_of(facts, t.plan_placements), "match_placement_names", c("placement"), c("plan_name"), c("score")),
    ]
    return (findings_log(facts, t).withColumn("kind", F.lit("finding"))
            .unionByName(reduce(DataFrame.unionByName, rules).withColumn("kind", F.lit("rule")))
            .select("kind", *FINDING_COLUMNS))


_RULE = "turn int, check string, source_key string, placement string, day date, metric string, old_value string, new_value string"
_RULE_KEY = ["check", "source_key", "placement", "day", "metric", "old_value", "new_value"]


def _rules(facts: DataFrame, dictionary: DataFrame, t: Tables, turn: int) -> DataFrame:
    """The repairs that the checks propose now, one row per cell or name they change."""
    text = lambda value: (F.lit(None) if value is None else value).cast("string")

    def rule(found: DataFrame, check: str, source=None, placement=None, day=None, metric=None, old=None, new=None) -> DataFrame:
        day = F.lit(None).cast("date") if day is None else day
        return found.select(F.lit(turn).alias("turn"), F.lit(check).alias("check"), text(source).alias("source_key"), text(placement).alias("placement"),
                            day.alias("day"), text(metric).alias("metric"), text(old).alias("old_value"), text(new).alias("new_value"))

    c = F.col
    reported = facts.withColumn("net_cost", c("reported_net_cost"))
    shared = q.split_shared_packages_of(q.shared_package_caps_of(t.package_caps, dictionary))
    return (rule(q.doubled_cells(reported, t.source_specs).where("given_up").select("source_key", "placement", "day", "metric").distinct(),
                 "double_counting", c("source_key"), c("placement"), c("day"), c("metric"), new=F.lit("0"))
            .union(rule(shared, "shared_package_caps", metric=c("vendor"), old=c("package"), new=c("new_package")))
            .union(rule(setup_checks.date_repair_rules(q.flat_fee_gaps_of(facts)), "flat_fee_gaps", placement=c("placement"), new=c("new_value"))))


def _zeroed(delivery: DataFrame, rules: DataFrame) -> DataFrame:
    """Delivery without the metrics that its source gives up."""
    cells = bounded_side(rules.where("check = 'double_counting'").groupBy(F.col("source_key").alias("_source"), F.col("placement").alias("_name"), F.col("day").alias("_day"))
                         .agg(F.collect_set("metric").alias("_zero")))
    met = (delivery["source_key"] == cells["_source"]) & (delivery["placement"] == cells["_name"]) & delivery["day"].eqNullSafe(cells["_day"])
    given_up = lambda m: F.coalesce(F.array_contains("_zero", m), F.lit(False))
    return (delivery.join(cells, met, "left").withColumns({m: F.when(given_up(m), F.lit(0.0)).otherwise(F.col(m)) for m in q.TOPLINE_METRICS})
            .select(*delivery.columns))


def _renamed(dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """The dictionary with shared packages split by vendor and flat-fee dates moved."""
    names = bounded_side(rules.where("check = 'shared_package_caps'").select(
        F.col("old_value").alias("_package"), F.col("metric").alias("_vendor"), F.col("new_value").alias("_new")))
    split = (dictionary.join(names, (F.col("package") == F.col("_package")) & (F.trim("vendor") == F.col("_vendor")), "left")
             .withColumn("package", F.coalesce("_new", "package")).select(*dictionary.columns))
    return setup_checks.apply_date_repairs(split, rules.where("check = 'flat_fee_gaps'")).select(*dictionary.columns)


def repaired_delivery(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Costed facts after all repairs, and the rules applied, with the turn in which each was proposed.

    Each turn prices delivery, lets the checks propose repairs and makes those that
    weren't made before; it ends when there are none.
    """
    delivery, dictionary, applied = t.ad_delivery, t.placement_dictionary, t.spark.createDataFrame([], _RULE)
    turn = 1
    while True:
        facts = stored(costed(delivery, dictionary, t.budget_lines), "repaired-facts")
        known = reduce(Column.__and__, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in _RULE_KEY])
        fresh = stored(_rules(facts, dictionary, t, turn).alias("new").join(applied.alias("old"), known, "left_anti"), "repair-rules")
        if fresh.isEmpty():
            return facts, applied
        # Pricing reads delivery several times, and each turn would repeat the repairs of those before it.
        delivery, dictionary = stored(_zeroed(delivery, fresh), "repaired-delivery"), stored(_renamed(dictionary, fresh), "repaired-dictionary")
        applied, turn = applied.unionByName(fresh), turn + 1


def apply_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery priced after all repairs, with its package and the planned name that it goes by.

    An unplanned placement goes by the planned name that shares the most words with it.
    """
    t = Tables(spark, base_dir)
    facts, _ = repaired_delivery(t)
    names = bounded_side(q.match_placement_names_of(facts, t.plan_placements).select(F.col("placement").alias("_name"), "plan_name"))
    planned = F.coalesce("plan_name", "placement").alias("planned_name")
    return facts.join(names, F.col("placement") == F.col("_name"), "left").select(*COSTED_COLUMNS[:3], planned, "package", *COSTED_COLUMNS[3:])
