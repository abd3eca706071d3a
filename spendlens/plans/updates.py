"""Costed facts that are kept up to date as delivery lands late or is restated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.runs import RunLog
from ..tables import Tables
from .cleaning import trailing_window_rows
from .costing import COSTED_COLUMNS, costed

LOADED_BEFORE = dt.datetime(2024, 6, 24, tzinfo=dt.timezone.utc)
WINDOW_END, WINDOW_DAYS = dt.date(2024, 6, 30), 14


def costed_as_of(spark: SparkSession, base_dir: str, loaded_before: dt.datetime | None = None) -> DataFrame:
    """Costed facts of the delivery loaded before a moment, or of all, with restated days taken from their latest pull."""
    t = Tables(spark, base_dir)
    known = t.ad_delivery if loaded_before is None else t.ad_delivery.where(F.col("loaded_at") < F.lit(loaded_before))
    return costed(trailing_window_rows(known, WINDOW_END, WINDOW_DAYS), t.placement_dictionary, t.budget_lines)


def plan_key_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and capped cost per plan key in two states of the costed facts; 0 where a state lacks the key."""
    def totals(facts: DataFrame, state: str) -> DataFrame:
        return facts.groupBy("plan_key").agg(F.count("*").alias(f"rows_{state}"), F.sum("net_cost_final").alias(f"cost_{state}"))

    both = totals(before, "before").unionByName(totals(after, "after"), allowMissingColumns=True)
    return both.groupBy("plan_key").agg(*[
        F.coalesce(F.sum(c), F.lit(0).cast(kind)).alias(c)
        for c, kind in [("rows_before", "long"), ("rows_after", "long"), ("cost_before", "double"), ("cost_after", "double")]])


def update_costed_facts(spark: SparkSession, base_dir: str, loaded_before: dt.datetime = LOADED_BEFORE) -> DataFrame:
    """How each plan key changed through the delivery that was loaded from ``loaded_before`` on."""
    return plan_key_changes(costed_as_of(spark, base_dir, loaded_before), costed_as_of(spark, base_dir))


def write_costed_update(spark: SparkSession, base_dir: str, out_dir: str, loaded_before: dt.datetime | None = None) -> bool:
    """Bring the costed facts under ``out_dir`` up to the delivery loaded before a moment, or to all of it.

    A late row can change the cost of all later days of its plan key, and a flat
    fee's shares in other sources, so facts are costed anew, but only if delivery
    was loaded since the last finished run; returns whether it was.  Read the
    facts with ``RunLog(spark, out_dir).read("facts", latest=True)``.
    """
    delivery, log = Tables(spark, base_dir).ad_delivery, RunLog(spark, out_dir)
    known = delivery if loaded_before is None else delivery.where(F.col("loaded_at") < F.lit(loaded_before))
    through = known.agg(F.max("loaded_at")).first()[0]
    done = max((run.through for run in log.entries() if run.through), default=None)
    if through is None or (done is not None and through <= done):
        return False
    facts = stored(costed_as_of(spark, base_dir, through + dt.timedelta(microseconds=1)).select(*COSTED_COLUMNS), "costed-update")
    log.write({"facts": facts}, through=through)
    return True
