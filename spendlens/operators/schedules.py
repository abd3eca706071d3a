"""Negotiated rates that change on agreed dates, combine two kinds of units or gross up a reported cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import bounded_side

# Models whose rate depends on the date: the metric they price and their number of rates.  Names are case-sensitive.
TIERED_MODELS = {"CPA2": ("conversions", 2), "CPA3": ("conversions", 3), "CPA4": ("conversions", 4), "CPA5": ("conversions", 5),
                 "CPLP2": ("landing_pages", 2), "CPLP3": ("landing_pages", 3)}
CPA_THEN_CPM, USERS_AND_SIGN_UPS, GROSS_UP = "CPA/CPM", "CPNU/CPSU", "Gross-Up"
HYBRID_MODELS = [CPA_THEN_CPM, USERS_AND_SIGN_UPS, GROSS_UP]
RATES = [f"rate_{i}" for i in range(1, 6)]
DATES = [f"date_{i}" for i in range(1, 5)]
#: Share of gross spend that a partner reports.
REPORTED_SHARE = 0.85


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def chosen_schedules(rate_schedules: DataFrame) -> DataFrame:
    """One schedule per placement: the latest edited, then the largest id."""
    terms = F.struct("edited_at", "schedule_id", "buy_model", *RATES, *DATES)
    return (rate_schedules.groupBy("placement_name").agg(F.max(terms).alias("s"))
            .select("placement_name", "s.buy_model", *[f"s.{c}" for c in (*RATES, *DATES)]))


def with_schedule(delivery: DataFrame, rate_schedules: DataFrame, how: str = "inner") -> DataFrame:
    """Delivery rows with the terms of their placement's schedule."""
    chosen = bounded_side(chosen_schedules(rate_schedules))
    return delivery.join(chosen, F.col("placement") == F.col("placement_name"), how).drop("placement_name")


def tier_rate(tiers: int) -> Column:
    """The rate in force on ``day`` among ``tiers`` rates with a date between each two.

    From the last date on the last rate holds, before the first date the first.
    In between it is the rate after the last-named date that has come, so dates
    may be out of order.  A null date never comes, a null rate is 0, and a null
    day has no rate.
    """
    reached = lambda date: F.coalesce(F.col("day") >= F.col(date), F.lit(False))
    dates = DATES[:tiers - 1]
    rate = F.when(F.col("day").isNull(), F.lit(None).cast("double")).when(reached(dates[-1]), _or_zero(RATES[tiers - 1]))
    rate = rate.when(F.col("day") < F.col(dates[0]), _or_zero(RATES[0]))
    for k in range(len(dates) - 2, -1, -1):
        rate = rate.when(reached(dates[k]), _or_zero(RATES[k + 1]))
    return rate.otherwise(_or_zero(RATES[0]))


def tiered_rate() -> Column:
    """The rate of a row under its tiered model; null for other models."""
    rate = F.lit(None).cast("double")
    for tiers in sorted({n for _, n in TIERED_MODELS.values()}):
        models = [m for m, (_, n) in TIERED_MODELS.items() if n == tiers]
        rate = F.when(F.col("buy_model").isin(models), tier_rate(tiers)).otherwise(rate)
    return rate


def tiered_units() -> Column:
    by_conversions = F.col("buy_model").isin([m for m, (metric, _) in TIERED_MODELS.items() if metric == "conversions"])
    return F.when(by_conversions, _or_zero("conversions")).otherwise(_or_zero("landing_pages"))


def hybrid_cost() -> Column:
    """The cost of a row under a hybrid model; null for other models, and for a null day where the date decides."""
    switched = F.coalesce(F.col("day") >= F.col("date_1"), F.lit(False))
    return (F.when((F.col("buy_model") == CPA_THEN_CPM) & F.col("day").isNotNull(),
                   F.when(switched, _or_zero("rate_2") * _or_zero("impressions") / 1000).otherwise(_or_zero("rate_1") * _or_zero("conversions")))
            .when(F.col("buy_model") == USERS_AND_SIGN_UPS,
                  _or_zero("rate_1") * _or_zero("new_users") + _or_zero("rate_2") * _or_zero("sign_ups"))
            .when(F.col("buy_model") == GROSS_UP, _or_zero("net_cost") / REPORTED_SHARE))
