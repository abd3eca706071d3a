"""Pricing delivery rows by buy model, capping spend at budgets, and fees.

Order of work for a costed fact table: buy-model cost, budget cap, agency fee,
programmatic fee, total.  Every step is a column expression on the row except
two, which need totals over other rows:

* flat fees need each row's share of its placement-day among flat rows, and
* the budget cap needs each plan key's running spend by day.

Both totals are computed as aggregates (map-side partial sums, so a key that
holds a large share of the rows is cheap), measured, and joined back;
broadcast when the measured size allows, shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_side, left_join_some

# Unit-rate buy models: the metric that is priced and its divisor.  Names are
# case-sensitive ('cpm' is not CPM).
UNIT_RATE_MODELS = {
    "CPM": ("impressions", 1000.0),
    "AV": ("impressions", 1000.0),
    "CPVM": ("viewable_impressions", 1000.0),
    "CPC": ("clicks", 1.0),
    "CPV": ("video_views", 1.0),
    "CPCV": ("views_100", 1.0),
    "CPLP": ("landing_pages", 1.0),
    "CPE": ("engagements", 1.0),
    "CPA": ("conversions", 1.0),
}

# Flat-fee buy models.
FLAT_MODELS = ["FLAT", "Flat", "FlatImp", "FLATCount"]

MONEY = "decimal(28,10)"


def _rate(rate_col: str) -> Column:
    return F.coalesce(F.col(rate_col), F.lit(0.0))


def unit_rate_cost(buy_model: str = "buy_model", buy_rate: str = "buy_rate") -> Column:
    """Cost of a unit-rate row; null for any other model."""
    expr = None
    for model, (metric, divisor) in UNIT_RATE_MODELS.items():
        value = _rate(buy_rate) * F.col(metric)
        if divisor != 1.0:
            value = value / F.lit(divisor)
        cond = F.col(buy_model) == F.lit(model)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def is_unit_rate(buy_model: str = "buy_model") -> Column:
    return F.coalesce(F.col(buy_model).isin(list(UNIT_RATE_MODELS)), F.lit(False))


def is_flat(buy_model: str = "buy_model") -> Column:
    return F.coalesce(F.col(buy_model).isin(FLAT_MODELS), F.lit(False))


def with_unit_rate_cost(enriched: DataFrame, out: str = "net_cost") -> DataFrame:
    """Unit-rate models priced; every other row keeps its reported cost (null as 0)."""
    return enriched.withColumn(
        out, F.coalesce(unit_rate_cost(), F.coalesce(F.col("net_cost"), F.lit(0.0))))


def with_flat_shares(enriched: DataFrame, asked: Column | None = None) -> DataFrame:
    """Adds click_share and imp_share: a flat row's share of its placement-day.

    Totals run over flat rows of the same placement and day (any source); a
    zero total gives 0, and non-flat rows get 0.  With ``asked``, so do the flat
    rows for which it isn't true, and only placement-days of the others are kept.
    """
    wanted = is_flat() if asked is None else is_flat() & F.coalesce(asked, F.lit(False))
    totals = (enriched.where(is_flat())
              .groupBy("placement", "day")
              .agg(F.sum("clicks").alias("_flat_clicks"),
                   F.sum("impressions").alias("_flat_imps"), F.max(wanted).alias("_wanted"))
              .where("_wanted")
              .select(F.col("placement").alias("_sp"), F.col("day").alias("_sd"),
                      "_flat_clicks", "_flat_imps"))
    same_day = F.col("placement").eqNullSafe(F.col("_sp")) & F.col("day").eqNullSafe(F.col("_sd"))
    joined = left_join_some(enriched, totals, same_day, wanted)

    def share(metric: str, total: str) -> Column:
        return (F.when(wanted & (F.coalesce(F.col(total), F.lit(0.0)) != 0),
                       F.col(metric) / F.col(total))
                .otherwise(F.lit(0.0)))

    return (joined.withColumn("click_share", share("clicks", "_flat_clicks"))
            .withColumn("imp_share", share("impressions", "_flat_imps"))
            .drop("_sp", "_sd", "_flat_clicks", "_flat_imps"))


def _on_placement_date() -> Column:
    return F.coalesce(F.col("day") == F.col("placement_date"), F.lit(False))


def flat_fee_cost() -> Column:
    """Cost of a flat row from its shares; null for other models."""
    on_date = _on_placement_date()
    rate = _rate("buy_rate")
    bm = F.col("buy_model")
    return (F.when(bm.isin("FLAT", "Flat"),
                   F.when(on_date, rate * F.col("click_share")).otherwise(F.lit(0.0)))
            .when(bm == "FlatImp",
                  F.when(on_date, rate * F.col("imp_share")).otherwise(F.lit(0.0)))
            .when(bm == "FLATCount", rate * F.col("click_share")))


def with_buy_model_cost(enriched: DataFrame, out: str = "net_cost") -> DataFrame:
    """Unit-rate and flat models priced; other models keep the reported cost."""
    # On other days than the placement date, most flat fees are 0 whatever the share.
    shared = with_flat_shares(enriched, _on_placement_date() | (F.col("buy_model") == "FLATCount"))
    return shared.withColumn(
        out, F.coalesce(unit_rate_cost(), flat_fee_cost(),
                        F.coalesce(F.col("net_cost"), F.lit(0.0)))).drop("click_share", "imp_share")


def plan_budgets(budget_lines: DataFrame) -> DataFrame:
    """Cap per plan key: planned cost (null 0) of rows not marked uncapped."""
    capped = F.when(F.coalesce(F.col("uncapped"), F.lit(False)), F.lit(0.0)) \
        .otherwise(F.coalesce(F.col("planned_net_cost"), F.lit(0.0)))
    return (budget_lines.groupBy("plan_key")
            .agg(F.sum(capped.cast(MONEY)).alias("budget")))


def with_running_cap(costed: DataFrame, key: str, budgets: DataFrame,
                     cost: str = "net_cost", out: str = "net_cost_final") -> DataFrame:
    """Caps each key's running spend at its budget.

    ``budgets`` holds one row per key with column ``budget``.  Rows with a null
    key or day, or a key without a positive budget, keep their cost.  On the
    first day whose running total exceeds the budget a row gets
    ``cost - cost / day_total * (running - budget)``; later days get 0.
    Negative costs count in the running total.  Money is summed as decimals so
    the crossing day does not depend on summation order.
    """
    daily = (costed.where(F.col(key).isNotNull() & F.col("day").isNotNull())
             .groupBy(key, "day")
             .agg(F.sum(F.col(cost).try_cast(MONEY)).alias("_day_total")))
    b = budgets.select(F.col(budgets.columns[0]).alias(key),
                       F.col("budget").cast("decimal(38,10)").alias("_budget"))
    daily = daily.join(b.where(F.col("_budget") > 0), key, "inner")
    running_w = (Window.partitionBy(key).orderBy("day")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = daily.withColumn("_running", F.sum("_day_total").over(running_w)).where("_running > _budget")
    # Only keys that exceed their budget, with the day on which they do.
    crossing = over.groupBy(F.col(key).alias("_ck")).agg(F.min(F.struct("day", "_day_total", "_running", "_budget")).alias("_x"))
    crossing = bounded_side(crossing.select("_ck", F.col("_x.day").alias("_cross_day"), *[
        F.col(f"_x.{c}").cast("double").alias(c) for c in ("_day_total", "_running", "_budget")]))
    joined = costed.join(crossing, costed[key] == crossing["_ck"], "left")
    c = F.col(cost)
    final = (F.when(F.col("_cross_day").isNull() | F.col("day").isNull() | (F.col("day") < F.col("_cross_day")), c)
             .when(F.col("day") == F.col("_cross_day"),
                   c - c / F.col("_day_total") * (F.col("_running") - F.col("_budget")))
             .otherwise(F.lit(0.0)))
    return joined.withColumn(out, final).drop("_ck", "_cross_day", "_day_total", "_running", "_budget")


def agency_fee(final: str = "net_cost_final", rate: str = "agency_fee_rate",
               scale: float | None = None) -> Column:
    """Rate (null 0) times final cost, the rate optionally scaled by a factor."""
    r = _rate(rate)
    if scale is not None:
        r = r * F.lit(scale)
    return r * F.col(final)


def threshold_scale(df: DataFrame, threshold: float, final: str = "net_cost_final") -> float | None:
    """Scale (S - T) / S for an agency-fee threshold T, S being total final cost.

    Only one scalar reaches the driver.  No scaling when T <= 0 or S = 0.
    """
    if threshold <= 0:
        return None
    total = df.agg(F.sum(final)).first()[0]
    if not total:
        return None
    return (total - threshold) / total


def programmatic_fee(final: str = "net_cost_final", rate: str = "programmatic_fee_rate") -> Column:
    return _rate(rate) * F.col(final)


def serving_cost() -> Column:
    """Ad-serving cost: ad-server rows with a serving type pay ad_rate per thousand impressions."""
    adserver = F.coalesce(F.col("source_key").startswith("AdServer_"), F.lit(False))
    has_serving = F.coalesce((F.col("serving").isNotNull()) & (F.col("serving") != ""), F.lit(False))
    return (F.when(adserver & has_serving, _rate("ad_rate") * F.col("impressions") / F.lit(1000.0))
            .otherwise(F.lit(0.0)))


def purchase_revenue(price: float) -> Column:
    return F.coalesce(F.col("purchases"), F.lit(0.0)) * F.lit(price)


def total_purchases() -> Column:
    return F.coalesce(F.col("purchases"), F.lit(0.0)) + F.coalesce(F.col("conversions"), F.lit(0.0))


def sum_of(*cols: str) -> Column:
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total
