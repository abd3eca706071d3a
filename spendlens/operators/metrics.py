"""Grouped sums and KPI ratios.

KPIs are always ratios of sums, computed after the aggregate, and a zero
divisor gives null rather than an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    if scale != 1.0:
        n = n * F.lit(scale)
    return F.try_divide(n, F.nullif(d, F.lit(0.0)))


# KPI name -> (numerator, denominator, scale), all over summed columns.
KPI_FORMULAS = {
    "ctr": ("clicks", "impressions", 1.0),
    "vcr": ("views_100", "video_views", 1.0),
    "roas": ("revenue", "net_cost_final", 1.0),
    "cpc": ("net_cost_final", "clicks", 1.0),
    "cpa": ("net_cost_final", "conversions", 1.0),
    "cplp": ("net_cost_final", "landing_pages", 1.0),
    "cpcv": ("net_cost_final", "views_100", 1.0),
    "cpv": ("net_cost_final", "video_views", 1.0),
    "cpm": ("net_cost_final", "impressions", 1000.0),
}

KPI_INPUTS = sorted({m for n, d, _ in KPI_FORMULAS.values() for m in (n, d)})


def kpi(name: str) -> Column:
    num, den, scale = KPI_FORMULAS[name.lower()]
    return ratio(num, den, scale)


def sums(metrics: list[str]) -> list[Column]:
    return [F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in metrics]


def kpi_by_name(name_col: Column) -> Column:
    """The KPI named in a column (case-insensitive), over summed columns."""
    expr = None
    for name in KPI_FORMULAS:
        cond = F.lower(name_col) == F.lit(name)
        expr = F.when(cond, kpi(name)) if expr is None else expr.when(cond, kpi(name))
    return expr


def unpivot_metrics(df: DataFrame, ids: list[str], metrics: list[str],
                    name: str = "metric", value: str = "value") -> DataFrame:
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(ids, metrics, name, value)
