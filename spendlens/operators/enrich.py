"""Attach placement dictionary dimensions to delivery rows.

A delivery row's dictionary row is the one of its own source (``dictionary =
source_key``) and placement name with the latest ``edited_at``; ties go to the
smallest cleaned campaign and then vendor.  The dictionary is reduced to one
row per key with an aggregate (partial aggregation keeps a key that holds many
edits cheap), measured, and broadcast when small; otherwise the join shuffles
and adaptive execution splits the hot placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import squish
from ..session import bounded_side
from ..tables import METRICS

DICTIONARY_FIELDS = [
    "campaign", "vendor", "country", "environment", "buy_model", "buy_rate",
    "placement_date", "package", "targeting", "creative", "serving",
    "agency_fee_rate", "programmatic_fee_rate", "ad_rate", "vendor_type", "kpi",
    "clickthrough_url",
]


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def latest_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per (dictionary, placement_name) with cleaned campaign and vendor."""
    present = [f for f in DICTIONARY_FIELDS if f in dictionary.columns]
    cleaned = dictionary.select(
        "dictionary", "placement_name", "edited_at",
        *[(squish(f) if f in ("campaign", "vendor") else F.col(f)).alias(f) for f in present],
    )
    order = [(-F.unix_micros(F.col("edited_at").cast("timestamp"))).alias("_o_edit")]
    for i, f in enumerate(["campaign", "vendor"]):
        null_flag, value = _nulls_last(F.col(f))
        order += [null_flag.alias(f"_o_n{i}"), value.alias(f"_o_v{i}")]
    payload = [F.col(f).alias(f) for f in present] + [F.col("edited_at")]
    best = (cleaned
            .groupBy("dictionary", "placement_name")
            .agg(F.min(F.struct(*order, *[F.coalesce(F.col(f).cast("string"), F.lit(""))
                                          .alias(f"_t_{f}") for f in present],
                                *payload)).alias("_best")))
    return best.select("dictionary", "placement_name",
                       *[F.col(f"_best.{f}").alias(f) for f in present + ["edited_at"]])


def metrics_null_as_zero(facts: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    names = METRICS if metrics is None else metrics
    return facts.withColumns({m: F.coalesce(F.col(m).cast("double"), F.lit(0.0))
                              for m in names if m in facts.columns})


def enrich_delivery(facts: DataFrame, dictionary: DataFrame,
                    fields: list[str] | None = None) -> DataFrame:
    """Every delivery row (repeats kept) with its dictionary dimensions; misses get nulls.

    Metrics come back as doubles with null as 0.  ``has_entry`` tells whether a
    dictionary row was found.
    """
    wanted = DICTIONARY_FIELDS if fields is None else fields
    dims = latest_dictionary(dictionary).select(
        F.col("dictionary").alias("_dict"), F.col("placement_name").alias("_pname"),
        F.lit(True).alias("has_entry"), *wanted)
    dims = bounded_side(dims)
    joined = facts.join(
        dims,
        (facts["source_key"] == dims["_dict"]) & (facts["placement"] == dims["_pname"]),
        "left",
    ).drop("_dict", "_pname")
    joined = joined.withColumn("has_entry", F.coalesce(F.col("has_entry"), F.lit(False)))
    return metrics_null_as_zero(joined)


def plan_key(campaign="campaign", vendor="vendor") -> Column:
    """Plan key of a row: campaign + '_' + vendor (null when either is null)."""
    return F.concat(F.col(campaign), F.lit("_"), F.col(vendor))
