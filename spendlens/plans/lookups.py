"""Lookups learned from the data itself: title names by store id, placement parts by site and campaign label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..session import bounded_side
from ..sources.runs import RunLog
from ..tables import Tables


def newest_titles(observations: DataFrame) -> DataFrame:
    """(store_id, title_name, observed_at, obs_id): the newest usable name of each store id.

    A name is usable unless it is null, blank or ``nan``.  The result doesn't
    depend on the order of the rows, and merging it with later ones by this same
    function gives what all rows together would.
    """
    named = observations.where(F.col("store_id").isNotNull()).select("store_id", "observed_at", "obs_id", strip_space("title_name").alias("title_name"))
    usable = named.where((F.col("title_name") != "") & (F.lower("title_name") != "nan"))
    newest = F.max(F.struct("observed_at", "obs_id", "title_name")).alias("newest")
    return usable.groupBy("store_id").agg(newest).select("store_id", "newest.title_name", "newest.observed_at", "newest.obs_id")


def refresh_lookup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest known title name of each store id."""
    return newest_titles(Tables(spark, base_dir).title_observations).select("store_id", "title_name")


def merge_title_lookup(spark: SparkSession, observations: DataFrame, out_dir: str) -> DataFrame:
    """Merge the names in ``observations`` into the lookup stored in ``out_dir`` and return it.

    Store ids that the new rows lack stay.  Batches may come in any order and more
    than once.  Each merge writes a new version, so readers are never cut off.
    """
    log = RunLog(spark, out_dir)
    known = log.read("lookup", latest=True)
    merged = newest_titles(observations)
    if known is not None:
        merged = newest_titles(known.unionByName(merged))
    log.write({"lookup": merged})
    return log.read("lookup", latest=True)


# Where the vendor and the campaign stand among the parts of a reach report's placement name, counted from 0.
VENDOR_PART, CAMPAIGN_PART = 1, 15


def _blank(text: Column | str) -> Column:
    return F.coalesce(strip_space(text), F.lit("")) == ""


def _learned(complete: DataFrame, key: str, part: int) -> DataFrame:
    """(key, part): what complete names say at ``part``; if they disagree, the smallest row id counts."""
    told = complete.select(key, "row_id", F.get(F.split("placement", "_", -1), F.lit(part)).alias("part"))
    return bounded_side(told.where(F.col(key).isNotNull() & ~_blank("part")).groupBy(key)
                        .agg(F.min(F.struct("row_id", "part"))["part"].alias(f"{key}_part")))


def synthesize_placement_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach rows with a placement name built from site and campaign label where they have none."""
    rows = Tables(spark, base_dir).reach_rows
    complete = rows.where(~_blank("placement"))
    known = (rows.join(_learned(complete, "site", VENDOR_PART), "site", "left")
             .join(_learned(complete, "campaign_label", CAMPAIGN_PART), "campaign_label", "left"))
    slot = {VENDOR_PART: F.coalesce("site_part", F.lit("")), CAMPAIGN_PART: F.coalesce("campaign_label_part", F.lit(""))}
    built = F.concat_ws("_", *[slot.get(i, F.lit("")) for i in range(CAMPAIGN_PART + 1)])
    return known.select("row_id", "day", F.when(_blank("placement"), built).otherwise(F.col("placement")).alias("placement"),
                        _blank("placement").alias("synthesized"), "impressions", "reach")
