"""Conforming sources: keys, metric mapping, column rules, lookups, pivots and unions.

These are the steps a source passes through before its rows join the fact
table.  Each job applies one step to the landed tables with the settings a
typical source configuration would give it; the operators behind them take
any DataFrame and their settings as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..operators import columns as cols
from ..operators.lookups import id_name_map, lookup_join as join_lookup, lookup_replace as replace_ids
from ..operators.recode import apply_pattern_rules
from ..session import bounded_side
from ..sources import api, reports
from ..tables import METRICS, Tables

# Dictionary columns joined into the full placement name; targeting is one token.
FULL_PLACEMENT_COLUMNS = ["campaign", "vendor", "country", "environment", "buy_model", "::targeting",
                          "creative", "package"]

# Canonical fact metrics and the raw delivery columns that make them up.
DELIVERY_METRIC_MAP = {
    "day": ["day"],
    "impressions": ["impressions"],
    "clicks": ["clicks"],
    "net_cost": ["net_cost"],
    "video_views": ["video_views"],
    "video_completions": ["views_100"],
    "conversions": ["conversions", "purchases"],
}

# Media-plan columns that become the planned twins of the fact metrics.
PLAN_METRIC_MAP = {"net_cost": ["planned_net_cost"], "impressions": ["planned_impressions"]}

# Placement fragments that mark video and connected-TV lines.
VIDEO_MARKERS = ["_CTV_", "_CPCV_", "_CPV_"]

# Canonical delivery columns kept when pruning to the fact layout.
CANONICAL_COLUMNS = ["source_key", "day", "placement", "impressions", "clicks", "net_cost"]

# Current dictionary layout; an older store named the key column 'placement'.
DICTIONARY_SCHEMA = {
    "dictionary": "string", "placement_name": "string", "campaign": "string", "vendor": "string",
    "country": "string", "environment": "string", "buy_model": "string", "buy_rate": "double",
    "placement_date": "date", "package": "string", "serving": "string", "ad_type": "string",
    "edited_at": "timestamp",
}
LEGACY_DICTIONARY_NAMES = {"placement": "placement_name"}


def build_placement_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full placement name rebuilt from each dictionary row's dimension columns."""
    d = Tables(spark, base_dir).placement_dictionary
    keyed = cols.build_placement_key(d, FULL_PLACEMENT_COLUMNS)
    return keyed.select("dictionary", "placement_name", "edited_at", "full_placement")


def map_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows with canonical metrics summed from their raw columns."""
    d = Tables(spark, base_dir).ad_delivery
    return cols.map_metrics(d, DELIVERY_METRIC_MAP, keep=["source_key", "pull_id", "placement"])


def map_planned_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media-plan rows read as a source, each metric sent to its planned twin."""
    p = Tables(spark, base_dir).plan_placements
    mapped = cols.map_metrics(p, PLAN_METRIC_MAP, keep=["plan_row_id", "placement_name", "campaign",
                                                        "vendor", "start_date", "end_date"])
    return cols.planned_twins(mapped, list(PLAN_METRIC_MAP))


def derive_metric_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed views derived where the source reports none.

    Rows of CPCV lines take their 100% views; CTV lines count every video
    view as complete; rows matching both are multiplied by both factors.
    Rows no rule matches get 0.
    """
    d = Tables(spark, base_dir).ad_delivery
    rules = [(F.col("placement").contains("_CPCV_"), "views_100", 1.0),
             (F.col("placement").contains("_CTV_"), "video_views", 0.95)]
    out = cols.derive_by_rules(d, "derived_completions", rules)
    return out.select("source_key", "pull_id", "day", "placement", "views_100", "video_views",
                      "derived_completions")


def filter_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, the video and CTV rows; a source with none keeps all of its rows."""
    d = Tables(spark, base_dir).ad_delivery
    kept = cols.filter_with_fallback(d, "placement", VIDEO_MARKERS, group="source_key")
    return kept.select("source_key", "pull_id", "day", "placement", "impressions")


def filter_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform delivery rows with a day and placement and some impressions."""
    t = Tables(spark, base_dir)
    platforms = bounded_side(t.source_specs.where(F.col("source_type") == "platform").select("source_key"))
    d = cols.filter_report_rows(t.ad_delivery, required=["day", "placement"], positive="impressions")
    return d.join(platforms, "source_key", "left_semi").select(
        "source_key", "pull_id", "day", "placement", "impressions", "clicks")


def prune_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows cut to the canonical columns plus the ad name."""
    d = Tables(spark, base_dir).ad_delivery
    return cols.prune_columns(d, ["ad_name"], canonical=CANONICAL_COLUMNS)


def prune_zero_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows without the metric columns that are zero or empty everywhere."""
    d = Tables(spark, base_dir).ad_delivery.select("source_key", "day", "placement", *METRICS)
    return cols.prune_zero_columns(d, METRICS)


def add_constant_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget rows tagged with the currency their amounts are in."""
    b = Tables(spark, base_dir).budget_lines
    return cols.add_constant_column(b, "currency", "USD").select(
        "plan_key", "campaign", "vendor", "planned_net_cost", "currency")


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary columns under delivery names; two columns renamed alike become 'label' and 'label 1'."""
    d = Tables(spark, base_dir).placement_dictionary.select(
        "dictionary", "placement_name", "campaign", "vendor", "buy_rate")
    return cols.rename_columns(d, {"dictionary": "source_key", "placement_name": "placement",
                                   "campaign": "label", "vendor": "label"})


def coalesce_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title observations with one external id: the store id, else the stream id."""
    o = Tables(spark, base_dir).title_observations.select("obs_id", "title_name", "store_id", "stream_id")
    return cols.coalesce_columns(o, "store_id", "stream_id")


def concat_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media-plan rows whose campaign becomes the plan key, campaign '_' vendor."""
    p = Tables(spark, base_dir).plan_placements.select("plan_row_id", "campaign", "vendor", "placement_name")
    return cols.concat_columns(p, "campaign", "vendor")


def replace_on_token_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows whose name's second token is their vendor get the name 'vendor-coded'."""
    d = Tables(spark, base_dir).placement_dictionary.select("dictionary", "placement_name", "vendor")
    return cols.replace_on_token_match(d.withColumn("named", F.col("placement_name")), "named", "vendor",
                                       "_", 1, "vendor-coded")


def pivot_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily impressions and clicks with one column per source type."""
    t = Tables(spark, base_dir)
    types = bounded_side(t.source_specs.select("source_key", "source_type"))
    d = t.ad_delivery.join(types, "source_key", "left").withColumn(
        "source_type", F.coalesce(F.col("source_type"), F.lit("unknown")))
    return cols.pivot_sum(d, ["day"], "source_type", ["impressions", "clicks"],
                          ["platform", "adserver", "manual", "mediaplan", "unknown"])


def lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows with their source's type and vendor, and whether the source is configured."""
    t = Tables(spark, base_dir)
    out = join_lookup(t.ad_delivery, t.source_specs, ["source_key"], ["source_key"],
                      ["source_type", "vendor"])
    return out.select("source_key", "pull_id", "day", "placement", "source_type", "vendor", "matched")


def _campaign_map(t: Tables) -> DataFrame:
    d = t.placement_dictionary.withColumn("campaign", F.trim(F.regexp_replace("campaign", r"\s+", " ")))
    return id_name_map(d, "placement_name", "campaign", "edited_at")


def lookup_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows labelled by campaign: each placement replaced by its latest campaign name."""
    t = Tables(spark, base_dir)
    d = t.ad_delivery.select("source_key", "pull_id", "day", "placement", "impressions")
    return replace_ids(d, "placement", _campaign_map(t))


def lookup_replace_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``lookup_replace``, keeping only rows whose placement has a campaign."""
    t = Tables(spark, base_dir)
    d = t.ad_delivery.select("source_key", "pull_id", "day", "placement", "impressions")
    return replace_ids(d, "placement", _campaign_map(t), keep_misses=False)


def _distinct_names(t: Tables) -> DataFrame:
    return t.ad_delivery.where(F.col("placement").isNotNull()).select("placement").distinct()


def split_compound_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered name peeled into campaign, vendor, country and the rest."""
    n = _distinct_names(Tables(spark, base_dir))
    return cols.split_compound_field(n, "placement", ["campaign", "vendor", "country", "rest"], ["_", "_", "_"])


def combine_name_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered name with a market dimension built from its campaign and country tokens."""
    n = _distinct_names(Tables(spark, base_dir))
    return cols.combine_name_parts(n, "placement", "market", [0, 2], joiner="-")


# Constant overrides: (dictionary or None for all, column, value); later ones win.
DICTIONARY_CONSTANTS = [
    (None, "vendor_type", "Media"),
    ("AdServer_Main", "vendor_type", "Ad Server"),
    ("AdServer_Main", "serving", "Standard"),
]


def apply_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows with the configured constants written over their columns."""
    d = Tables(spark, base_dir).placement_dictionary.select(
        "dictionary", "placement_name", "edited_at", "vendor_type", "serving")
    return cols.apply_constants(d, DICTIONARY_CONSTANTS, scope="dictionary")


def _pattern_rules(t: Tables, kind: str) -> list[dict]:
    """The rules of one kind. The rule table is configuration, whose size doesn't depend on the data."""
    return [r.asDict() for r in t.recode_rules.where(F.col("function") == kind).collect()]


TRANSLATED_COLUMNS = ["campaign", "vendor", "environment", "targeting", "creative", "package",
                      "vendor_type"]


def _translate(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    t = Tables(spark, base_dir)
    d = t.placement_dictionary.select("dictionary", "placement_name", "edited_at", *TRANSLATED_COLUMNS)
    return apply_pattern_rules(d, _pattern_rules(t, kind))


def translate_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows after the Select rules: a value recoded only where another column matches."""
    return _translate(spark, base_dir, "Select")


def translate_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows after the Set rules: a column set wherever other columns match."""
    return _translate(spark, base_dir, "Set")


def translate_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows after the Append rules: a suffix added on matching rows that lack it."""
    return _translate(spark, base_dir, "Append")


def translate_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows after the Strip rules: literal substrings removed."""
    return _translate(spark, base_dir, "Strip")


# Row-level KPIs as Spark SQL; division by zero gives null.
ROW_KPIS = {
    "ctr": "clicks / nullif(impressions, 0)",
    "cpm": "1000 * net_cost / nullif(impressions, 0)",
    "cpc": "net_cost / nullif(clicks, 0)",
    "vcr": "views_100 / nullif(video_views, 0)",
}


def custom_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows with user formulas evaluated over their metrics."""
    d = Tables(spark, base_dir).ad_delivery.select(
        "source_key", "pull_id", "day", "placement", "impressions", "clicks", "net_cost",
        "video_views", "views_100")
    return cols.custom_metrics(d, ROW_KPIS)


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored dictionary rows brought to the current column layout."""
    d = Tables(spark, base_dir).placement_dictionary
    return cols.conform_schema(d, DICTIONARY_SCHEMA, LEGACY_DICTIONARY_NAMES)


def first_row_per_key(df: DataFrame, keys: list[str], order: list, last: bool = False) -> DataFrame:
    """Exact repeats once, then the first (or last) row per key in an explicit order."""
    ordering = [c.desc_nulls_last() if last else c.asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.distinct().withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dictionary row per dictionary and placement: the first edited, ties by campaign and vendor."""
    d = Tables(spark, base_dir).placement_dictionary.select(
        "dictionary", "placement_name", "edited_at", "campaign", "vendor", "buy_model", "buy_rate")
    order = [F.col("edited_at"), F.col("campaign"), F.col("vendor"), F.col("buy_model"), F.col("buy_rate")]
    return first_row_per_key(d, ["dictionary", "placement_name"], order)


UNION_COLUMNS = ["source_key", "day", "placement", "impressions", "clicks", "net_cost", "origin"]


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery from every kind of source in one table, tagged by origin, duplicates kept.

    Pulled delivery, conformed landed CSV reports and flattened API
    responses are unioned by column name.  Sources marked to be omitted are
    skipped.
    """
    t = Tables(spark, base_dir)
    pulled = t.ad_delivery.select("source_key", "day", "placement", "impressions", "clicks", "net_cost",
                                  F.lit("delivery").alias("origin"))
    landed = reports.conformed_rows(reports.typed_report_rows(t.report_lines, t.source_specs)).select(
        "source_key", "day", "placement", "impressions", "clicks", "net_cost",
        F.lit("report").alias("origin"))
    ads = api.daily_ad_rows(t.api_responses)
    ads = ads.select("source_key", "day",
                     F.concat_ws("_", cols.key_part(F.col("campaign_name")), cols.key_part(F.col("adgroup_name")),
                                 cols.key_part(F.col("ad_name"))).alias("placement"),
                     F.col("impressions").cast("double").alias("impressions"),
                     F.col("clicks").cast("double").alias("clicks"),
                     F.col("spend").alias("net_cost"), F.lit("api").alias("origin"))
    omitted = bounded_side(t.source_specs.where(F.coalesce(F.col("omit_plan"), F.lit(False)))
                           .select("source_key"))
    allrows = pulled.unionByName(landed, allowMissingColumns=True).unionByName(ads, allowMissingColumns=True)
    return allrows.join(omitted, "source_key", "left_anti").select(*UNION_COLUMNS)
