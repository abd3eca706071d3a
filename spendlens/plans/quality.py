"""Data-quality checks over the delivery facts, and the repairs they propose.

Each check is a function of DataFrames so that a full run (``plans/repairs.py``)
prices the facts once and hands the same table to every check; the
``(spark, base_dir)`` jobs below wrap them for single use.  All checks are
grouped aggregates or anti/semi joins on keys; none pulls rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_words
from ..operators.metrics import ratio, unpivot_metrics
from ..operators.placements import name_tokens
from ..session import bounded_side, broadcast_if_small, stored
from ..tables import Tables
from .costing import costed_facts, enriched_facts

TOPLINE_METRICS = ["impressions", "clicks", "net_cost", "video_views", "views_100"]
VIDEO_METRICS = ["video_views", "views_100"]
AS_OF = dt.date(2024, 6, 30)
ADSERVER_PREFIX = "AdServer_"

# Words ignored when matching delivered placement names to planned ones.
NAME_STOP_WORDS = ["a", "an", "the", "of", "and"]

# Numbers of plan names up to which a word counts as rare, then as fairly rare, when names are matched.
WORD_TIERS = (100, 500)
_BEST = "struct<less:int,plan_row_id:bigint,plan_name:string>"

# Click-through rate above which a vendor group is implausible; search vendors
# see higher rates and get their own bound.
HIGH_CTR = 0.06
SEARCH_VENDOR_CTR = {"Quartz SEM": 0.2}
LOW_VCR = 0.01
LOW_COST = 1.0


def _sorted_set(c: str) -> Column:
    return F.array_sort(F.collect_set(c))


# ---------------------------------------------------------------------------
# Checks as functions of DataFrames


def unplanned_spend_of(costed: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Plan keys that delivered (cost or impressions) but have no budget row."""
    keys = budget_lines.select("plan_key").distinct()
    per_key = (costed.where(F.col("plan_key").isNotNull())
               .groupBy("plan_key")
               .agg(F.max((F.col("net_cost") != 0) | (F.col("impressions") > 0)).alias("_live"),
                    _sorted_set("source_key").alias("sources"),
                    F.sum("net_cost").alias("net_cost")))
    return (per_key.where("_live").join(keys, "plan_key", "left_anti")
            .select("plan_key", "sources", "net_cost"))


def missing_metrics_of(enriched: DataFrame) -> DataFrame:
    """Vendor and metric pairs whose total is zero; search vendors skip video metrics."""
    totals = enriched.groupBy("vendor").agg(*[F.sum(m).alias(m) for m in TOPLINE_METRICS])
    long = unpivot_metrics(totals, ["vendor"], TOPLINE_METRICS)
    excused = F.col("metric").isin(VIDEO_METRICS) & F.coalesce(
        F.lower("vendor").contains("sem"), F.lit(False))
    return long.where((F.col("value") == 0) & ~excused).select("vendor", "metric")


def metric_outliers_of(costed: DataFrame) -> DataFrame:
    """(vendor, campaign) groups with implausible CTR, VCR, cost or completions."""
    g = costed.groupBy("vendor", "campaign").agg(
        *[F.sum(m).alias(m) for m in ["impressions", "clicks", "video_views", "views_100",
                                      "net_cost_final"]])
    ctr, vcr = ratio("clicks", "impressions"), ratio("views_100", "video_views")
    ctr_bound = F.lit(HIGH_CTR)
    for vendor, bound in SEARCH_VENDOR_CTR.items():
        ctr_bound = F.when(F.col("vendor") == vendor, F.lit(bound)).otherwise(ctr_bound)
    flags = F.array(
        F.when(ctr > ctr_bound, F.struct(F.lit("high_ctr").alias("flag"), ctr.alias("value"))),
        F.when((vcr < LOW_VCR) & (F.col("video_views") > 0),
               F.struct(F.lit("low_vcr").alias("flag"), vcr.alias("value"))),
        F.when(F.col("net_cost_final") < LOW_COST,
               F.struct(F.lit("low_cost").alias("flag"), F.col("net_cost_final").alias("value"))),
        F.when(F.col("views_100") > F.col("video_views"),
               F.struct(F.lit("completions_over_views").alias("flag"),
                        F.col("views_100").alias("value"))),
    )
    return (g.select("vendor", "campaign", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("f"))
            .select("vendor", "campaign", "f.flag", F.col("f.value").cast("double").alias("value")))


def server_platform_discrepancy_of(delivery: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Placement-days where ad-server and platform clicks differ by more than ``threshold``."""
    is_server = F.col("source_key").startswith(ADSERVER_PREFIX)
    clicks = F.coalesce(F.col("clicks"), F.lit(0.0))
    g = (delivery.where(F.col("placement").isNotNull() & F.col("day").isNotNull())
         .repartition("placement", "day").groupBy("placement", "day")
         .agg(F.sum(F.when(is_server, clicks).otherwise(0.0)).alias("adserver_clicks"),
              F.sum(F.when(~is_server, clicks).otherwise(0.0)).alias("platform_clicks"),
              F.max(is_server).alias("_server"), F.max(~is_server).alias("_platform")))
    total = F.col("adserver_clicks") + F.col("platform_clicks")
    gap = F.lit(2.0) * F.abs(F.col("adserver_clicks") - F.col("platform_clicks")) / total
    return (g.where(F.col("_server") & F.col("_platform") & (total > 0))
            .select("placement", "day", "adserver_clicks", "platform_clicks", gap.alias("gap"))
            .where(F.col("gap") > threshold))


def _positive_days(enriched: DataFrame) -> DataFrame:
    """(vendor, metric, placement, day, source_key) cells whose summed metric is positive.

    There are nearly as many cells as rows, so rows are dealt out before they are
    summed: a task that reads facts has too many of them to hold their sums.
    """
    cells = (enriched.repartition("vendor", "placement", "day").groupBy("vendor", "placement", "day", "source_key")
             .agg(*[F.sum(m).alias(m) for m in TOPLINE_METRICS]))
    long = unpivot_metrics(cells, ["vendor", "placement", "day", "source_key"], TOPLINE_METRICS)
    return long.where(F.col("value") > 0).drop("value")


def _positive_placement_days(enriched: DataFrame) -> DataFrame:
    return _positive_days(enriched.where(F.col("placement").isNotNull()))


def double_counting_of(enriched: DataFrame) -> DataFrame:
    """Per vendor and metric, placement-days counted by two or more sources."""
    pos = _positive_placement_days(enriched)
    # A cell has one row per source, so that counting them needs no further shuffle.
    doubled = (pos.groupBy("vendor", "metric", "placement", "day")
               .agg(F.count("source_key").alias("_n"), F.collect_set("source_key").alias("_s"))
               .where(F.col("_n") >= 2))
    # One row per source, so that what is gathered is bounded by the number of sources.
    found = (doubled.withColumn("_source", F.explode("_s")).groupBy("vendor", "metric")
             .agg(F.count_distinct("placement").alias("placements"), F.array_sort(F.collect_set("_source")).alias("sources")))
    widest = (pos.groupBy("vendor", "metric", "source_key")
              .agg(F.count_distinct("placement").alias("_per_source"))
              .groupBy("vendor", "metric").agg(F.max("_per_source").alias("_widest")))
    both = found.join(widest, ["vendor", "metric"], "left")
    return both.select(
        "vendor", "metric",
        F.when(F.col("placements") == F.col("_widest"), "All").otherwise("Partial").alias("kind"),
        F.col("placements").cast("long").alias("placements"), "sources")


def doubled_cells(enriched: DataFrame, source_specs: DataFrame) -> DataFrame:
    """Cells of `_positive_days` in whose source a doubly counted metric isn't needed: ``given_up``, else false.

    Manual files give a metric up first, then ad servers, as long as another
    source keeps it for that placement and day.  Platforms never do.  Where no
    platform reports it, one source stays: an ad server before a manual file, then
    the first by name.
    """
    types = bounded_side(source_specs.select("source_key", "source_type"))
    rank = F.when(F.col("source_type") == "manual", 1).when(F.col("source_type") == "adserver", 2).otherwise(3)
    cells = _positive_days(enriched).join(types, "source_key", "left").withColumn("_rank", rank)
    kept_first = Window.partitionBy("vendor", "metric", "placement", "day").orderBy(F.desc("_rank"), "source_key")
    given_up = F.col("placement").isNotNull() & (F.col("_rank") < 3) & (F.row_number().over(kept_first) > 1)
    return cells.withColumn("given_up", given_up).drop("source_type", "_rank")


def resolve_double_counting_of(enriched: DataFrame, source_specs: DataFrame) -> DataFrame:
    """Repairs for doubly counted metrics: which source gives the metric up and how.

    A source's metric is unmapped if other sources keep all that it reports;
    otherwise only the doubled placement-days are set to zero.
    """
    cells = doubled_cells(enriched, source_specs)
    whole = Window.partitionBy("source_key", "metric")
    per_vendor = (cells.groupBy("source_key", "vendor", "metric")
                  .agg(F.count_distinct(F.when(F.col("given_up"), F.col("placement"))).alias("placements"),
                       F.count_if("given_up").alias("placement_days"), F.count("*").alias("_all"))
                  .withColumn("_kept", F.sum(F.col("_all") - F.col("placement_days")).over(whole)))
    action = F.when(F.col("_kept") == 0, "unmap").otherwise("zero")
    return per_vendor.where("placement_days > 0").select("source_key", "vendor", "metric", action.alias("action"), "placements", "placement_days")


def flat_fee_gaps_of(priced: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Flat-fee placements with no cost, and why: rate, clicks or placement date."""
    flat = priced.where(F.col("buy_model").isin("FLAT", "Flat") & F.col("placement").isNotNull())
    per_placement = (flat.groupBy("placement")
                     .agg(F.sum("net_cost").alias("_cost"),
                          F.min(F.when(F.col("clicks") > 0, F.col("day"))).alias("_first_click"),
                          F.max(F.col("clicks") > 0).alias("_clicked"))
                     .where(F.col("_cost") == 0))
    terms = flat.select("placement", "buy_rate", "placement_date").distinct()
    both = terms.join(per_placement, "placement")
    issue = (F.when(F.coalesce(F.col("buy_rate"), F.lit(0.0)) == 0, "Missing Buy Rate")
             .when(F.col("placement_date") < F.lit(as_of),
                   F.when(F.col("_clicked"), "Incorrect Placement Date").otherwise("No Clicks")))
    return (both.select("placement", issue.alias("issue"), "_first_click")
            .where(F.col("issue").isNotNull())
            .select("placement", "issue",
                    F.when(F.col("issue") == "Incorrect Placement Date", F.col("_first_click"))
                    .alias("first_click_day"))
            .distinct())


def placements_not_in_plan_of(enriched: DataFrame, plan: DataFrame) -> DataFrame:
    """Delivered (vendor, placement) pairs whose placement is not a planned name."""
    planned = plan.select(F.col("placement_name").alias("placement")).distinct()
    return (enriched.where(F.col("placement").isNotNull()).select("vendor", "placement").distinct()
            .join(planned, "placement", "left_anti").select("vendor", "placement"))


def _told_by(low: int, high: int = 1 << 62) -> Column:
    """Of ``words`` (structs of names and word), those that more than ``low`` and at most ``high`` plan names have."""
    return F.filter("words", lambda w: (w["names"] > low) & (w["names"] <= high))["word"]


def match_placement_names_of(delivery: DataFrame, plan: DataFrame, tiers: tuple[int, ...] = WORD_TIERS) -> DataFrame:
    """For each unplanned delivered name, the planned name sharing the most distinct words.

    Names meet on rare words first, tier by tier.  A plan name that shares none of
    a tier's words is only told by its commoner ones, so the next tier compares
    sets of those, each standing for all names that have it and for the smallest
    row id among them.  With the best score s so far, a set of n words can only be
    matched as well by one that has one of its n - s + 1 rarest words.  So the
    number of pairs grows with the names, not with their square, and no winner is lost.
    """
    words_of = lambda name: F.array_distinct(ascii_words(name, NAME_STOP_WORDS))
    names = stored(plan.select("plan_row_id", F.col("placement_name").alias("plan_name"), F.explode(words_of("placement_name")).alias("word")), "planned-words")
    common = bounded_side(names.groupBy("word").agg(F.count("*").alias("names")))
    told = F.sort_array(F.collect_set(F.struct("names", "word"))).alias("words")
    planned = stored(names.join(common, "word").groupBy("plan_row_id", "plan_name").agg(told), "planned-names")
    delivered = (delivery.where(F.col("placement").isNotNull()).select("placement").distinct()
                 .where(F.size(F.split("placement", "_", -1)) <= 11)
                 .join(plan.select(F.col("placement_name").alias("placement")), "placement", "left_anti"))
    best = stored(delivered.select("placement", F.explode(words_of("placement")).alias("word")).join(common, "word")
                  .groupBy("placement").agg(told).withColumn("best", F.lit(None).cast(_BEST)), "delivered-words")

    parts = int(delivery.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for low, high in pairwise((0, *tiers, 1 << 62)):
        sets = (planned.select(_told_by(low).alias("plan_words"), _told_by(low, high).alias("keys"), F.struct("plan_row_id", "plan_name").alias("plan"))
                .where("size(keys) > 0").groupBy("plan_words", "keys").agg(F.min("plan").alias("plan")))
        left = best.select(_told_by(low).alias("words"), _told_by(low, high).alias("keys"), F.coalesce(-F.col("best.less"), F.lit(1)).alias("score"))
        # The lowest score that names with the same words still have to reach.
        asked = left.where("size(words) >= score and size(keys) > 0").groupBy("words", "keys").agg(F.min("score").alias("score"))
        rarest = F.slice("keys", F.lit(1), F.size("words") - F.col("score") + 1)
        # Few sets may give many pairs, so they are dealt to all tasks.
        dealt = stored(asked.select("words", "score", F.explode(rarest).alias("word")), "delivered-sets").repartition(parts, "words", "word")
        pairs = dealt.join(broadcast_if_small(stored(sets.select("plan_words", "plan", F.explode("keys").alias("word")), "planned-sets")), "word")
        scored = pairs.withColumn("less", -F.size(F.array_intersect("words", "plan_words"))).where("-less >= score")
        found = stored(scored.groupBy("words").agg(F.min(F.struct("less", "plan.plan_row_id", "plan.plan_name")).alias("found")), "matched-sets")
        best = stored(best.join(found.withColumnRenamed("words", "told"), _told_by(low) == F.col("told"), "left")
                      .select("placement", "words", F.least("best", "found").alias("best")), "matches")
    return best.where("best is not null").select("placement", "best.plan_name", (-F.col("best.less")).cast("long").alias("score"))


def partners_not_delivered_of(plan: DataFrame, enriched: DataFrame) -> DataFrame:
    """Planned vendors (placeholders aside) with no delivery row."""
    planned = (plan.select(F.trim("vendor").alias("vendor")).distinct()
               .where(F.col("vendor").isNotNull() & ~F.col("vendor").startswith("TBD")))
    delivered = enriched.where(F.col("vendor").isNotNull()).select("vendor").distinct()
    return planned.join(delivered, "vendor", "left_anti")


def shared_package_caps_of(package_caps: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Capped packages whose dictionary rows name two or more vendors."""
    capped = package_caps.select("package").distinct()
    vendors = (dictionary.where(F.col("package").isNotNull())
               .select("package", F.trim("vendor").alias("vendor"))
               .where(F.col("vendor").isNotNull()).distinct())
    per_package = (vendors.join(capped, "package", "left_semi")
                   .groupBy("package").agg(_sorted_set("vendor").alias("vendors")))
    return per_package.where(F.size("vendors") >= 2)


def split_shared_packages_of(shared: DataFrame) -> DataFrame:
    """A rename rule per package and vendor: package -> package-vendor."""
    return shared.select("package", F.explode("vendors").alias("vendor")).select(
        "package", "vendor", F.concat_ws("-", "package", "vendor").alias("new_package"))


def known_vendors(budget_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Vendor names the project knows: the plan's vendors and vendor recode values."""
    recoded = rules.where(F.col("column_name") == "vendor")
    names = (budget_lines.select(F.col("vendor").alias("name"))
             .unionByName(recoded.select(F.col("value").alias("name")))
             .unionByName(recoded.select(F.col("new_value").alias("name"))))
    return names.where(F.col("name").isNotNull() & ~F.col("name").isin("nan", "0", "None")).distinct()


def infer_name_layout_of(delivery: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per source, the token position of placement names that most often holds a vendor."""
    names = delivery.where(F.col("placement").isNotNull()).select("source_key", "placement").distinct()
    toks = names.select("source_key", F.posexplode(name_tokens(F.col("placement"))).alias("pos", "name"))
    hits = (toks.join(bounded_side(vendors), "name", "left_semi")
            .groupBy("source_key", "pos").agg(F.count("*").alias("n")))
    best = hits.groupBy("source_key").agg(F.min(F.struct((-F.col("n")).alias("_neg"), "pos")).alias("b"))
    position = (F.col("b.pos") + 1).cast("int")
    return best.select("source_key", position.alias("best_position"), (position - 2).alias("shift"))


def source_freshness_of(specs: DataFrame, report_lines: DataFrame, delivery: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Each configured source tiered by its latest file or load time."""
    arrivals = (report_lines.select("source_key", F.col("modified_at").alias("t"))
                .unionByName(delivery.select("source_key", F.col("loaded_at").alias("t")))
                .groupBy("source_key").agg(F.max("t").alias("last_arrival")))
    s = specs.select("source_key").join(arrivals, "source_key", "left")
    day = F.to_date("last_arrival")
    tier = (F.when(F.col("last_arrival").isNull(), "never")
            .when(day == F.lit(as_of), "today")
            .when((day < F.lit(as_of)) & (day >= F.date_sub(F.lit(as_of), 7)), "week")
            .otherwise("older"))
    return s.select("source_key", "last_arrival", tier.alias("tier"))


def source_date_spans_of(delivery: DataFrame, specs: DataFrame, margin: int = 3) -> DataFrame:
    """Sources whose delivered date range comes within ``margin`` days of the pull limit."""
    limits = specs.where(F.col("max_pull_days").isNotNull()).select("source_key", "max_pull_days")
    spans = (delivery.where(F.col("day").isNotNull()).groupBy("source_key")
             .agg(F.min("day").alias("_first"), F.max("day").alias("latest_day")))
    both = spans.join(F.broadcast(limits), "source_key")
    span = F.datediff("latest_day", "_first").cast("int")
    return (both.where(span >= F.col("max_pull_days") - margin)
            .select("source_key", span.alias("span"), "latest_day",
                    F.date_sub("latest_day", margin).alias("cutover")))


def compare_snapshots_of(old: DataFrame, new: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """What changed between two delivery snapshots, as (check, source_key, detail, old, new) rows.

    Checks: row counts per source, columns present in only one snapshot, the
    per-source date span and whether the spans overlap, metric totals that
    shrank, placements that disappeared, and how many of the plan keys that a
    source covered it still covers.
    """
    metrics = metrics or TOPLINE_METRICS
    out_cols = ["check", "source_key", "detail", "old_value", "new_value"]

    def stats(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("source_key").agg(
            F.count("*").alias(f"{tag}_rows"), F.min("day").alias(f"{tag}_first"),
            F.max("day").alias(f"{tag}_last"),
            *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(f"{tag}_{m}") for m in metrics])

    s = stats(old, "old").join(stats(new, "new"), "source_key", "full")
    counts = s.select(F.lit("row_count").alias("check"), "source_key", F.lit(None).cast("string").alias("detail"),
                      F.col("old_rows").cast("double").alias("old_value"),
                      F.col("new_rows").cast("double").alias("new_value"))
    overlap = (F.col("old_first") <= F.col("new_last")) & (F.col("new_first") <= F.col("old_last"))
    spans = s.select(
        F.lit("date_overlap").alias("check"), "source_key",
        F.concat_ws(" ", F.lit("old"), F.col("old_first").cast("string"), F.col("old_last").cast("string"),
                    F.lit("new"), F.col("new_first").cast("string"), F.col("new_last").cast("string"))
        .alias("detail"),
        F.datediff("old_last", "old_first").cast("double").alias("old_value"),
        F.when(overlap, F.datediff(F.least("old_last", "new_last"), F.greatest("old_first", "new_first")) + 1)
        .otherwise(0).cast("double").alias("new_value"))
    shrink = [s.where(F.col(f"new_{m}") < F.col(f"old_{m}"))
               .select(F.lit("shrinking_total").alias("check"), "source_key", F.lit(m).alias("detail"),
                       F.col(f"old_{m}").alias("old_value"), F.col(f"new_{m}").alias("new_value"))
              for m in metrics]
    spark = old.sparkSession
    only_old = sorted(set(old.columns) - set(new.columns))
    only_new = sorted(set(new.columns) - set(old.columns))
    column_rows = [("column_removed", None, c, None, None) for c in only_old] + \
                  [("column_added", None, c, None, None) for c in only_new]
    columns = spark.createDataFrame(
        column_rows, "check string, source_key string, detail string, old_value double, new_value double")
    gone = (old.where(F.col("placement").isNotNull()).select("source_key", "placement").distinct()
            .join(new.select("source_key", "placement").distinct(), ["source_key", "placement"], "left_anti")
            .groupBy("source_key").agg(F.count("*").cast("double").alias("old_value"))
            .select(F.lit("placements_dropped").alias("check"), "source_key",
                    F.lit(None).cast("string").alias("detail"), "old_value",
                    F.lit(0.0).alias("new_value")))
    covered = lambda df: (df.select("source_key", F.concat_ws("_", *[F.get(name_tokens(F.col("placement")), F.lit(i)) for i in (0, 1)]).alias("plan_key"))
                          .where(F.col("plan_key") != "").distinct())
    coverage = (covered(old).join(covered(new).withColumn("still", F.lit(1.0)), ["source_key", "plan_key"], "left").groupBy("source_key")
                .agg(F.count("*").cast("double").alias("old_value"), F.coalesce(F.sum("still"), F.lit(0.0)).alias("new_value"))
                .select(F.lit("plan_coverage").alias("check"), "source_key", F.lit(None).cast("string").alias("detail"), "old_value", "new_value"))
    return reduce(DataFrame.unionByName, [counts, spans, *shrink, columns, gone, coverage]).select(*out_cols)


# ---------------------------------------------------------------------------
# Jobs


def unplanned_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan keys that delivered but have no budget row."""
    return unplanned_spend_of(costed_facts(spark, base_dir), Tables(spark, base_dir).budget_lines)


def missing_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors whose topline metrics total zero."""
    return missing_metrics_of(enriched_facts(spark, base_dir))


def metric_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor and campaign groups with implausible CTR, VCR, cost or completions."""
    return metric_outliers_of(costed_facts(spark, base_dir))


def server_platform_discrepancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placement-days where ad-server and platform clicks disagree by more than 10%."""
    return server_platform_discrepancy_of(Tables(spark, base_dir).ad_delivery)


def double_counting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placement-days counted in more than one source for a metric."""
    return double_counting_of(enriched_facts(spark, base_dir))


def resolve_double_counting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which source gives up a doubly counted metric, and whether it is unmapped or zeroed."""
    return resolve_double_counting_of(enriched_facts(spark, base_dir), Tables(spark, base_dir).source_specs)


def flat_fee_gaps(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Flat-fee placements without cost: missing rate, no clicks, or wrong placement date."""
    from ..operators.costing import with_buy_model_cost
    return flat_fee_gaps_of(with_buy_model_cost(enriched_facts(spark, base_dir)), as_of)


def placements_not_in_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered vendor and placement pairs missing from the media plan."""
    return placements_not_in_plan_of(enriched_facts(spark, base_dir), Tables(spark, base_dir).plan_placements)


def match_placement_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The planned name sharing the most words with each unplanned delivered name."""
    t = Tables(spark, base_dir)
    return match_placement_names_of(t.ad_delivery, t.plan_placements)


def partners_not_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media-plan vendors with no delivery from any source."""
    return partners_not_delivered_of(Tables(spark, base_dir).plan_placements, enriched_facts(spark, base_dir))


def shared_package_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped packages used by more than one vendor."""
    t = Tables(spark, base_dir)
    return shared_package_caps_of(t.package_caps, t.placement_dictionary)


def split_shared_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules renaming each shared package to package-vendor."""
    return split_shared_packages_of(shared_package_caps(spark, base_dir))


def infer_name_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, the token position holding the vendor in its placement names."""
    t = Tables(spark, base_dir)
    return infer_name_layout_of(t.ad_delivery, known_vendors(t.budget_lines, t.recode_rules))


def source_freshness(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Sources tiered by how recently their files or loads arrived."""
    t = Tables(spark, base_dir)
    return source_freshness_of(t.source_specs, t.report_lines, t.ad_delivery, as_of)


def source_date_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources whose date range nears the platform pull limit."""
    t = Tables(spark, base_dir)
    return source_date_spans_of(t.ad_delivery, t.source_specs)


def compare_snapshots(spark: SparkSession, base_dir: str,
                      cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Delivery as loaded before ``cutoff`` against delivery as loaded now."""
    d = Tables(spark, base_dir).ad_delivery
    return compare_snapshots_of(d.where(F.col("loaded_at") < F.lit(cutoff)), d)
