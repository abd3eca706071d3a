"""Reshaping landed data: nested objects to columns, trees to rows, positional lines to named columns.

Also the choice of landed files by modification time and the id chain of
platform entities.  Struct expansion and positional naming are projections;
tree explosion is a chain of generators inside one stage; the file choice and
the id chain are grouped aggregates and key joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import bounded_side
from ..sources import api, reports
from ..tables import Tables

MAX_STRUCT_DEPTH = 3


def flatten_struct_columns(df: DataFrame, depth: int = MAX_STRUCT_DEPTH, sep: str = " - ") -> DataFrame:
    """Expand struct columns into one column per field, up to ``depth`` levels.

    A field is named ``parent - child``; arrays and maps stay as they are.
    """
    cols = []

    def walk(path: list[str], dtype, level: int):
        if isinstance(dtype, StructType) and level < depth:
            for f in dtype.fields:
                walk(path + [f.name], f.dataType, level + 1)
        else:
            ref = F.col(path[0])
            for p in path[1:]:
                ref = ref.getField(p)
            cols.append(ref.alias(sep.join(path)))

    for f in df.schema.fields:
        walk([f.name], f.dataType, 0)
    return df.select(*cols)


def flatten_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title observations with their release object spread over plain columns."""
    o = Tables(spark, base_dir).title_observations.select("obs_id", "title_name", "release", "price_cents")
    return flatten_struct_columns(o)


def explode_nested_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign, ad group, ad and day trees of platform responses as daily rows carrying their ancestors."""
    rows = api.tree_day_elements(Tables(spark, base_dir).api_responses)
    return rows.drop("action_list")


def entity_hierarchy(responses: DataFrame) -> DataFrame:
    """Per source, each ad with its ad group and campaign ids and names, from the tree responses."""
    rows = api.tree_day_elements(responses)
    return (rows.where(F.col("ad_id").isNotNull())
            .groupBy("source_key", "ad_id")
            .agg(F.max_by(F.struct("adgroup_id", "adgroup_name", "ad_name", "campaign_id", "campaign_name"),
                          "response_id").alias("h"))
            .select("source_key", "ad_id", "h.*"))


def resolve_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series rows whose entity is an ad, a group or a campaign, with the names of the whole chain above it.

    Each id is looked up level by level, ad first; the names come from the
    latest tree response that mentions the entity.
    """
    t = Tables(spark, base_dir)
    series = api.series_rows(t.api_responses).join(
        t.api_responses.select("response_id", "source_key"), "response_id")
    h = entity_hierarchy(t.api_responses)
    ads = h.select("source_key", F.col("ad_id").alias("_id"), "ad_name", "adgroup_id", "adgroup_name",
                   "campaign_id", "campaign_name")
    groups = (h.groupBy("source_key", "adgroup_id")
              .agg(F.min(F.struct("adgroup_name", "campaign_id", "campaign_name")).alias("g"))
              .select("source_key", F.col("adgroup_id").alias("_gid"), F.col("g.adgroup_name").alias("_g_name"),
                      F.col("g.campaign_id").alias("_g_cid"), F.col("g.campaign_name").alias("_g_cname")))
    camps = (h.groupBy("source_key", "campaign_id").agg(F.min("campaign_name").alias("_c_name"))
             .select("source_key", F.col("campaign_id").alias("_cid"), "_c_name"))
    a = bounded_side(ads.withColumnRenamed("source_key", "_a_src"))
    g = bounded_side(groups.withColumnRenamed("source_key", "_g_src"))
    c = bounded_side(camps.withColumnRenamed("source_key", "_c_src"))
    j = series.join(a, (F.col("source_key") == F.col("_a_src")) & (F.col("entity_id") == F.col("_id")), "left")
    j = j.join(g, (F.col("source_key") == F.col("_g_src")) & (F.col("entity_id") == F.col("_gid")), "left")
    j = j.join(c, (F.col("source_key") == F.col("_c_src")) & (F.col("entity_id") == F.col("_cid")), "left")
    level = (F.when(F.col("_id").isNotNull(), F.lit("ad")).when(F.col("_gid").isNotNull(), F.lit("adgroup"))
             .when(F.col("_cid").isNotNull(), F.lit("campaign")))
    return j.select(
        "response_id", "source_key", "entity_id", "day", "impressions", "clicks", level.alias("level"),
        F.when(F.col("_id").isNotNull(), F.col("ad_name")).alias("ad_name"),
        F.coalesce(F.col("adgroup_id"), F.col("_gid")).alias("adgroup_id"),
        F.coalesce(F.col("adgroup_name"), F.col("_g_name")).alias("adgroup_name"),
        F.coalesce(F.col("campaign_id"), F.col("_g_cid"), F.col("_cid")).alias("campaign_id"),
        F.coalesce(F.col("campaign_name"), F.col("_g_cname"), F.col("_c_name")).alias("campaign_name"))


def positional_rows_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of landed reports with each cell under its header's name."""
    t = Tables(spark, base_dir)
    kept = reports.trimmed_report_lines(t.report_lines, t.source_specs)
    named = kept.select("file_id", F.col("line_no").cast("int").alias("line_no"),
                        reports.named_cells(F.col("header"), reports.csv_cells("line")).alias("_m"))
    names = [reports.HEADER_FIRST_CELL, *reports.REPORT_COLUMNS]
    return named.select("file_id", "line_no", *[F.col("_m").getItem(n).alias(n) for n in names])


def files_by_mtime(report_lines: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                   newest_only: bool = False) -> DataFrame:
    """Lines of the files modified in ``[start, end)`` (open ends are unbounded).

    With ``newest_only`` each source keeps only its most recently modified
    file of that range, found by a per-source aggregate.
    """
    lines = report_lines
    if start is not None:
        lines = lines.where(F.col("modified_at") >= F.lit(start))
    if end is not None:
        lines = lines.where(F.col("modified_at") < F.lit(end))
    if not newest_only:
        return lines
    newest = (lines.groupBy("source_key")
              .agg(F.max(F.struct("modified_at", "file_id")).alias("n"))
              .select("source_key", F.col("n.file_id").alias("file_id")))
    return lines.join(bounded_side(newest), ["source_key", "file_id"], "left_semi")


def scan_files_by_mtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each source's newest landed file among those modified in the first half of 2024."""
    lines = Tables(spark, base_dir).report_lines
    chosen = files_by_mtime(lines, dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), newest_only=True)
    return chosen.select("source_key", "file_id", "file_name", "modified_at", "line_no", "line")


def fill_section_dates_of(lines: DataFrame) -> DataFrame:
    """Label lines of each file with the last date seen above them in its first column.

    The first cell of a line is either a date or a label; dates are carried
    down within a file in line order and the date lines themselves dropped.
    The window is per file, so a file's lines meet in one task and the files
    spread over the cluster.
    """
    cells = (reports.distinct_lines(lines).where(~reports.is_blank("line"))
             .select("source_key", "file_id", F.col("line_no").cast("int").alias("line_no"),
                     reports.first_cell("line").alias("label")))
    dated = cells.withColumn("_d", reports.report_date(F.col("label")))
    w = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = dated.withColumn("date", F.last("_d", ignorenulls=True).over(w))
    return carried.where(F.col("_d").isNull()).select("source_key", "file_id", "line_no", "label", "date")


def fill_section_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banner, header and total lines of landed reports, each with the last report date above it."""
    return fill_section_dates_of(Tables(spark, base_dir).report_lines)


def widen_array(df: DataFrame, column: str, prefix: str, field: str | None = None) -> DataFrame:
    """One column per array position, ``prefix_1`` to ``prefix_n``, with n the longest array.

    The width comes from one global aggregate (a single number reaches the
    driver), so no element is cut off; shorter, empty and null arrays fill
    with nulls.  ``field`` picks one field of struct elements.
    """
    width = df.agg(F.max(F.size(F.coalesce(F.col(column), F.array())))).first()[0] or 0
    arr = F.col(column) if field is None else F.transform(F.col(column), lambda e: e.getField(field))
    return df.withColumns({f"{prefix}_{i + 1}": F.get(arr, i) for i in range(width)}).drop(column)


def widen_asset_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title observations with their publisher, developer and genre lists spread over numbered columns."""
    o = Tables(spark, base_dir).title_observations.select("obs_id", "publishers", "developers", "genres")
    o = widen_array(o, "publishers", "publisher")
    o = widen_array(o, "developers", "developer")
    return widen_array(o, "genres", "genre", field="description")
