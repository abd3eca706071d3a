"""Loading costed facts into a snowflake warehouse of Parquet tables.

The load runs as: shape the export rows, stamp the upload batch, split the
rows into dimension levels, give every dimension row a surrogate id, and
merge each table by its natural key (insert new rows, update changed ones,
delete the ones that vanished inside the batch's scope).  Tables are written
as new snapshot folders, never overwritten while they are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.placements import token
from ..session import scratch_path, stored
from ..streaming import tables as vt
from ..tables import Tables
from .costing import costed_facts

EXPORT_DIMENSIONS = ["day", "placement", "source_key", "campaign", "vendor", "country"]
EXPORT_METRICS = ["impressions", "clicks", "net_cost_final", "total_cost"]
FAMILY_PREFIX = "EverRun"


def clean_text(c: Column | str) -> Column:
    """Drop double quotes, carriage returns, newlines and tabs; turn '\\' into '/'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.regexp_replace(col, r'["\r\n\t]', ""), "\\", "/")


def export_rows(costed: DataFrame) -> DataFrame:
    """Costed rows with clean text, summed by every dimension; all-zero groups dropped."""
    text = [d for d in EXPORT_DIMENSIONS if d != "day"]
    cleaned = costed.select("day", *[clean_text(d).alias(d) for d in text], *EXPORT_METRICS)
    summed = cleaned.groupBy(*EXPORT_DIMENSIONS).agg(*[F.sum(m).alias(m) for m in EXPORT_METRICS])
    nonzero = reduce(lambda a, b: a | b, [F.col(m) != 0 for m in EXPORT_METRICS])
    return summed.where(nonzero)


def dimension_rows(export: DataFrame) -> DataFrame:
    """(level, name, campaign, vendor): campaigns, vendors and placements of the export.

    A placement seen with several campaign and vendor pairs keeps the first
    pair in sort order (nulls last).
    """
    campaigns = (export.where(F.col("campaign").isNotNull()).select("campaign").distinct()
                 .select(F.lit("campaign").alias("level"), F.col("campaign").alias("name"),
                         F.col("campaign"), F.lit(None).cast("string").alias("vendor")))
    vendors = (export.select("vendor").distinct()
               .select(F.lit("vendor").alias("level"), F.col("vendor").alias("name"),
                       F.lit(None).cast("string").alias("campaign"), F.col("vendor")))
    pair = F.struct(F.col("campaign").isNull().alias("_cn"), F.col("campaign").alias("campaign"),
                    F.col("vendor").isNull().alias("_vn"), F.col("vendor").alias("vendor"))
    placements = (export.groupBy("placement").agg(F.min(pair).alias("p"))
                  .select(F.lit("placement").alias("level"), F.col("placement").alias("name"),
                          F.col("p.campaign").alias("campaign"), F.col("p.vendor").alias("vendor")))
    return campaigns.unionByName(vendors).unionByName(placements)


def key_digest(*key: str) -> Column:
    """The digest of a key; a null differs from every text."""
    return F.md5(F.to_json(F.struct(*key)))


def with_surrogate_ids(dims: DataFrame, id_col: str = "id") -> DataFrame:
    """A stable id per (level, name): 128 bits hashed from the natural key, as hexadecimal text.

    Hashing keeps ids stable across loads without a sequence, and at this width
    billions of names don't collide.
    """
    return dims.withColumn(id_col, key_digest("level", "name"))


def upload_record(rows: DataFrame, loaded_at: dt.datetime, name_col: str = "campaign") -> DataFrame:
    """One row describing an upload batch: id, name from its distinct names, date span, size."""
    rec = rows.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                   F.count("*").alias("rows"),
                   F.array_join(F.array_sort(F.collect_set(name_col)), "|").alias("name"))
    return rec.select(F.xxhash64("name", "first_day", "last_day", F.lit(loaded_at.isoformat())).alias("batch_id"),
                      "name", "first_day", "last_day", "rows", F.lit(loaded_at).alias("uploaded_at"))


def diff_by_key(stored: DataFrame, batch: DataFrame, keys: list[str], values: list[str],
                scope: list[str] | None = None) -> DataFrame:
    """Change set of ``batch`` against ``stored``: action insert, update, delete or same.

    Keys match null to null.  A stored row missing from the batch is deleted
    only when its ``scope`` columns (for example the source) occur in the
    batch; other stored rows are outside the batch and stay untouched.
    """
    s = stored.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in values]).withColumn("_in_stored", F.lit(True))
    b = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                     *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_in_batch", F.lit(True))
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    j = s.join(b, cond, "full")
    key_cols = [F.when(F.col("_in_batch"), F.col(f"_b_{k}")).otherwise(F.col(k)).alias(k) for k in keys]
    same = reduce(lambda x, y: x & y, [F.col(f"_old_{v}").eqNullSafe(F.col(f"_new_{v}")) for v in values])
    action = (F.when(F.col("_in_batch").isNull(), F.lit("delete"))
              .when(F.col("_in_stored").isNull(), F.lit("insert"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    out = j.select(*key_cols, action.alias("action"), "_in_batch",
                   *[F.coalesce(F.col(f"_new_{v}"), F.when(F.col("_in_batch").isNull(), F.col(f"_old_{v}")))
                     .alias(v) for v in values])
    if scope:
        batch_scope = batch.select(*scope).distinct().withColumn("_scoped", F.lit(True))
        out = out.join(batch_scope, scope, "left").where(
            (F.col("action") != "delete") | F.col("_scoped").isNotNull()).drop("_scoped")
    return out.drop("_in_batch")


def next_snapshot(stored: DataFrame, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Stored rows with a change set applied (deletes removed, inserts and updates written)."""
    touched = changes.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys])
    untouched = stored.join(touched, cond, "left_anti").select(*keys, *values)
    return untouched.unionByName(changes.where(F.col("action") != "delete").select(*keys, *values))


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_key", "day", "placement").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in ["impressions", "clicks", "net_cost"]])


# ---------------------------------------------------------------------------
# Jobs


def prepare_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costed facts shaped for loading: clean text, summed by dimensions, zero rows dropped."""
    return export_rows(costed_facts(spark, base_dir))


def build_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct campaign, vendor and placement rows of the export."""
    return dimension_rows(prepare_export(spark, base_dir))


def stamp_upload(spark: SparkSession, base_dir: str,
                 loaded_at: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The upload batch record of the delivery rows: id, name, date span and size."""
    d = Tables(spark, base_dir).ad_delivery
    return upload_record(d.withColumn("campaign", token(F.col("placement"), 1)), loaded_at)


def sync_table(spark: SparkSession, base_dir: str,
               cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Change set of the latest pull of each source against the daily totals stored before ``cutoff``.

    Deletes apply only to sources and days inside the batch.
    """
    d = Tables(spark, base_dir).ad_delivery
    stored = _daily(d.where(F.col("loaded_at") < F.lit(cutoff)))
    last_pull = d.groupBy("source_key").agg(F.max("pull_id").alias("pull_id"))
    batch = _daily(d.join(F.broadcast(last_pull), ["source_key", "pull_id"]))
    return diff_by_key(stored, batch, ["source_key", "day", "placement"],
                       ["impressions", "clicks", "net_cost"], scope=["source_key", "day"])


def denormalized_view(spark: SparkSession, base_dir: str, prefix: str = FAMILY_PREFIX) -> DataFrame:
    """Daily delivery of one campaign family beside the plan budget of each key."""
    t = Tables(spark, base_dir)
    c = costed_facts(spark, base_dir).where(F.col("campaign").startswith(prefix))
    daily = c.groupBy("plan_key", "day").agg(F.sum("impressions").alias("impressions"),
                                              F.sum("net_cost_final").alias("net_cost_final"))
    budgets = (t.budget_lines.where(F.col("campaign").startswith(prefix))
               .groupBy("plan_key").agg(F.sum("planned_net_cost").alias("budget")))
    joined = daily.join(budgets, daily["plan_key"].eqNullSafe(budgets["plan_key"]), "full")
    return joined.select(F.coalesce(daily["plan_key"], budgets["plan_key"]).alias("plan_key"),
                         "day", "impressions", "net_cost_final", "budget")


def load_warehouse(spark: SparkSession, base_dir: str, out_dir: str,
                   loaded_at: dt.datetime = dt.datetime(2024, 7, 1)) -> dict[str, int]:
    """Run a full load into ``out_dir``: batch record, dimensions with ids and the event facts.

    Each table is merged by natural key into a new snapshot folder; the
    returned counts are the inserted, updated and deleted rows per table.
    Upload records and dimension rows are never deleted, since events of other
    batches refer to them.  An event keeps the batch that last changed it.
    """
    # Every table below reads the export, so it is worked out once.
    export = stored(prepare_export(spark, base_dir), "export")
    batch = upload_record(export, loaded_at)
    batch_id = batch.first()["batch_id"]
    dims = with_surrogate_ids(dimension_rows(export))
    ids = {lvl: dims.where(F.col("level") == lvl).select(F.col("name").alias(lvl), F.col("id").alias(f"{lvl}_id"))
           for lvl in ["campaign", "vendor", "placement"]}
    events = export
    for lvl, frame in ids.items():
        events = events.join(frame, events[lvl].eqNullSafe(frame[lvl]), "left").drop(frame[lvl])
    events = events.select(
        key_digest("day", "placement", "source_key").alias("event_id"), "day", "source_key", "campaign_id",
        "vendor_id", "placement_id", *EXPORT_METRICS)
    counts: dict[str, int] = {}
    # Per table: rows, natural key, compared columns, columns that are written but not compared, and the
    # scope within which vanished rows are deleted (without one, none are).
    plan = {
        "upload": (batch, ["batch_id"], ["name", "first_day", "last_day", "rows", "uploaded_at"], [], None),
        "dimension": (dims, ["level", "name"], ["id", "campaign", "vendor"], [], None),
        "event": (events, ["day", "placement_id", "source_key"],
                  ["event_id", "campaign_id", "vendor_id"] + EXPORT_METRICS, ["batch_id"], ["source_key"]),
    }
    for table, (rows, keys, values, stamps, scope) in plan.items():
        folder = f"{out_dir}/{table}"
        done = vt.versions(spark, folder)
        held = vt.latest(spark, folder)
        if held is None:
            changes = rows.select(*keys, *values).withColumn("action", F.lit("insert"))
        else:
            changes = diff_by_key(held, rows, keys, values, scope=scope)
        actions = ["insert", "update", "delete"] if scope else ["insert", "update"]
        changes = changes.where(F.col("action").isin(actions))
        for stamp in stamps:
            changes = changes.withColumn(stamp, F.lit(batch_id))
        changes = changes.persist()
        for action in ["insert", "update", "delete"]:
            counts[f"{table}_{action}"] = changes.where(F.col("action") == action).count()
        columns = values + stamps
        snapshot = (changes.select(*keys, *columns) if held is None
                    else next_snapshot(held, changes, keys, columns))
        vt.write_version(snapshot, folder, done[-1] + 1 if done else 0)
        changes.unpersist()
    return counts


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse into a new folder under the shared checkpoint root; return the event facts."""
    out = scratch_path(spark, "warehouse")
    load_warehouse(spark, base_dir, out)
    return vt.latest(spark, f"{out}/event")
