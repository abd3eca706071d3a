"""Applying change sets to stored tables, and swapping names for parent ids.

A change set is a table of rows and an action: append them, update stored
rows that share their key, or delete stored rows by key or by a predicate.
Each action is a union, a key join or a filter, so a change set of any size
applies without collecting either side.  Foreign keys are resolved the same
way: child rows join the parent dimension on its natural name and take its
surrogate id; children whose parent is unknown are returned apart, not loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_side, materialize
from ..tables import Tables
from .warehouse import dimension_rows, prepare_export, with_surrogate_ids

ACTIONS = ("append", "update", "upsert", "delete")


def _key_match(keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def applied_changes(stored: DataFrame, changes: DataFrame, action: str, keys: list[str] | None = None,
                    predicate: Column | None = None) -> DataFrame:
    """The stored table after one change set.

    ``append`` adds every change row; ``update`` replaces stored rows that
    share a key with a change row; ``upsert`` also adds change rows with new
    keys; ``delete`` removes stored rows sharing a key with a change row, or,
    with ``predicate`` given, the stored rows it holds for.  Keys match null
    to null.
    """
    if action not in ACTIONS:
        raise ValueError(f"unknown change action {action!r}; use one of {ACTIONS}")
    columns = stored.columns
    if action == "append":
        return stored.unionByName(changes.select(*columns))
    if action == "delete" and predicate is not None:
        return stored.where(~F.coalesce(predicate, F.lit(False)))
    if not keys:
        raise ValueError(f"{action} needs key columns")
    changed_keys = changes.select(*[F.col(k).alias(f"_c_{k}") for k in keys]).distinct()
    kept = stored.join(changed_keys, _key_match(keys, "_c_"), "left_anti")
    if action == "delete":
        return kept
    new_rows = changes.select(*columns)
    if action == "update":
        stored_keys = stored.select(*[F.col(k).alias(f"_c_{k}") for k in keys]).distinct()
        new_rows = new_rows.join(stored_keys, _key_match(keys, "_c_"), "left_semi")
    return kept.unionByName(new_rows)


def _daily_pulls(delivery: DataFrame) -> DataFrame:
    return delivery.groupBy("source_key", "pull_id", "day", "placement").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in ["impressions", "clicks", "net_cost"]])


def apply_changeset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals of each source's earlier pulls, upserted with the totals of its latest pull."""
    d = Tables(spark, base_dir).ad_delivery
    latest = bounded_side(d.groupBy("source_key").agg(F.max("pull_id").alias("_latest")))
    # Both sides of the change set come from the per-pull totals: aggregate once, read twice.
    daily = materialize(_daily_pulls(d).join(latest, "source_key"))
    key = ["source_key", "day", "placement"]
    earlier = (daily.where(F.col("pull_id") < F.col("_latest"))
               .groupBy(*key).agg(*[F.sum(m).alias(m) for m in ["impressions", "clicks", "net_cost"]]))
    newest = daily.where(F.col("pull_id") == F.col("_latest")).select(*key, "impressions", "clicks", "net_cost")
    return applied_changes(earlier, newest, "upsert", keys=key)


def swap_names_for_ids(children: DataFrame, parents: DataFrame, links: dict[str, str],
                       id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Children with each linked name swapped for its parent's id, and the children left unresolved.

    ``links`` maps a child column to the parent level it names.  A null name
    resolves to a null id; a name the parents lack makes the row a reject.
    """
    out = children.withColumn("_resolved", F.lit(True))
    for column, level in links.items():
        p = (parents.where(F.col("level") == level)
             .select(F.col("name").alias(f"_{column}_name"), F.col(id_col).alias(f"{column}_id")))
        out = out.join(p, out[column] == p[f"_{column}_name"], "left")
        ok = F.col(column).isNull() | F.col(f"{column}_id").isNotNull()
        out = out.withColumn("_resolved", F.col("_resolved") & ok).drop(f"_{column}_name")
    resolved = out.where("_resolved").drop("_resolved", *links)
    rejects = out.where(~F.col("_resolved")).drop("_resolved", *[f"{c}_id" for c in links])
    return resolved, rejects


def resolve_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placement dimension rows of the export with campaign and vendor names swapped for their ids."""
    # The dimension is read three times, by the placements and both of their parents: work it out once.
    names = materialize(prepare_export(spark, base_dir).select("placement", "campaign", "vendor").distinct())
    dims = with_surrogate_ids(dimension_rows(names))
    placements = dims.where(F.col("level") == "placement").select(
        F.col("id").alias("placement_id"), F.col("name").alias("placement"), "campaign", "vendor")
    resolved, _ = swap_names_for_ids(placements, dims, {"campaign": "campaign", "vendor": "vendor"})
    return resolved.select("placement_id", "placement", "campaign_id", "vendor_id")
