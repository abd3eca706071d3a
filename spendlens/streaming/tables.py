"""Versioned Parquet tables that streaming micro-batches merge into.

Each micro-batch writes the whole merged table into the folder ``v=<batch id>``,
built from the newest complete version below it.  A batch that is replayed
after a failure therefore rebuilds the same folder from the same base, so the
sink is idempotent, and readers always take the newest folder with a
``_SUCCESS`` marker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete version numbers of a table, oldest first."""
    jvm, path, fs = _fs(spark, table_dir)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def latest(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``below`` when given), or None."""
    vs = [v for v in versions(spark, table_dir) if below is None or v < below]
    return spark.read.parquet(version_path(table_dir, vs[-1])) if vs else None


def replace_by_key(old: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``fresh`` replace rows of ``old`` with the same key (nulls match nulls)."""
    if old is None:
        return fresh
    cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(fresh[k]) for k in keys])
    kept = old.join(fresh.select(*keys), cond, "left_anti")
    return kept.unionByName(fresh)


def write_version(merged: DataFrame, table_dir: str, version: int) -> None:
    merged.write.mode("overwrite").parquet(version_path(table_dir, version))

