"""Spark session settings and plan helpers shared by every job.

The jobs are written for a large cluster: adaptive execution re-plans joins at
runtime and splits skewed partitions, small sides are broadcast only after
their size has been measured, and lineage is cut with reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes up to which a measured side of a join is broadcast.
BROADCAST_MAX_BYTES_CONF = "spendlens.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spendlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(CLUSTER_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    (a test or a single-machine run) that has none gets a fresh folder of its
    own; on a cluster a missing setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="spendlens-ckpt-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_OPEN_SCOPES: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if scopes := _OPEN_SCOPES.get():
        scopes[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession):
    """Folders that `scratch_path` and `stored` make inside are removed at the end.

    Name a table that must stay before the block, and write it inside.
    """
    made: list[str] = []
    token = _OPEN_SCOPES.set((*_OPEN_SCOPES.get(), made))
    try:
        yield
    finally:
        _OPEN_SCOPES.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder, or to the new folder ``path``, as Parquet and read it back.

    Cuts lineage like a checkpoint, and lets a join on a hot key see a plain
    table, so that adaptive execution can split its partitions.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _held_bytes(field: T.StructField) -> Column:
    """The bytes that a cell takes in a join: texts by their length, lists and structs as JSON, others as one word."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(16)


def is_small(table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """Whether the rows of ``table`` hold at most ``max_bytes``.  Measuring reads the table, so hand over a stored one."""
    held = table.agg(F.sum(reduce(Column.__add__, map(_held_bytes, table.schema)))).first()[0]
    return (held or 0) <= max_bytes


def broadcast_if_small(table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """``table``, marked for broadcast if its rows hold at most ``max_bytes``.

    Measuring reads the table, so hand over a stored one.  Above the bound a join shuffles.
    """
    return F.broadcast(table) if is_small(table, max_bytes) else table


def _broadcast_bound(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_CONF, None) or DEFAULT_BROADCAST_MAX_BYTES)


def bounded_side(small: DataFrame) -> DataFrame:
    """A dimension-sized side of a join: computed once, measured, and broadcast if it is small.

    Above the bound (``spendlens.broadcast.maxBytes``) the join shuffles, and
    adaptive execution splits skewed keys.
    """
    return broadcast_if_small(materialize(small), _broadcast_bound(small.sparkSession))


def left_join_some(table: DataFrame, small: DataFrame, on: Column, some: Column) -> DataFrame:
    """Every row of ``table`` with its match in ``small``, which only the rows where ``some`` is true can have.

    If ``small`` turns out too large to broadcast, only those rows are shuffled.
    ``some`` must not be null.
    """
    small = materialize(small)
    if is_small(small, _broadcast_bound(small.sparkSession)):
        return table.join(F.broadcast(small), on & some, "left")
    return table.where(some).join(small, on, "left").unionByName(table.where(~some), allowMissingColumns=True)
