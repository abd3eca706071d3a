"""Daily delivery totals maintained from a stream of delivery rows.

The totals are a streaming aggregation keyed by (source_key, day, placement)
with its state in the checkpoint, so a restart resumes without counting a
row twice.  No watermark is set: a row that arrives late, however late,
still updates its day.  In update mode each micro-batch emits the new totals
of the keys it touched, and ``foreachBatch`` replaces those keys in a
versioned table (see ``tables``), which makes the sink idempotent.

On a cluster the state should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it can grow past memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import table_path
from . import tables as vt

KEYS = ["source_key", "day", "placement"]
SUMMED = ["impressions", "clicks", "net_cost"]


def daily_totals(rows: DataFrame) -> DataFrame:
    """Rows, and summed impressions, clicks and net cost (nulls as 0), per key."""
    return rows.groupBy(*KEYS).agg(
        F.count("*").alias("rows"),
        *[F.sum(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in SUMMED])


def stage_in_load_order(delivery: DataFrame, staged_dir: str, files: int = 8) -> None:
    """Write delivery rows as ``files`` Parquet files in loaded_at order, the order
    in which a stream would receive them."""
    (delivery.repartitionByRange(files, "loaded_at").sortWithinPartitions("loaded_at")
     .write.mode("errorifexists").parquet(staged_dir))


def start_totals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 schema, files_per_batch: int = 1):
    """Run the totals stream over every file now in ``source_dir`` and stop."""
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        base = vt.latest(batch.sparkSession, table_dir, below=batch_id)
        vt.write_version(vt.replace_by_key(base, batch, KEYS), table_dir, batch_id)

    query = (daily_totals(rows).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stream_delivery_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery totals per source, day and placement, computed by the streaming job.

    The delivery table is staged in load order under the shared checkpoint
    folder, read back as a file stream one file per micro-batch, and the final
    version of the totals table is returned.
    """
    source = spark.read.parquet(table_path(base_dir, "ad_delivery"))
    run = scratch_path(spark, "delivery-totals")
    stage_in_load_order(source, f"{run}/incoming")
    start_totals(spark, f"{run}/incoming", f"{run}/totals", f"{run}/checkpoint", source.schema)
    return vt.latest(spark, f"{run}/totals").select(*KEYS, "rows", *SUMMED)
