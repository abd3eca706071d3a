"""Latest daily title figures maintained from a stream of title observations.

Each micro-batch reduces its observations to the newest per (store_id, day)
and merges them into the versioned fact table: a key's row is replaced only
by a newer observation (observed_at, then obs_id).  The merge is keyed by the
batch id (see ``tables``), so a batch replayed after a restart rebuilds the
same version, and the final table does not depend on the order in which the
observations arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.titles import FACT_COLUMNS, latest_facts, latest_facts_of_rows
from ..session import scratch_path
from ..tables import table_path
from . import tables as vt

KEYS = ["store_id", "day"]


def stage_observations(observations: DataFrame, staged_dir: str, files: int = 8) -> None:
    """Write the observations as ``files`` Parquet files (spread by hash, not by time)."""
    observations.repartition(files, "obs_id").write.mode("errorifexists").parquet(staged_dir)


def start_upserts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  schema, files_per_batch: int = 1):
    """Run the upsert stream over every file now in ``source_dir`` and stop."""
    obs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_facts(batch)
        base = vt.latest(batch.sparkSession, table_dir, below=batch_id)
        merged = fresh if base is None else latest_facts_of_rows(base.unionByName(fresh))
        vt.write_version(merged, table_dir, batch_id)

    query = (obs.writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stream_title_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest figures per store title and day, computed by the streaming upsert job."""
    source = spark.read.parquet(table_path(base_dir, "title_observations"))
    run = scratch_path(spark, "title-upserts")
    stage_observations(source, f"{run}/incoming")
    start_upserts(spark, f"{run}/incoming", f"{run}/facts", f"{run}/checkpoint", source.schema)
    return vt.latest(spark, f"{run}/facts").select(*KEYS, *FACT_COLUMNS)
