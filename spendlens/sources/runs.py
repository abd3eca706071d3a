"""Tables written run by run, so that a job can stop anywhere and start again.

Each run writes its tables to a new folder and is entered in a log afterwards.
Readers see only the runs in the log: what a failed run left behind is never
read, so repeating the run doesn't load anything twice.  Nothing is overwritten
or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

LOG = "_runs"
_ENTRY = "batch string, part string, folder string, through timestamp, written_at timestamp"


class RunLog:
    """The runs under the folder ``root``.

    ``batch`` and ``part`` name what a run did, so that a restart can skip it;
    ``through`` says up to when its input was read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self, batch: str | None = None) -> list[Row]:
        """The finished runs, oldest first; one row each."""
        try:
            log = self.spark.read.schema(_ENTRY).parquet(f"{self.root}/{LOG}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        found = log.where(log["batch"] == batch) if batch is not None else log
        return sorted(found.collect(), key=lambda e: e.written_at)

    def write(self, tables: dict[str, DataFrame], batch: str = "", part: str = "", through: dt.datetime | None = None,
              partition_by: tuple[str, ...] = ()) -> str:
        """Write ``tables`` as one run and return its folder."""
        folder = f"run-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.partitionBy(*[c for c in partition_by if c in table.columns]).parquet(f"{self.root}/{folder}/{name}")
        entry = (batch, part, folder, through, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([entry], _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        return f"{self.root}/{folder}"

    def read(self, table: str, batch: str | None = None, latest: bool = False) -> DataFrame | None:
        """The rows of ``table`` in all finished runs, or in the latest; None if there is none."""
        runs = self.entries(batch)[-1:] if latest else self.entries(batch)
        parts = [self.spark.read.parquet(f"{self.root}/{run.folder}/{table}") for run in runs]
        if not parts:
            return None
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole
