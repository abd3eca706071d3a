"""Reading the landed tables.

Every job reads its inputs from one folder holding one Parquet dataset per
table (``<folder>/<name>.parquet``).  Reads are lazy, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METRICS = [
    "impressions", "clicks", "net_cost", "video_views", "views_25", "views_50",
    "views_75", "views_100", "viewable_impressions", "conversions",
    "landing_pages", "engagements", "purchases", "revenue",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
