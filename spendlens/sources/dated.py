"""Delivery archived as compressed CSV files in a folder per load date and pull.

A folder's name tells when its rows were loaded and what they are.  Writing a pull
again replaces its files under the same names; folders of other pulls are not
touched, and a pull without rows writes nothing, so landed files stay.
"""

from __future__ import annotations

import csv
import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bounded_side

ROWS_PER_FILE = 1_000_000
_LOCAL_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIME = _LOCAL_TIME + "XXX"
_WRITTEN = "folder string, part int, rows long"


def _dated_folder(delivery: DataFrame) -> Column:
    """``YYYY/MMDD/PULL_SOURCE``; a load time without a zone is in UTC already."""
    zoned = isinstance(delivery.schema["loaded_at"].dataType, T.TimestampType)
    utc = F.to_utc_timestamp("loaded_at", F.current_timezone()) if zoned else F.col("loaded_at")
    name = F.regexp_replace(F.concat_ws("_", F.col("pull_id").cast("string"), "source_key"), r"[^\p{L}\p{N}_]", "")
    return F.concat_ws("/", F.date_format(utc, "yyyy/MMdd"), name)


def _as_text(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    pattern = {"timestamp": _TIME, "timestamp_ntz": _LOCAL_TIME}.get(field.dataType.typeName())
    return (F.date_format(column, pattern) if pattern else column.cast("string")).alias(field.name)


def _file_name(part: int) -> str:
    return f"part-{part:05d}.csv.gz"


def _compressed(names: list[str], rows) -> bytes:
    """A gzip file without a time stamp, so that equal rows give equal files.  Nulls are empty, other cells quoted."""
    held = io.BytesIO()
    with gzip.GzipFile(fileobj=held, mode="wb", filename="", mtime=0) as packed, io.TextIOWrapper(packed, "utf-8", newline="") as text:
        writer = csv.writer(text, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow(names)
        writer.writerows(rows)
    return held.getvalue()


def write_dated_folders(delivery: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write every row to ``root/YYYY/MMDD/PULL_SOURCE`` and return (folder, rows) for each folder written.

    ``root`` is a folder that every machine can write to.  The rows of a large pull
    are spread over several files, which are written in separate tasks.
    """
    from pyarrow.fs import FileSelector, FileSystem

    names = delivery.columns
    placed = delivery.select(_dated_folder(delivery).alias("_folder"), *[_as_text(f) for f in delivery.schema])
    sizes = placed.groupBy("_folder").agg(F.ceil(F.count("*") / rows_per_file).cast("int").alias("_parts"))
    dealt = placed.join(bounded_side(sizes), "_folder").withColumn("_part", F.pmod(F.xxhash64(*[f"`{c}`" for c in names]), F.col("_parts")).cast("int"))

    def written(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        folder, part, parts = (k.as_py() for k in key)
        system, base = FileSystem.from_uri(root)
        system.create_dir(f"{base}/{folder}", recursive=True)
        contents = {_file_name(part): sorted(zip(*(group[c].to_pylist() for c in names)), key=lambda row: [(v is not None, v or "") for v in row])}
        if part == 0:  # files of an earlier, larger pull of the same name have no rows any more
            before = [f.base_name for f in system.get_file_info(FileSelector(f"{base}/{folder}"))]
            contents |= {name: [] for name in before if name.endswith(".csv.gz") and name >= _file_name(parts)}
        for name, rows in contents.items():
            with system.open_output_stream(f"{base}/{folder}/{name}", compression=None) as out:
                out.write(_compressed(names, rows))
        return pa.table({"folder": [folder], "part": pa.array([part], pa.int32()), "rows": pa.array([group.num_rows], pa.int64())})

    done = dealt.groupBy("_folder", "_part", "_parts").applyInArrow(written, _WRITTEN)
    return done.groupBy("folder").agg(F.sum("rows").alias("rows"))


def read_dated_folders(spark: SparkSession, root: str, schema: T.StructType, folder: str = "*/*/*") -> DataFrame:
    """The rows of one or all dated folders, as they were before writing."""
    no_cell = "\0"  # what the reader puts for an empty cell, so that it differs from a quoted empty text
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("nullValue", no_cell).option("escape", '"')
            .option("timestampFormat", _TIME).option("timestampNTZFormat", _LOCAL_TIME).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(f"{root}/{folder}/*.csv.gz"))
