"""Web archives in the WARC format: a writer for pages and a data source that reads them.

The writer puts every page into one record.  Of pages with equal payloads one
record holds the payload, and the others are revisit records that refer to it.

The reader is a Spark data source named ``warc``.  It plans one partition per
file and reads record by record: first the headers, then, only for records that
pass the pushed filters and only if the payload is asked for, the content.
"""

from __future__ import annotations

import gzip
import io
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith

from ..session import stored

SCHEMA = T.StructType([
    T.StructField("record_type", T.StringType()), T.StructField("record_id", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("record_date", T.StringType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload", T.BinaryType())])
#: The header that fills each column; filters on these are answered before any content is read.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "record_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
BATCH_BYTES = 16 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """A hexadecimal digest of 160 bits in upper-case base32."""
    fifths = [F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def page_of_record(record_id: Column) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives into the new folder ``path``.

    Null html is an empty payload; a null url is an empty one, and white space in
    it is percent-encoded.  Of equal payloads of at least ``least_bytes`` bytes,
    the record of the largest ``page_id`` holds the payload; rows that repeat
    that id hold it too, and so do all rows of a payload that has no id at all.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        body.alias("html"), F.octet_length(body).alias("size"), base32(F.sha1(body)).alias("digest"))
    shared = stored(rows.where(F.col("size") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("original"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "payloads")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    content = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page_record_id(F.col("page_id"))), line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", page_record_id(F.col("original"))),
                                 line("WARC-Profile", F.lit(_SAME_PAYLOAD)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("content").cast("string")), F.lit("\r\n"), F.col("content"), F.lit("\r\n"))
    # A record ends with two line ends: the writer adds the second.
    (rows.join(shared, "digest", "left").withColumn("content", content).select(record.alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


@dataclass
class ArchiveFile(InputPartition):
    uri: str


def _file_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: list[tuple[str, str, object]] = []  # (header, test, value)

    def pushFilters(self, filters):
        for given in filters:
            header = HEADERS.get(given.attribute[0]) if hasattr(given, "attribute") and len(given.attribute) == 1 else None
            if header and isinstance(given, EqualTo):
                self.wanted.append((header, "in", (given.value,)))
            elif header and isinstance(given, In):
                self.wanted.append((header, "in", tuple(given.value)))
            elif header and isinstance(given, StringStartsWith):
                self.wanted.append((header, "starts", given.value))
            elif header and isinstance(given, IsNotNull):
                self.wanted.append((header, "present", None))
            else:
                yield given

    def partitions(self):
        from pyarrow.fs import FileSelector, FileType

        system, root = _file_system(self.path)
        scheme = self.path.split("://")[0] + "://" if "://" in self.path else ""
        host = self.path.split("://")[1].split("/")[0] if scheme and scheme != "file://" else ""
        found = system.get_file_info(FileSelector(root, recursive=True)) if system.get_file_info(root).type == FileType.Directory \
            else [system.get_file_info(root)]
        names = sorted(f.path for f in found if f.type == FileType.File and f.size and f.base_name[0] not in "._")
        return [ArchiveFile(f"{scheme}{host}/{name.lstrip('/')}") for name in names]

    def _passes(self, headers: dict[str, str]) -> bool:
        tests = {"in": lambda have, value: have in value, "starts": lambda have, value: have.startswith(value),
                 "present": lambda have, value: True}
        return all(name in headers and tests[test](headers[name], value) for name, test, value in self.wanted)

    def _records(self, stream):
        """The columns of each wanted record, headers first."""
        while first := stream.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no record where one should begin: {first[:80]!r}")
            headers = _read_headers(stream)
            left = int(headers["content-length"])
            if not self._passes(headers):
                stream.seek(left, io.SEEK_CUR)
                continue
            values = {column: headers.get(name) for column, name in HEADERS.items()}
            size = left
            if headers.get("content-type", "").startswith("application/http"):
                begin = stream.tell()
                stream.readline()
                http = _read_headers(stream)
                left -= stream.tell() - begin
                size = int(http.get("content-length", left))
            if "payload" in self.columns and headers["warc-type"] != "revisit":
                values["payload"] = stream.read(left)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield values | {"payload_bytes": size}

    def read(self, partition: ArchiveFile):
        schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string()))
                            for f in SCHEMA if f.name in self.columns])
        schema = pa.schema([schema.field(c) for c in self.columns])
        system, name = _file_system(partition.uri)
        with system.open_input_file(name) as raw:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw, 1 << 20)
            rows, held = [], 0
            for values in self._records(stream):
                rows.append(values)
                held += 500 + len(values.get("payload") or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _read_headers(stream) -> dict[str, str]:
    headers: dict[str, str] = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema without ``payload`` leaves contents unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema.names)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives (``.gz`` or plain) under ``path``, which every machine can open.

    ``payload_bytes`` is the length of the page, also where a revisit record
    leaves the page itself out; its ``payload`` is null.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    columns = SCHEMA if payload else T.StructType([f for f in SCHEMA if f.name != "payload"])
    return spark.read.format("warc").schema(columns).load(path)
