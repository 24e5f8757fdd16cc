"""Web archives: a writer for WARC/1.1 files and a Spark data source that reads them.

    write_pages(pages, "hdfs:///crawl/2025-01")
    register(spark)
    spark.read.format("warc").load("hdfs:///crawl/2025-01").where("record_type = 'response'")

The writer builds each record with SQL functions and writes it with Spark's own
text sink, so archives go to any store Spark writes to. The source plans one
partition per group of files, reads each record's headers first, and decodes
the payload only of records that pass the pushed filters, and only if the
``payload`` column is asked for (give a schema without it to skip it). In
uncompressed files, unwanted payloads are not even read.
"""

from __future__ import annotations

import gzip
import io
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = ("record_id STRING, record_type STRING, target_uri STRING, date STRING, refers_to STRING, "
          "payload_digest STRING, payload_length BIGINT, payload BINARY")
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
#: Payloads under this size are stored again rather than replaced by a revisit record.
LEAST_REVISIT_BYTES = 1000
_BREAK = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def write_pages(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new files under ``path``.

    The payload is the html in UTF-8, empty for null. Of rows with equal
    payloads of at least 1000 bytes, the one with the largest page_id becomes a
    response record and the others become revisit records that refer to it
    and hold no payload; their HTTP headers keep its length. Repeated rows
    with that page_id are all responses. Where no such row has a page_id, all
    are responses. Line breaks in a url are written percent-encoded; a null url
    has no header. Further columns are ignored; an empty table writes no record.
    ``compression`` is gzip or none, which takes more space but lets readers skip payloads.
    """
    rows = pages.select(F.col("page_id"), F.col("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"sha1": F.sha1("html"), "bytes": F.octet_length("html")})
    copied = (rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("sha1")
              .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1 AND first_id IS NOT NULL").drop("copies"))
    rows = rows.join(copied, "sha1", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False)) & F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_BREAK * 2))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{_BREAK}{name}: "), value)
    head = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", _record_id(F.col("first_id"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_BREAK * 2))
    (rows.select(F.concat(head, block)).write.option("lineSep", _BREAK * 2).option("compression", compression)
     .text(path))


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in _HEADERS and isinstance(f, EqualTo | In):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self):
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        groups, size = [[]], 0
        for file in sorted((x for x in found if x.is_file and x.base_name[0] not in "._"), key=lambda x: x.path):
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [_Files(paths) for paths in groups]

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                source = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
                for row in self._records(source):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def _records(self, source):
        with_payload = "payload" in self.schema.names
        with_http = with_payload or "payload_length" in self.schema.names
        while line := source.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts here: {line[:60]!r}")
            headers = _read_headers(source)
            left = int(headers["content-length"])
            row = {column: headers.get(name) for column, name in _HEADERS.items()}
            if all(row[column] in values for column, values in self.wanted.items()):
                if with_http and headers.get("content-type", "").startswith("application/http"):
                    before = left
                    status = source.readline()
                    http = _read_headers(source, count := [len(status)])
                    left = before - count[0]
                    row["payload_length"] = int(http.get("content-length", left))
                elif with_http:
                    row["payload_length"] = left
                if with_payload and row["record_type"] != "revisit":
                    row["payload"] = source.read(left)
                    left = 0
                yield row
            source.seek(left, io.SEEK_CUR)


def _read_headers(source, count: list[int] | None = None) -> dict[str, str]:
    headers = {}
    while line := source.readline():
        if count:
            count[0] += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.partition(b":")
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return headers


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row per record of the .warc, .txt or .gz files under path."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _WarcReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(records: DataFrame) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a response are computed from the payload as read; a
    revisit's come from its headers and are those of the payload it refers to.
    """
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.expr("substring(payload_digest, 6)")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
