"""WARC archives as a Spark data source that parses headers first and skips what a query doesn't need."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

from cargoflow.llm.storage import stored
from cargoflow.session import job_dir

# Column and the record header that holds it.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str


def _headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, names in lower case, and the bytes that they take."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def _skip(stream: BinaryIO, size: int) -> None:
    """Go on by ``size`` bytes: a seek in a plain file, else reads that keep nothing."""
    if size and not isinstance(stream, gzip.GzipFile) and stream.seekable():
        stream.seek(size, 1)
        return
    while size > 0 and (part := stream.read(min(size, 1 << 20))):
        size -= len(part)


def records(stream: BinaryIO, wanted: Callable[[dict], bool], with_payload: bool, with_length: bool) -> Iterator[dict]:
    """Records whose headers are ``wanted``; of the others, and of unneeded payloads, nothing is kept."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head, _ = _headers(stream)
        size = int(head.get("content-length", 0))
        row = {c: head.get(h) for c, h in HEADERS.items()}
        if not wanted(row) or not (with_payload or with_length):
            _skip(stream, size)
            if wanted(row):
                yield row
            continue
        if head.get("content-type", "").startswith("application/http"):
            start = stream.readline()
            http, taken = _headers(stream)
            size -= len(start) + taken
            row["payload_bytes"] = int(http.get("content-length", size))
        else:
            row["payload_bytes"] = size
        if with_payload and row["record_type"] != "revisit":
            row["payload"] = stream.read(size)
        else:
            _skip(stream, size)
        yield row


class WarcReader(DataSourceReader):
    """One partition per archive file; filters on header columns are applied while reading."""

    def __init__(self, path: str, schema):
        self.path, self.schema = path, schema
        self.equal: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, EqualTo):
                self.equal.append((name, frozenset([f.value])))
            elif name in HEADERS and isinstance(f, In):
                self.equal.append((name, frozenset(f.value)))
            elif not (name in HEADERS and isinstance(f, IsNotNull) and any(n == name for n, _ in self.equal)):
                yield f

    def partitions(self) -> list[WarcFile]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        names = sorted(x.path for x in found if x.is_file and x.base_name.endswith((".warc", ".warc.gz")) and x.base_name[0] not in "_.")
        return [WarcFile(n) for n in names] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        names, target = self.schema.names, to_arrow_schema(self.schema)
        fs, _ = pafs.FileSystem.from_uri(self.path)

        def wanted(row: dict) -> bool:
            return all(row[name] in values for name, values in self.equal)

        with fs.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            rows, size = [], 0
            for row in records(stream, wanted, "payload" in names, "payload_bytes" in names):
                rows.append({n: row.get(n) for n in names})
                size += 500 + len(row.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=target)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=target)


class WarcWriter(DataSourceArrowWriter):
    """One gzip archive per task, each record a member of its own; a file gets its final name on commit."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        name = f"{root}/_{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with fs.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(record(row, now), 1, mtime=0))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            folder, _, name = m.path.rpartition("/")
            fs.move(m.path, f"{folder}/{name.lstrip('_')}")

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write keep their underscore, and readers pass over them."""


def record(row: dict, now: str) -> bytes:
    """One response or revisit record; a revisit repeats the HTTP headers and leaves out the payload."""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (row["payload"] or b"")
    head = ["WARC/1.1"]
    for column, header in HEADERS.items():
        value = row.get(column) or (now if column == "date" else None)
        if value is not None:
            value = " ".join(value.split())  # a line break would end the header
            head.append(f"{'-'.join(p.upper() if p in ('warc', 'id', 'uri') else p.title() for p in header.split('-'))}: {value}")
    if revisit:
        head.append(f"WARC-Profile: {REVISIT_PROFILE}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: the records of all ``.warc`` and ``.warc.gz`` files below a folder.

    Give a schema without ``payload`` to leave payloads undecoded.  The folder
    may be on any file system that Arrow opens by its URI.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to ``spark`` and let Spark hand filters to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_archive(rows: DataFrame, id_col: str, url_col: str, payload: str, path: str, revisit_bytes: int = 100) -> None:
    """Write a record per row of ``rows``, its payload the UTF-8 text of column ``payload`` (null: empty).

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id becomes a response, and the others become revisits
    that refer to it and store no payload.  Records are named ``urn:page:<id>``.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    pages = rows.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("text"))
    digest, size = F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size")
    prints = stored(pages.select("id", digest, size).where(F.col("size") >= revisit_bytes), "payload_digests")
    first = stored(
        prints.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payload_firsts"
    )
    again = prints.join(first, "digest").where("id != first").select("id", "digest", "first").distinct()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    # An id may repeat with another payload, which is no copy.
    out = pages.withColumn("digest", digest).join(again, ["id", "digest"], "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn(F.col("id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, urn(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.col("digest")).alias("payload_digest"),
        size.cast("long").alias("payload_bytes"),
        F.when(~revisit, F.encode("text", "UTF-8")).alias("payload"),
    )
    out.write.format("warc").mode("append").save(path)


def archived_pages(rows: DataFrame, id_col: str, url_col: str, payload: str) -> DataFrame:
    """Write ``rows`` as archives in the shared folder and read every record back.

    Responses are read with their payloads, of which size and digest are taken
    anew; revisits by their headers alone.  Returns the id column,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    spark = rows.sparkSession
    register_warc(spark)
    path = job_dir(spark, "warc")
    write_archive(rows, id_col, url_col, payload, path)
    read = spark.read.format("warc")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1)
    kind = rows.schema[id_col].dataType
    number = lambda c: F.when(page(c) != "", page(c)).cast(kind)
    kept = read.schema("record_type string, record_id string, payload binary").load(path).where("record_type = 'response'")
    pointers = read.schema("record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long").load(path)
    return kept.select(
        number("record_id").alias(id_col),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast(kind).alias("refers_to"),
    ).unionByName(
        pointers.where("record_type = 'revisit'").select(
            number("record_id").alias(id_col),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            number("refers_to").alias("refers_to"),
        )
    )
