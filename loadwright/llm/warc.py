"""WARC archives as a Spark data source, for reading and writing.

    register(spark)
    spark.read.format("warc").load("s3://bucket/crawl").filter("record_type = 'response'")

One partition per file. Filters on record_type, record_id, target_uri, payload_digest and refers_to
are applied to a record's headers before its payload is decoded. The option payload=false leaves all
payloads out.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from loadwright.llm.sizes import broadcast_if_small

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, payload binary")
FILE_LIST = "_files"
MIN_SHARED_BYTES = 100
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path.removeprefix("file:"))


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def _head(stream: io.BufferedIOBase, first: bytes) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; `first` is the line before them."""
    fields = {"": first.decode("utf-8", "replace").strip()}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set[str]], payload: bool) -> Iterator[tuple]:
    """Records whose headers have one of the wanted values for each name in `wanted`."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _head(stream, line)
        length = int(head.get("content-length", 0))
        row = {name: head.get(field) for name, field in _HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
        if any(row[name] not in values for name, values in wanted.items()):
            stream.seek(length, io.SEEK_CUR)
            continue
        block = io.BytesIO(stream.read(length))
        size, body = length, None
        if head.get("content-type", "").startswith("application/http"):
            http = _head(block, block.readline())
            size = int(http.get("content-length", length - block.tell()))
        if payload and row["record_type"] != "revisit":
            body = block.read()
        yield (*(row[name] for name in ("record_id", "record_type", "target_uri", "payload_digest")), size, row["refers_to"], body)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in _HEADERS and len(f.attribute) == 1:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        fs, path = open_folder(self.path)
        info = fs.get_file_info(path)
        if info.is_file:
            return [WarcFile("")]
        if fs.get_file_info(f"{path}/{FILE_LIST}").is_file:
            with fs.open_input_stream(f"{path}/{FILE_LIST}") as listed:
                return [WarcFile("/" + name) for name in listed.read().decode().splitlines()]
        found = fs.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
        return [WarcFile(f.path[len(path):]) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        fs, path = open_folder(self.path)
        with fs.open_input_file(path + partition.path) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 20)
            yield from read_records(stream, self.wanted, self.payload)


class WarcWriter(DataSourceWriter):
    """Writes rows of SCHEMA, a gzip member each. Readers see only the files of finished tasks.

    Appending keeps what readers saw before, archives from elsewhere too; overwriting hides it.
    """

    def __init__(self, options: dict, overwrite: bool = False):
        self.path, self.overwrite = options["path"], overwrite

    def write(self, iterator: Iterator) -> Written:
        fs, path = open_folder(self.path)
        out, name = None, f"{uuid.uuid4().hex}.warc.gz"
        for row in iterator:
            if out is None:
                fs.create_dir(path, recursive=True)
                out = fs.open_output_stream(f"{path}/{name}", compression=None)
            out.write(gzip.compress(record_bytes(**row.asDict()), 1, mtime=0))
        if out is not None:
            out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, path = open_folder(self.path)
        fs.create_dir(path, recursive=True)
        names = [] if self.overwrite else self._earlier(fs, path)
        names += [m.name for m in messages if m and m.name]
        with fs.open_output_stream(f"{path}/{FILE_LIST}") as out:
            out.write("\n".join(names).encode())

    def _earlier(self, fs: pyarrow.fs.FileSystem, path: str) -> list[str]:
        """Listed archives; without a list, all but those named as by this writer, whose write didn't finish."""
        found = [file.path.removeprefix("/") for file in WarcReader({"path": self.path}).partitions()]
        listed = fs.get_file_info(f"{path}/{FILE_LIST}").is_file
        return [name for name in found if listed or not re.fullmatch(r"[0-9a-f]{32}\.warc\.gz", name)]


def record_bytes(record_id: str, record_type: str, target_uri: str | None, payload_digest: str | None,
                 payload_bytes: int, refers_to: str | None, payload: bytes | None) -> bytes:
    """One record; a revisit keeps the HTTP header only, which still gives the payload's length."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
             + (bytes(payload or b"") if record_type != "revisit" else b""))
    fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id, "WARC-Target-URI": target_uri,
              "WARC-Payload-Digest": payload_digest and f"sha256:{payload_digest}", "WARC-Refers-To": refers_to,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make the source known to a session, and let Spark hand filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, min_shared: int = MIN_SHARED_BYTES) -> DataFrame:
    """Rows of SCHEMA for pages: page_id, url, html; other columns are ignored.

    The payload is the html in UTF-8 (NULL: empty). Of equal payloads of at least `min_shared` bytes
    the one with the smallest page_id is stored; the others become revisits of it. Shorter ones are
    all stored. Rows that repeat that smallest page_id are stored, too; a NULL page_id is stored
    only if no equal payload has an id.
    """
    body = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    body = body.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    shared = (body.filter(F.col("payload_bytes") >= min_shared).groupBy(F.col("payload_digest").alias("shared_digest"))
              .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint())
    joined = body.join(broadcast_if_small(shared, 160), F.col("payload_digest") == F.col("shared_digest"), "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return joined.select(
        record_id(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        "payload_digest", "payload_bytes", F.when(revisit, record_id(F.col("first_page"))).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def page_of(record: str) -> Column:
    """The page_id in a column of record ids."""
    return F.regexp_extract(record, r"^<urn:page:(\d+)>$", 1).try_cast("long")
