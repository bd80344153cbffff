"""Parquet tables that can be replaced safely.

Plain Parquet has no row-level DML, and a job cannot overwrite the files
it is reading. A :class:`ParquetTable` therefore keeps its data in
immutable folders and a short log of versions under ``_versions/``; each
version names the data folders that make up the table. A load writes its
next state to a new folder, checks it there, and publishes it by adding
one small version file. Readers always see a complete version, a failed
load leaves the table as it was, and an append never rewrites old data.
A stream's keyed upserts are put beside the rows that they replace, which
readers leave out until ``merge_upserts`` writes the table whole.

All file access goes through the Hadoop FileSystem of the session, so the
same code runs on a local disk, HDFS or an object store (one writer per
table is assumed).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StructType

from loadwright.operators.scd1 import delete_by_key


# Folder column of tables split by a column's values; the column itself stays in the files.
SPLIT_COLUMN = "lw_part"
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Column of upserted rows until they are merged: of a key's rows those with the greatest value count.
UPSERT_ORDER = "lw_order"
UPSERT_FOLDERS = 100  # so many folders of upserts are copied into one, which keeps the lists of folders short


def _unescape(text: str) -> str:
    from urllib.parse import unquote

    return unquote(text)


class HadoopFiles:
    """Minimal file operations on the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._Path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """(qualified path, size, modification millis) of every file below ``path``."""
        # folder by folder: a recursive listing also looks up each file's blocks and rights, which takes far longer
        out, folders = [], [self._Path(path)]
        while folders:
            for st in self._fs.listStatus(folders.pop()):
                if st.isDirectory():
                    folders.append(st.getPath())
                else:
                    out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return out

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._Path(path), overwrite)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def md5(self, path: str) -> str:
        """MD5 of a file's content, which is streamed, not held."""
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.codec.digest.DigestUtils.md5Hex(stream)
        finally:
            stream.close()

    def delete(self, path: str, recursive: bool = False) -> bool:
        return bool(self._fs.delete(self._Path(path), recursive))


@dataclass
class Version:
    number: int
    schema: StructType
    paths: list[str]
    meta: dict = field(default_factory=dict)


class ParquetTable:
    """A Parquet table with versioned, all-or-nothing publishes."""

    _LOG = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFiles(spark, self.root)
        # latest version seen or written through this handle (one writer per table)
        self._latest: Version | None = None

    # ---- creation -------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType,
               meta: dict | None = None) -> "ParquetTable":
        """A new, empty table with the given schema."""
        table = cls(spark, root)
        if table.exists():
            raise FileExistsError(f"table already exists at {root}")
        table._write_version(Version(0, schema, [], meta or {"operation": "create"}))
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, source_path: str) -> "ParquetTable":
        """A table whose first version is an existing Parquet dataset.

        The source files are read in place and never modified; the first
        load that changes the table writes its own folder under ``root``.
        """
        schema = spark.read.parquet(source_path).schema
        table = cls(spark, root)
        table._write_version(Version(0, schema, [source_path], {"operation": "adopt"}))
        return table

    @classmethod
    def from_frame(cls, spark: SparkSession, root: str, df: DataFrame) -> "ParquetTable":
        """A new table holding the rows of ``df``."""
        table = cls.create(spark, root, df.schema)
        table.append(df, {"operation": "initial"})
        return table

    # ---- reading --------------------------------------------------------
    def exists(self) -> bool:
        return bool(self._files.list_names(f"{self.root}/{self._LOG}"))

    def versions(self) -> list[int]:
        names = self._files.list_names(f"{self.root}/{self._LOG}")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def version(self, number: int | None = None) -> Version:
        if number is None and self._latest is not None:
            return self._latest
        if number is not None and self._latest is not None and number == self._latest.number:
            return self._latest
        numbers = self.versions()
        if not numbers:
            raise FileNotFoundError(f"no table at {self.root}")
        number = numbers[-1] if number is None else number
        doc = json.loads(self._files.read_text(self._version_path(number)))
        v = Version(doc["number"], StructType.fromJson(doc["schema"]), doc["paths"], doc.get("meta", {}))
        if number == numbers[-1]:
            self._latest = v
        return v

    def refresh(self) -> Version:
        """Forget the remembered latest version and read it again."""
        self._latest = None
        return self.version()

    def stream_progress(self, stream: str) -> int:
        """Last micro-batch id of ``stream`` published to this table (-1 if none)."""
        return int(self.version().meta.get("streams", {}).get(stream, -1))

    def publish_stream_batch(self, paths: list[str], mode: str, stream: str, batch_id: int,
                             meta: dict | None = None, schema: StructType | None = None) -> Version:
        """Publish a micro-batch's output together with the stream's progress (one version)."""
        streams = dict(self.version().meta.get("streams", {}))
        streams[stream] = batch_id
        return self.publish(paths, mode, {**(meta or {}), "streams": streams}, schema)

    def history(self) -> list[Version]:
        return [self.version(n) for n in self.versions()]

    @property
    def schema(self) -> StructType:
        return self.version().schema

    def read(self, number: int | None = None) -> DataFrame:
        v = self.version(number)
        rows, new = self._read_paths(v.paths, v.schema), self.read_upserts(number)
        if new is None:
            return rows
        from pyspark.sql import functions as F

        keys = v.meta["upserts"]["keys"]
        last = F.max(UPSERT_ORDER).over(Window.partitionBy(*keys))
        latest = new.withColumn("lw_last", last).filter(F.col("lw_last") == F.col(UPSERT_ORDER))
        return delete_by_key(rows, new, keys).unionByName(latest.select(*v.schema.fieldNames()))

    def _read_paths(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        # an adopted dataset keeps its own partition columns, which are in its folder names only; this
        # table's folders carry all columns in the files
        adopted = [p for p in paths if not p.startswith(f"{self.root}/data/")]
        own = [p for p in paths if p.startswith(f"{self.root}/data/")]
        parts = [self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in adopted]
        if own:
            parts.append(self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*own))
        return reduce(DataFrame.unionByName, parts)

    # ---- keyed upserts that are merged later ------------------------------
    def read_upserts(self, number: int | None = None) -> DataFrame | None:
        """All upserted rows that aren't merged yet, replaced ones too, with their order; None if there are none."""
        pending = self.version(number).meta.get("upserts")
        return self.spark.read.parquet(*pending["copied"], *pending["folders"]) if pending else None

    def read_replaced(self) -> DataFrame:
        """The table as it was before the upserts that aren't merged yet."""
        return self._read_paths(self.version().paths, self.schema)

    def publish_stream_upsert(self, path: str, keys: list[str], stream: str, batch_id: int, meta: dict | None = None) -> Version:
        """Publish a staged folder whose rows replace all rows of their keys; only that folder was written.

        Besides the table's columns it holds ``UPSERT_ORDER``, which grows from one micro-batch to the next.
        """
        pending = self.version().meta.get("upserts")
        if pending and (pending["keys"], pending["stream"]) != (keys, stream):
            self.merge_upserts()
            pending = None
        copied, folders = (pending["copied"], pending["folders"]) if pending else ([], [])
        folders = [*folders, path]
        if len(folders) >= UPSERT_FOLDERS:
            copied, folders = [*copied, self.stage(self.spark.read.parquet(*folders))], []
        upserts = {"keys": keys, "stream": stream, "copied": copied, "folders": folders}
        return self.publish_stream_batch(self.version().paths, "overwrite", stream, batch_id, {**(meta or {}), "upserts": upserts})

    def merge_upserts(self, meta: dict | None = None) -> Version:
        """Write the table whole, without the rows that upserts have replaced."""
        if "upserts" not in self.version().meta:
            return self.version()
        return self.publish([self.stage(self.read())], "overwrite", meta or {"operation": "merge_upserts"})

    # ---- tables split into folders by the value of one column -------------
    def split(self, number: int | None = None) -> tuple[str, dict[str, list[str]]] | None:
        """(column, {value: folders}) when the version is split by a column's values."""
        meta = self.version(number).meta.get("split")
        return (meta["by"], meta["folders"]) if meta else None

    def read_values(self, values: list[str], number: int | None = None) -> DataFrame:
        """Rows of a split version whose split column has one of ``values`` (text form)."""
        v = self.version(number)
        by, folders = v.meta["split"]["by"], v.meta["split"]["folders"]
        return self._read_paths([p for val in values for p in folders.get(val, [])], v.schema)

    def read_other_values(self, values: list[str], number: int | None = None) -> DataFrame:
        v = self.version(number)
        folders = v.meta["split"]["folders"]
        return self._read_paths([p for val, ps in folders.items() if val not in values for p in ps], v.schema)

    def stage_split(self, df: DataFrame, by: str, cluster: bool = False,
                    observe: tuple | None = None) -> dict[str, list[str]]:
        """Write ``df`` as one folder per value of ``by`` (the column stays in the files).

        With ``cluster`` the rows are first range-partitioned on the value
        and a row hash, so each task writes few folders (not one file per
        task and value) while a value holding many rows still spreads over
        several tasks. Use it when ``by`` has many values. ``observe`` is an
        ``(Observation, metrics)`` pair measured on the rows as they are
        written (after the clustering, whose sampling pass would otherwise
        report first).
        """
        from pyspark.sql import functions as F

        path = f"{self.root}/data/{uuid.uuid4().hex}"
        out = df.withColumn(SPLIT_COLUMN, F.col(f"`{by}`").cast("string"))
        if cluster:
            out = out.repartitionByRange(F.col(SPLIT_COLUMN), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
        if observe is not None:
            out = out.observe(observe[0], *observe[1])
        out.write.mode("errorifexists").partitionBy(SPLIT_COLUMN).parquet(path)
        out: dict[str, list[str]] = {}
        prefix = f"{SPLIT_COLUMN}="
        for name in self._files.list_names(path):
            if name.startswith(prefix):
                value = _unescape(name[len(prefix):])
                out.setdefault(value, []).append(f"{path}/{name}")
        return out

    def publish_split(self, by: str, folders: dict[str, list[str]], meta: dict | None = None,
                      schema: StructType | None = None) -> Version:
        """Publish a version made of per-value folders (old ones reused, new ones added)."""
        meta = dict(meta or {})
        meta["split"] = {"by": by, "folders": folders}
        paths = [p for ps in folders.values() for p in ps]
        return self.publish(paths, "overwrite", meta, schema)

    # ---- writing --------------------------------------------------------
    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, not yet visible data folder of this table."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_staged(self, path: str | list[str], schema: StructType | None = None) -> DataFrame:
        paths = [path] if isinstance(path, str) else list(path)
        return self._read_paths(paths, schema or self.schema)

    def publish(self, paths: list[str], mode: str, meta: dict | None = None,
                schema: StructType | None = None) -> Version:
        """Make staged folders visible: ``append`` adds them, ``overwrite`` replaces."""
        # what is appended now must outlast the upserts before it
        current = self.merge_upserts() if mode == "append" else self.version()
        if mode == "append":
            new_paths = current.paths + list(paths)
        elif mode == "overwrite":
            new_paths = list(paths)
        else:
            raise ValueError(f"unknown publish mode {mode!r}")
        meta = dict(meta or {})
        # progress, derived columns and load dates are carried forward so that any later version still records them
        for name in ("streams", "stream_dates", "acknowledged", "type6", "loaded"):
            if name in current.meta and name not in meta:
                meta[name] = current.meta[name]
        v = Version(current.number + 1, schema or current.schema, new_paths, meta)
        self._write_version(v)
        return v

    def append(self, df: DataFrame, meta: dict | None = None) -> Version:
        return self.publish([self.stage(self.conform(df))], "append", meta)

    def overwrite(self, df: DataFrame, meta: dict | None = None) -> Version:
        return self.publish([self.stage(self.conform(df))], "overwrite", meta)

    def truncate(self, meta: dict | None = None) -> Version:
        """Remove all rows, keeping the schema."""
        return self.publish([], "overwrite", meta or {"operation": "truncate"})

    def conform(self, df: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
        """Select the table's columns by name, cast to its types, and the columns ``also`` as they are."""
        from pyspark.sql import functions as F

        # asked for once: a frame looks its columns up anew each time
        given = {f.name: f.dataType for f in df.schema.fields}
        missing = [f.name for f in self.schema.fields if f.name not in given]
        if missing:
            raise ValueError(f"columns missing for {self.root}: {missing}")
        return df.select([f.name if given[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in self.schema.fields] + list(also))

    def _version_path(self, number: int) -> str:
        return f"{self.root}/{self._LOG}/{number:020d}.json"

    def _write_version(self, v: Version) -> None:
        doc = {"number": v.number, "schema": json.loads(v.schema.json()), "paths": v.paths,
               "meta": v.meta}
        # create-if-absent: a second writer racing for the same number fails here
        self._files.write_text(self._version_path(v.number), json.dumps(doc), overwrite=False)
        self._latest = v
