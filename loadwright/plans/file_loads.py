"""Loading landing-stage files into a staging table, with a ledger and an audit row.

Selection is a join of the stage manifest with the load ledger: a file
is skipped when the ledger records its path with its current checksum as
``LOADED`` (unless forced). Files are read with a declared schema and
appended in commits, of which the first holds ``files_per_commit`` files and each
later one as many as all before it together: a stop costs at most about half of the
run's work, and many files don't take many commits. Each staging commit
records the files it holds; the matching ledger rows are appended right
after, and the ledger remembers the last staging commit it acknowledged.
A run that stopped between the two appends is rolled forward at the next
start, so after a stop and restart every file is in the staging table
exactly once and the ledger agrees with it.

A load can end by purging the stage: once everything is written and audited, it hands the
files whose rows were committed to a function of the caller's, which removes them. The
library itself never deletes a file of the stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.context import RunContext, utc_now
from loadwright.plans.loads import AuditLog, audited
from loadwright.sources import files as stage
from loadwright.sources.tables import HadoopFiles, ParquetTable

ALL, NEW, FORCE = "all", "new", "force"


@dataclass
class FileLoadResult:
    files: list[dict] = field(default_factory=list)
    inserted: int = 0
    staged_paths: list[str] = field(default_factory=list)

    def purgeable(self) -> list[str]:
        """Relative paths of files whose rows were committed."""
        return [f["file_path"] for f in self.files]


def _ack_key(staging: ParquetTable) -> str:
    return staging.root


def roll_forward_ledger(staging: ParquetTable, ledger: ParquetTable) -> int:
    """Append ledger rows for staging commits the ledger has not acknowledged yet."""
    acked = int(ledger.version().meta.get("acknowledged", {}).get(_ack_key(staging), -1))
    pending = [v for v in (staging.version(n) for n in staging.versions() if n > acked) if v.meta.get("files")]
    for v in pending:
        _append_ledger(ledger, v.meta["files"], v.meta.get("invocation_id", ""), staging, v.number)
    return len(pending)


def _append_ledger(ledger: ParquetTable, entries: list[dict], invocation_id: str,
                   staging: ParquetTable, staging_version: int) -> None:
    now = utc_now()
    rows = [(e["file_path"], e["md5"], now, invocation_id, int(e["rows"]), stage.LOADED) for e in entries]
    df = ledger.spark.createDataFrame(rows, stage.LEDGER_SCHEMA)
    acked = dict(ledger.version().meta.get("acknowledged", {}))
    acked[_ack_key(staging)] = staging_version
    path = ledger.stage(ledger.conform(df))
    ledger.publish([path], "append", {"operation": "ledger", "acknowledged": acked})


def select_files(spark: SparkSession, stage_root: str, mode: str, listing: DataFrame | None,
                 ledger: DataFrame | None) -> list[tuple[str, str]]:
    """(relative path, current md5) of the stage's data files to load, in path order."""
    manifest = stage.stage_manifest(spark, stage_root)
    data = manifest.filter(stage.is_data_file(F.col("file_path"), F.col("size_bytes")))
    if listing is not None:
        cur = stage.current_versions(listing).select("file_path", F.col("md5").alias("_listed_md5"))
        data = data.join(cur, "file_path", "left").withColumn(
            "md5", F.coalesce(F.col("_listed_md5"), F.col("md5")))
    candidates = data.select("file_path", "md5")
    if mode == NEW:
        if ledger is None:
            raise ValueError("an incremental load needs the load ledger")
        candidates = stage.files_to_load(candidates, ledger)
    elif mode not in (ALL, FORCE):
        raise ValueError(f"unknown file selection mode {mode!r}")
    # the file list is metadata (one row per file), as in any Spark file listing; it is sorted here because
    # Spark samples what it sorts first, which would read and hash the content of every file twice
    return sorted(((r["file_path"], r["md5"]) for r in candidates.collect()), key=lambda f: f[0])


def _growing_chunks(items: list, first: int) -> Iterator[list]:
    """All items in order: ``first`` of them, then each time as many as came before."""
    start = 0
    while start < len(items):
        end = start + max(first, start)
        yield items[start:end]
        start = end


@audited
def load_stage(spark: SparkSession, stage_root: str, schema: T.StructType | str, staging: ParquetTable,
               ctx: RunContext, audit: AuditLog | None = None, ledger: ParquetTable | None = None,
               listing: DataFrame | None = None, mode: str = ALL, fmt: str = "csv",
               options: dict | None = None, files_per_commit: int | None = None,
               after_commit: Callable[[int], None] | None = None, skip_header: int = 1,
               purge: Callable[[list[str]], None] | None = None) -> FileLoadResult:
    """Append the stage's selected data files to ``staging``.

    ``mode``: ``all`` loads every data file, ``new`` only files not yet
    loaded with their current checksum, ``force`` every file whatever the
    ledger says. With no data file at all (``all``/``force``) the load
    fails before writing anything. ``files_per_commit`` is the size of the first commit, from
    which the later ones grow; without it there is one. ``skip_header`` counts the header lines of each CSV file. ``purge``
    is called last, with the relative paths of the files whose rows are in the table.
    """
    if ledger is not None:
        roll_forward_ledger(staging, ledger)
    chosen = select_files(spark, stage_root, mode, listing, ledger.read() if ledger is not None else None)
    if not chosen and mode in (ALL, FORCE):
        raise stage.EmptyStageError(f"stage {stage_root} holds no data file")
    result = FileLoadResult()
    files, uri = HadoopFiles(spark, stage_root), stage.stage_uri(spark, stage_root)
    step = files_per_commit or max(1, len(chosen))
    for i, chunk in enumerate(_growing_chunks(chosen, step)):
        df = stage.read_stage_files(spark, stage_root, [p for p, _ in chunk], schema, fmt, options,
                                    skip_header=skip_header)
        path = staging.stage(staging.conform(df))
        per_file = {r[0]: int(r[1]) for r in
                    staging.read_staged(path).groupBy("src_file").count().collect()}
        # a file that went before it was read has no rows, like one that holds only a header
        gone = [p for p, _ in chunk if p not in per_file and not files.exists(f"{uri}/{p}")]
        if gone:
            raise FileNotFoundError(f"{len(gone)} chosen files are no longer on the stage, such as {gone[0]}")
        entries = [{"file_path": p, "md5": m, "rows": per_file.get(p, 0)} for p, m in chunk]
        v = staging.publish([path], "append", {"operation": "file_load", "files": entries,
                                               "invocation_id": ctx.invocation_id})
        if ledger is not None:
            _append_ledger(ledger, entries, ctx.invocation_id, staging, v.number)
        result.files += entries
        result.inserted += sum(e["rows"] for e in entries)
        result.staged_paths.append(path)
        if after_commit is not None:
            after_commit(i)
    if audit is not None:
        audit.success({"inserted": result.inserted})
    if purge is not None and result.files:
        purge(result.purgeable())
    return result
