import gzip
import hashlib
import os

import pytest
from loadwright.plans import file_loads
from loadwright.plans.file_loads import load_stage
from loadwright.sources.tables import ParquetTable

SCHEMA = "id bigint, name string, amount decimal(18,2)"
# made-up rows for the test: quotes, commas, a line break, spaces and non-Latin letters
ROWS = [(1, 'say "hi", ok', "1.50"), (2, "two\nlines", "-2.00"), (3, "  spaced  ", None), (None, "Ødrun 東京", "x")]


def _csv(rows):
    def q(v):
        if v is None:
            return ""
        return '"' + str(v).replace('"', '""') + '"'
    return "id,name,amount\n" + "".join(",".join(q(v) for v in r) + "\n" for r in rows)


def _write(root, rel, text, gz=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)
    return data


def test_choosing_files_reads_their_content_once(spark, work):
    for i in (2, 0, 1):
        _write(f"{work}/stage", f"f{i}.csv", _csv([(i, "a", "1.00")]))
    spark.sparkContext.setJobGroup(work, "choose files")
    try:
        chosen = file_loads.select_files(spark, f"{work}/stage", file_loads.ALL, None, None)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(work)
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert [path for path, _ in chosen] == ["f0.csv", "f1.csv", "f2.csv"]
    assert len(jobs) == 1  # sorting in Spark takes another one, which reads every file for a sample


def test_rows_fit_a_table_after_one_look_at_their_columns(spark, work, monkeypatch):
    table = ParquetTable.create(spark, f"{work}/t", spark.createDataFrame([], "a bigint, b string, c date").schema)
    rows = spark.createDataFrame([("x", 1, "2024-01-15")], "b string, a int, c string")
    looks, columns = [], type(rows).columns
    monkeypatch.setattr(type(rows), "columns", property(lambda df: looks.append(1) or columns.fget(df)))
    fitted = table.conform(rows)
    assert len(looks) <= 1
    assert fitted.schema.simpleString() == "struct<a:bigint,b:string,c:date>"
    assert [str(v) for v in fitted.first()] == ["1", "x", "2024-01-15"]
