"""Jobs over the stage listing and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.warehouse import read_table
from loadwright.sources import files


def new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.new_files(read_table(spark, sf_dir, "stage_listing"), read_table(spark, sf_dir, "load_ledger"))


def ledger_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.ledger_states(read_table(spark, sf_dir, "stage_listing"),
                               read_table(spark, sf_dir, "load_ledger"))


# ---- expected-result SQL --------------------------------------------------------

_CURRENT = """
cur AS (SELECT file_path, md5, size_bytes, last_modified FROM (
          SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY last_modified DESC, md5 DESC) AS rn
          FROM stage_listing) WHERE rn = 1)
"""

NEW_FILES_SQL = f"""
WITH {_CURRENT}
SELECT file_path, md5, size_bytes, last_modified FROM cur
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = cur.file_path AND l.md5 = cur.md5
                  AND l.status = 'LOADED')
"""

LEDGER_RECONCILE_SQL = f"""
WITH {_CURRENT},
paths AS (SELECT file_path FROM stage_listing UNION SELECT file_path FROM load_ledger)
SELECT p.file_path, cur.md5 AS current_md5,
  CASE WHEN cur.file_path IS NULL THEN 'GONE'
       WHEN NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = p.file_path) THEN 'NEW'
       WHEN EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = p.file_path AND l.status = 'LOADED'
                    AND l.md5 = cur.md5) THEN 'LOADED'
       WHEN EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = p.file_path AND l.status = 'LOADED') THEN 'CHANGED'
       ELSE 'FAILED' END AS state,
  (SELECT count(*) FROM load_ledger l WHERE l.file_path = p.file_path) AS attempts
FROM paths p LEFT JOIN cur ON cur.file_path = p.file_path
"""
