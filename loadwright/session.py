"""Session helpers: where a run may write its own scratch data.

Work tables, staged next states and checkpoints live under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at storage every executor sees; only a local session without it
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/loadwright/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Give this package to the executors' Python workers, once per application.

    Operators with Python functions need it there; an application started with the package in
    ``--py-files`` or installed on every machine can do without.
    """
    sc, name = spark.sparkContext, "loadwright-package.zip"
    if any(f.endswith(name) for f in sc.listFiles):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, files in os.walk(package):
            for file in files:
                if file.endswith((".py", ".sql")):
                    full = os.path.join(folder, file)
                    out.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(path)
