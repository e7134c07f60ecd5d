"""Where jobs put the files they write.

Every job that lands or curates data writes below the shared folder that the cluster
names in ``spark.checkpoint.dir``, in a fresh folder per run, so that concurrent runs
never touch each other's output and nothing is written to a machine-local folder on
a cluster.  Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, taken from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    temporary folder is created and recorded in the session as that setting.  A cluster
    session without the setting is an error: executors could not share a local path.
    """
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lakeforge-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a folder that no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/lakeforge/{job}/{uuid.uuid4().hex}"
