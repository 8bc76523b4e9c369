"""Where jobs that must write put their tables when the caller gives no location.

The base is the cluster's shared checkpoint folder (`spark.checkpoint.dir`, or the directory
set with `SparkContext.setCheckpointDir`), or the warehouse folder where none is set; never a
machine-local temporary folder. Each call
gets a fresh sub-folder, so concurrent or repeated jobs never overwrite each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_base(spark: SparkSession) -> str:
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A new folder under the shared base for one run of the job `name`."""
    return f"{shared_base(spark)}/ledgerlake/{name}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts as a URI string (keeps '//' in scheme prefixes intact)."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
