"""Outputs that a later run replaces.

Every run writes a version of its own and marks it when it is complete; readers take the newest
complete one. A run that breaks off leaves the last version readable. Older versions stay until
their owner removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from eventlens.config import work_root

COMPLETE = "_VERSION_COMPLETE"


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """Where the versions of a job's output over ``source`` lie, in any session."""
    # The setting outlives the session; the context's own checkpoint folder is new each time.
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{root.rstrip('/')}/eventlens/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version in ``folder``, mark it as complete and return its path."""
    path = f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(path)
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()
    return path


def newest(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version in ``folder``, which may be a pattern; None if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{COMPLETE}")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((m.getPath().getParent().toString() for m in found), key=lambda p: p.rpartition("/")[2], default=None)
