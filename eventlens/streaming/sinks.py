"""Exactly-once sinks for micro-batch output.

``write_batch`` writes one micro-batch into its own ``batch_id=<n>`` folder. The folder gets its
name once it is complete and never changes after that, so another stream may follow the sink. A
micro-batch that is replayed after a failure (same id, same input offsets from the checkpoint)
finds its folder, or writes it anew, and a restart continues from the next id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(batch: DataFrame, batch_id: int, sink_dir: str) -> None:
    spark = batch.sparkSession
    done, written = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (
        f"{sink_dir}/batch_id={batch_id}", f"{sink_dir}/_incomplete/{uuid.uuid4().hex}"))
    fs = done.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(done):
        batch.write.parquet(written.toString())
        if not fs.rename(written, done):
            raise OSError(f"{written} can't be renamed to {done}")


def read_sink(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """Everything the sink holds, without the batch folder column; empty when nothing ran."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(sink_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(sink_dir).select(*schema.fieldNames())


def run_available(writer, timeout_s: int | None = None) -> None:
    """Start a ``DataStreamWriter`` that processes everything available now, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
