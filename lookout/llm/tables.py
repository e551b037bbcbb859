"""Reading the corpus tables, and the batch size of the Python steps over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookout.session import ship_library

# Texts can be very long, so Arrow batches are bounded by bytes as well as by rows.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(16 << 20)


def prepare_workers(spark: SparkSession) -> None:
    """Call before a step that runs Python on the executors."""
    ship_library(spark)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
