"""Results that arrive in batches: each batch is appended once, and readers take every key's newest row."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.sources.storage import exists, hadoop_fs, publish


def append_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Add ``rows`` to the table at ``path`` as its folder ``batch=<batch_id>``.

    The folder appears whole, by a rename.  A batch that is already there stays
    as it is, so replaying it changes nothing.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    target = f"{path}/batch={batch_id}"
    if exists(spark, target):
        return
    staged = f"{path}/._staging-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by).parquet(staged)
    publish(spark, staged, target)


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """For every value of ``keys``, its row in the batch with the highest id; ``None`` before the first batch.

    A batch must hold each key at most once.
    """
    fs, batches, _ = hadoop_fs(spark, f"{path.rstrip('/')}/batch=*")
    if not fs.globStatus(batches):
        return None
    rows = spark.read.parquet(path)
    values = F.struct(*[c for c in rows.columns if c not in {*keys, "batch"}])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("newest")).select(*keys, "newest.*")
