"""Streams over the live feed, which arrives in stamped deliveries.

All rows of a delivery carry the same ``received`` time, and deliveries arrive
in ascending order of it.  A micro-batch may hold any number of whole
deliveries: clocks and watermarks follow the deliveries, not the micro-batches,
so results don't depend on how the stream is cut or where it is restarted.
What a micro-batch adds is published once under its batch id; a replay of a
finished part changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.functions import week_start
from lookout.operators.features import domain_features, weekly_feature_table
from lookout.plans.stored_models import FittedModels, score_weekly
from lookout.sources.live_feed import KINDS, SCHEMA, TABLE, feed_sources
from lookout.sources.storage import exists, write_parquet_folder
from lookout.streaming.features import stream_table

LATENESS_DAYS = 7
_CLOCKS = "source string, received timestamp_ntz, top timestamp_ntz, n_rows long, n_late long, batch long"
_KEPT = T.StructType([*SCHEMA.fields, T.StructField("batch", T.LongType()), T.StructField("week", T.DateType())])


def _run(spark: SparkSession, base_dir: str, sink, checkpoint: str, files_per_trigger: int | None) -> None:
    query = (
        stream_table(spark, base_dir, TABLE, SCHEMA, files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _week_end(time: str):
    """The Monday 00:00 after the week of ``time``."""
    return F.date_add(week_start(time), 7).cast("timestamp_ntz")


def _earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Largest time per source and delivery of the micro-batches before this one."""
    if not exists(spark, folder):
        return spark.createDataFrame([], _CLOCKS).select("source", "received", "top")
    return spark.read.schema(_CLOCKS).parquet(folder).where(F.col("batch") < batch_id).select("source", "received", "top")


def _tops(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Largest time per source and delivery, up to and including this micro-batch: five rows a delivery at most."""
    return (
        batch.select("source", "received", F.col("time").alias("top"))
        .unionByName(earlier)
        .groupBy("source", "received")
        .agg(F.max("top").alias("top"))
    )


# --------------------------------------------------------------------------- late rows per delivery


def run_late_by_delivery(
    spark: SparkSession, base_dir: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Count each delivery's rows whose week its source had already passed in earlier deliveries."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id}"
        if exists(spark, target):
            return
        before = Window.partitionBy("source").orderBy("received").rowsBetween(Window.unboundedPreceding, -1)
        clocks = _tops(batch, _earlier(spark, out, batch_id)).select(
            "source", "received", F.max("top").over(before).alias("clock")
        )
        counts = (
            batch.join(F.broadcast(clocks), ["source", "received"])
            .groupBy("source", "received")
            .agg(
                F.max("time").alias("top"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("clock") >= _week_end("time")).alias("n_late"),
            )
        )
        write_parquet_folder(counts, target)

    _run(spark, base_dir, sink, checkpoint, files_per_trigger)


def late_by_delivery(spark: SparkSession, out: str) -> DataFrame:
    """``source, received, n_rows, n_late`` over all micro-batches."""
    rows = spark.read.schema(_CLOCKS).parquet(out)
    return rows.groupBy("source", "received").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))


# --------------------------------------------------------------------------- decisions per closed week


def _watermarks(tops: DataFrame) -> DataFrame:
    """``received, mark, mark_before``: the slowest source's clock less the lateness, after and before each delivery.

    Null until every source has shown a time.  One row per delivery.
    """
    so_far = Window.orderBy("received").rowsBetween(Window.unboundedPreceding, 0)
    per_delivery = tops.groupBy("received").agg(*[F.max(F.when(F.col("source") == k, F.col("top"))).alias(k) for k in KINDS])
    clocks = [F.max(k).over(so_far) for k in KINDS]
    all_seen = F.array_size(F.array_compact(F.array(*clocks))) == len(KINDS)
    mark = F.when(all_seen, F.least(*clocks) - F.expr(f"INTERVAL '{LATENESS_DAYS}' DAY"))
    marks = per_delivery.select("received", mark.alias("mark"))
    return marks.withColumn("mark_before", F.lag("mark").over(Window.orderBy("received")))


def run_weekly_scoring(
    spark: SparkSession,
    base_dir: str,
    models: FittedModels,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Score the user-weeks of each week once it closes; rows that come later for it are dropped.

    ``out`` keeps the accepted rows by week, the clocks of the sources and the decisions.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        decisions = f"{out}/decisions/batch={batch_id}"
        if exists(spark, decisions):
            return
        earlier = _earlier(spark, f"{out}/clocks", batch_id)
        marks = _watermarks(_tops(batch, earlier))
        if not exists(spark, f"{out}/rows/batch={batch_id}"):
            dated = batch.where("user is not null and time is not null").withColumn("week", week_start("time"))
            in_time = F.col("mark_before").isNull() | (F.col("mark_before") < _week_end("time"))
            accepted = dated.join(F.broadcast(marks), "received").where(in_time).drop("mark", "mark_before")
            write_parquet_folder(accepted, f"{out}/rows/batch={batch_id}", partition_by=["week"])
        if not exists(spark, f"{out}/clocks/batch={batch_id}"):
            write_parquet_folder(_tops(batch, earlier.limit(0)), f"{out}/clocks/batch={batch_id}")
        now = marks.agg(F.max("mark")).first()[0]
        before = _watermarks(earlier).agg(F.max("mark")).first()[0]
        end = F.date_add("week", 7).cast("timestamp_ntz")
        closing = (end <= F.lit(now)) if now else F.lit(False)
        if before:
            closing = closing & (end > F.lit(before))
        rows = spark.read.schema(_KEPT).parquet(f"{out}/rows").where((F.col("batch") <= batch_id) & closing)
        weekly = weekly_feature_table(domain_features(feed_sources(rows)))
        write_parquet_folder(score_weekly(weekly, models), decisions)

    _run(spark, base_dir, sink, checkpoint, files_per_trigger)


def weekly_decisions(spark: SparkSession, out: str) -> DataFrame:
    """All decisions emitted so far."""
    return spark.read.parquet(f"{out}/decisions").drop("batch")
