"""Uploaded archives and CSV exports into the five source tables.

``stage_archives`` reads the CSV members of ZIP archives, each in a task of its
own, as ``kind, archive, member, row_no`` plus the record as JSON text, so any
header is accepted.  ``staged_sources`` turns those rows back into typed source
tables (aliases resolved later by the jobs).  ``read_csv_sources`` does the same
for loose CSV files, read by Spark's CSV source, and ``read_uploads`` joins both
for a folder that holds archives and loose files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.session import run_dir, ship_library
from lookout.sources.archives import HEADER_ROW, NULL_TOKEN, STAGED, ArchiveMembers, route
from lookout.sources.storage import hadoop_fs
from lookout.sources.tables import SCHEMAS, LogSources, normalize_columns

_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "M/d/yyyy H:mm:ss[.SSSSSS]",
    "M/d/yyyy H:mm",
)


def stage_archives(spark: SparkSession, archives: str) -> DataFrame:
    """One row per CSV record, and one per header, of every routed member of the ZIP archives below ``archives``."""
    ship_library(spark)
    spark.dataSource.register(ArchiveMembers)
    return spark.read.format(ArchiveMembers.name()).load(archives)


def _typed(kind: str, df: DataFrame) -> DataFrame:
    """Cast the known time and byte columns of a text table; keep the rest as text."""
    out = df
    for c in df.columns:
        if kind != "email" and c in ("time", "date"):
            out = out.withColumn(c, F.coalesce(*[F.try_to_timestamp(F.col(c), F.lit(f)) for f in _TIME_FORMATS]).cast("timestamp_ntz"))
        elif c == "bytes":
            out = out.withColumn(c, F.col(c).try_cast("long"))
    return out


def staged_sources(staged: DataFrame) -> LogSources:
    """Typed source tables from staged records; a kind without any member is absent.

    The columns of each kind are those of its members' headers (a small list
    gathered on the driver); records are then parsed with ``from_json``.  A kind
    whose members are all empty is a table without rows.
    """
    headers = staged.where(F.col("row_no") == HEADER_ROW).select("kind", F.json_object_keys("record").alias("keys"))
    found = headers.groupBy("kind").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("keys")))).alias("keys"))
    frames = {}
    for kind, columns in found.collect():
        if not columns:
            frames[kind] = staged.sparkSession.createDataFrame([], SCHEMAS[kind])
            continue
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        rows = staged.where((F.col("kind") == kind) & (F.col("row_no") > HEADER_ROW))
        frames[kind] = _typed(kind, rows.select(F.from_json("record", schema).alias("r")).select("r.*"))
    return LogSources(**frames)


def _loose_files(spark: SparkSession, root: str) -> dict[tuple[str, str], list[str]]:
    """Loose CSV files under ``root`` by source kind and header line; only each file's first line is read."""
    fs, path, jvm = hadoop_fs(spark, root)
    found: dict[tuple[str, str], list[str]] = {}
    files = fs.listFiles(path, True)
    while files.hasNext():
        file = files.next().getPath()
        if kind := route(file.getName()):
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
            header = reader.readLine()
            reader.close()
            found.setdefault((kind, header or ""), []).append(file.toString())
    return found


def _stack(parts: list[tuple[str, DataFrame]]) -> LogSources:
    """Tables of the same kind, whatever their column names and order, as one."""
    frames: dict[str, DataFrame] = {}
    for kind, df in parts:
        df = normalize_columns(df, kind)
        frames[kind] = frames[kind].unionByName(df, allowMissingColumns=True) if kind in frames else df
    return LogSources(**frames)


def read_csv_sources(spark: SparkSession, root: str) -> LogSources:
    """Loose CSV exports under ``root`` (any depth), routed by file-name suffix.

    Files of one source may differ in the order of their columns, and one
    without even a header is a table without rows.  Fields may
    hold line breaks, so each file is read by one task.
    """
    parts = []
    for (kind, header), paths in sorted(_loose_files(spark, root).items()):
        if not header:
            parts.append((kind, spark.createDataFrame([], SCHEMAS[kind])))
            continue
        reader = spark.read.options(header=True, multiLine=True, escape='"', nullValue=NULL_TOKEN)
        parts.append((kind, _typed(kind, reader.csv(paths))))
    return _stack(parts)


def read_uploads(spark: SparkSession, root: str) -> LogSources:
    """All sources in a folder of ZIP archives and loose CSV files; files with other names are ignored.

    Archives are unpacked once, to a table partitioned by source.
    """
    target = run_dir(spark, "unpacked")
    stage_archives(spark, root).write.partitionBy("kind").parquet(target)
    packed = staged_sources(spark.read.schema(STAGED).parquet(target))
    return _stack([*packed.present().items(), *read_csv_sources(spark, root).present().items()])
