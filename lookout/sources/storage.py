"""Writing result folders: staged writes published by an atomic rename.

A folder is first written under a hidden staging name next to its target and
then renamed into place through the Hadoop file system of the session, so
readers never see a half-written result.  An earlier result at the target is
moved aside to ``<target>.previous-<id>`` rather than deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lookout.session import run_dir


def hadoop_fs(spark: SparkSession, path: str):
    """The session's Hadoop file system for ``path``, the path object and the JVM view."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def table_state(spark: SparkSession, path: str) -> tuple | None:
    """Size, number of files and time of change of a table; None if it's absent."""
    fs, hpath, _ = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    size = fs.getContentSummary(hpath)
    return size.getLength(), size.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename ``staged`` to ``target``, moving an existing target aside first."""
    fs, t, jvm = hadoop_fs(spark, target)
    s = jvm.org.apache.hadoop.fs.Path(staged)
    if fs.exists(t):
        aside = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.previous-{uuid.uuid4().hex[:8]}")
        if not fs.rename(t, aside):
            raise OSError(f"could not move earlier output {target} aside")
    parent = t.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, t):
        raise OSError(f"could not publish {staged} as {target}")


def staging_path(target: str) -> str:
    head, _, name = target.rstrip("/").rpartition("/")
    return f"{head}/._staging-{name}-{uuid.uuid4().hex[:12]}"


# Quotes are doubled, as other readers of delimited text expect, and outer blanks are part of a value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_folder(df: DataFrame, target: str) -> None:
    """Headered delimited text, nulls as empty fields, published atomically."""
    staged = staging_path(target)
    df.write.options(**CSV_OPTIONS).option("emptyValue", '""').csv(staged)
    publish(df.sparkSession, staged, target)


def add_csv_version(df: DataFrame, target: str) -> str:
    """Write ``df`` as the newest version of the result ``target`` and return the version's folder.

    Versions are folders below ``target``, and one appears whole, by a single
    rename.  So ``latest_version`` finds a complete result at any time, and
    whoever still reads an earlier version keeps it.
    """
    spark = df.sparkSession
    fs, folder, jvm = hadoop_fs(spark, target)
    fs.mkdirs(folder)
    staged = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.options(**CSV_OPTIONS).option("emptyValue", '""').csv(staged)
    number = max((int(name.split("-")[1]) for name in _versions(spark, target)), default=0) + 1
    version = f"{target.rstrip('/')}/version-{number:09d}-{uuid.uuid4().hex[:8]}"
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(version)):
        raise OSError(f"could not publish {staged} as {version}")
    return version


def _versions(spark: SparkSession, target: str) -> list[str]:
    fs, folder, _ = hadoop_fs(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.startswith("version-"))


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete version of a result, or ``None`` before the first."""
    versions = _versions(spark, target)
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """What ``write_csv_folder`` wrote."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)


def write_parquet_folder(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Parquet folder (optionally partitioned), published atomically."""
    staged = staging_path(target)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staged)
    publish(df.sparkSession, staged, target)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor repeats only the steps after this table.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
