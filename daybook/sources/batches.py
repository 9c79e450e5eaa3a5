"""Tables that grow by whole batches, each committed once, and tables replaced as a whole.

A batch is written aside and then moved into the table in one step, so
readers see all of it or nothing.  Committing a batch again, as a restarted
job does, leaves the first copy as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def commit_batch(rows: DataFrame, folder: str, batch: str) -> bool:
    """Add ``rows`` to the table in ``folder`` as ``batch``; False if it was there already.

    One job at a time may commit a given batch.
    """
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(f"{folder}/batch={batch}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    aside = f"{folder}/_written/{uuid.uuid4().hex}"  # readers pass over names with an underscore
    rows.write.parquet(aside)
    if not files.rename(path(aside), target):
        raise OSError(f"can't move batch {batch} into {folder}")
    return True


def replace_table(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Make ``rows`` the current version of the table in ``folder``, stored by any given columns.

    Readers see the former version until the new one is complete.  Former versions stay
    until someone removes them.
    """
    spark = rows.sparkSession
    number = max(_versions(spark, folder), default=0) + 1
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/version-{number:09d}")


def current_table(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/version-{max(_versions(spark, folder)):09d}")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete versions in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(path(f"{folder}/version-*/_SUCCESS")) or []
    return [int(f.getPath().getParent().getName().removeprefix("version-")) for f in found]
