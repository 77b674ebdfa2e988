"""Tables that grow by batches: one folder for each batch, put together on reading.

A run writes the rows of its batches to a folder of its own, partitioned by
batch, so the data written is in proportion to the batch and not to the table:

    <table>/<run>/batch=2024-03-01/content=118-77120394/part-...parquet

A run counts once Spark has marked it as a success. Of the folders of one
batch the newest counts, so a batch that has changed is replaced by writing it
again, and a stopped run leaves nothing that readers see. `content` says what
the batch was made from; a caller that finds it unchanged need not write it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH, CONTENT = "batch", "content"


def stored_batches(spark: SparkSession, table: str) -> dict[str, tuple[str, str]]:
    """The content and the folder of every batch of `table`."""
    pattern = lambda tail: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/*/{tail}")
    fs = pattern("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = {s.getPath().getParent().getName(): s.getModificationTime() for s in fs.globStatus(pattern("_SUCCESS")) or ()}
    found = []
    for s in fs.globStatus(pattern(f"{BATCH}=*/{CONTENT}=*")) or ():
        path = s.getPath()
        run = path.getParent().getParent().getName()
        if run in done:
            found.append((done[run], run, path.getParent().getName().partition("=")[2], path.getName().partition("=")[2], path.toString()))
    return {batch: (content, path) for _, _, batch, content, path in sorted(found)}


def write_batches(rows: DataFrame, table: str) -> None:
    """Write the batches of `rows`, which has columns `batch` and `content` of plain words, beside those that `table` has."""
    # Small batches become one file each; large ones are split.
    rows.hint("rebalance", BATCH).write.mode("errorifexists").partitionBy(BATCH, CONTENT).parquet(f"{table.rstrip('/')}/{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches, without the batch columns; none for a new table."""
    folders = [path for _, path in stored_batches(spark, table).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
