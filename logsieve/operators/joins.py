"""Joins of the topic against small per-partition tables.

Start positions, commits and offset bounds have one row per group and topic
partition: their size follows the partition count, not the data.  Joining
the topic to them by ``(topic, partition)`` as a shuffle join would put each
topic partition - possibly a third of all messages - into one task, so they
are broadcast instead, but only after their size has been measured.  The
small table is materialized once into the shared checkpoint folder (which also
cuts its lineage back to the topic scan), counted, and broadcast when it has
at most ``max_rows`` rows; a larger one is joined with an ordinary shuffle
join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.session import checkpoint_root

# Largest per-partition table that is broadcast (rows of a few longs each).
MAX_BROADCAST_ROWS = 1_000_000


def measured_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table into the shared checkpoint folder and count its rows."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    table = df.checkpoint(eager=True)
    return table, table.count()


def small_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a table expected to be small; broadcast it if its row count allows."""
    table, rows = measured_table(df)
    return F.broadcast(table) if rows <= max_rows else table
