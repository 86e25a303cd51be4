"""The offset ledger as an append-only table.

Each commit is written to its own sub-folder named after ``(run_seq,
batch_id)``.  Writing the same commit again (a batch replayed after a crash)
overwrites that sub-folder instead of adding rows, so commits are idempotent,
and earlier commits are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from logsieve.operators.offsets import LEDGER_COLUMNS, LEDGER_SCHEMA


def append_commits(commits: DataFrame, ledger_path: str, name: str) -> None:
    """Append the commit rows of one batch under ``name``; writing the same name again replaces it."""
    commits.select(*LEDGER_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{ledger_path}/commit={name}")


def read_ledger(spark: SparkSession, *paths: str) -> DataFrame:
    """The ledger as one table, from a base table and any appended folders.

    Folders that do not exist yet hold no commits.
    """
    frames = []
    for p in paths:
        try:
            frames.append(spark.read.schema(LEDGER_SCHEMA).parquet(p).select(*LEDGER_COLUMNS))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
    if not frames:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
