"""Log-file ingestion against its plain SQL statement, run by DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from logsieve.plans import jobs
from logsieve.sources.logfiles import LOG_FILE_INGEST_SQL


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_log_lines AS SELECT * FROM read_parquet('{folder}/raw_log_lines.parquet')")
    cur = con.execute(LOG_FILE_INGEST_SQL)
    assert [d[0] for d in cur.description] == ["topic", "value", "src_file", "src_line"]
    want = Counter(tuple(r) for r in cur.fetchall())
    got = Counter(tuple(r) for r in jobs.log_file_ingest(spark, folder).collect())
    assert got == want
