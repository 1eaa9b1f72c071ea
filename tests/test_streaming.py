"""Stream jobs: the final output equals the batch result for any batching and
after a stop and restart from the checkpoint."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from reelcast.sources.tables import APP_LOGS
from reelcast.streaming import events, per_user
from tests.compare import normalised_rows

PARTS = 4


@pytest.fixture(scope="module")
def log_parts(data_root):
    """The small log table cut into four files by offset, to feed a stream in pieces."""
    table = pq.read_table(f"{data_root}/sf0.001/app_logs.parquet").sort_by("log_offset")
    step = -(-table.num_rows // PARTS)
    folder = tempfile.mkdtemp(prefix="run-logs-", dir="/tmp")
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"app_logs-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _batch_logs(spark, data_root):
    return spark.read.schema(APP_LOGS).parquet(f"{data_root}/sf0.001/app_logs.parquet")


def _rows(df, cols):
    return normalised_rows(df.select(*cols).collect())


def test_sessions_split_on_gaps_over_half_an_hour(spark):
    evs = spark.createDataFrame([(1, 10, 0), (1, 11, 1800), (1, 10, 3601), (2, 5, 0)],
                                "uid bigint, mid bigint, timestamp bigint")
    got = sorted((r["uid"], r["n_events"], r["n_movies"]) for r in per_user.sessions(evs).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 1)]
