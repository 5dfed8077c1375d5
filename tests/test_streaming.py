"""Streaming jobs: any increment sizes and a stop part way give the batch result."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import ingest
from tessera.plans import warehouse as wh
from tessera.sources.tables import SourceTables
from tessera.streaming import staging, visit_requests


def _split_into_files(df, order_col, pieces, folder, name):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, each file newer than the last."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        data = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.rename(os.path.join(tmp, data), target)
        stamp = time.time() - 1000 + i
        os.utime(target, (stamp, stamp))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_staging_equals_batch_with_restart(spark, small_dir):
    src = SourceTables(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-staging-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    _split_into_files(src.csv_txns, "line_no", 5, inbox, "csv_txns")
    path, checkpoint = os.path.join(work, "staged"), os.path.join(work, "checkpoint")

    # first run: two files per micro-batch, stopped after the first micro-batch
    stream = staging.read_csv_stream(spark, inbox, files_per_batch=2)
    query = staging.start_staging_stream(spark, src.legacy_txns, stream, path, checkpoint, available_now=False)
    while query.lastProgress is None:
        time.sleep(0.5)
    query.stop()
    # restart from the checkpoint with one file per micro-batch
    stream = staging.read_csv_stream(spark, inbox, files_per_batch=1)
    staging.start_staging_stream(spark, src.legacy_txns, stream, path, checkpoint).awaitTermination()

    got = staging.read_staged(spark, path)
    want = wh.stage_transactions(src.legacy_txns, src.csv_txns)
    assert got.count() == want.count()
    assert _rows(got, wh.STAGED_COLUMNS) == _rows(want, wh.STAGED_COLUMNS)


def test_stream_requests_equal_batch(spark, small_dir):
    src = SourceTables(spark, small_dir)
    model = jobs.stored_model(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-requests-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    _split_into_files(src.visit_requests, "src_ord", 4, inbox, "requests")
    folder = os.path.join(work, "out")
    stream = visit_requests.read_request_stream(spark, inbox, files_per_batch=1)
    visit_requests.start_request_stream(spark, model, stream, folder, os.path.join(work, "ckpt")).awaitTermination()
    got = visit_requests.read_results(spark, folder)
    want = ingest.store_new_visits(model, src.visit_requests).results
    cols = ingest.NEW_VISIT_RESULT_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)
