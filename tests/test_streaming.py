"""Streaming jobs: same answer as the batch SQL, whatever the arrival batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.plans.sql import reference_sql
from churnwise.sources.tables import score_weights, subscriber_changes
from churnwise.streaming import change_streams as CS
from tests.oracle import assert_same_rows

JOBS = [CS.changes_per_hour_stream, CS.stream_merge_subscriber_changes, CS.stream_segment_churn_counts,
        CS.score_changed_subscribers_stream]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, sf_small, sf_odd, job):
    for data_dir in (sf_small, sf_odd):
        assert_same_rows(job(spark, data_dir), data_dir, reference_sql(job.__name__), rel=1e-9)


def _landed_in_batches(spark, data_dir, parts: int) -> list[str]:
    """Copy the change feed into ``parts`` files in ingestion order, as it would land."""
    staging = tempfile.mkdtemp(prefix="landing-")
    rows = subscriber_changes(spark, data_dir).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("ingested_at", "change_id")))
    files = []
    for i in range(1, parts + 1):
        path = os.path.join(staging, f"part-{i:03d}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_restart_between_arrivals_gives_batch_answer(spark, sf_odd):
    files = _landed_in_batches(spark, sf_odd, 4)
    landing = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    for i, part in enumerate(files):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i:03d}-{name}"))
        # Each run is a fresh start of the job on the same checkpoint.
        merged = CS.stream_merge_subscriber_changes_from(spark, landing, root=root + "/merge")
        counts = CS.stream_segment_churn_counts_from(spark, landing, root=root + "/counts")
        hourly = CS.changes_per_hour_stream_from(spark, landing, root=root + "/hourly")
        scores = CS.score_changed_subscribers_stream_from(spark, landing, score_weights(spark, sf_odd),
                                                          root=root + "/scores")
    assert_same_rows(merged, sf_odd, reference_sql("stream_merge_subscriber_changes"))
    assert_same_rows(counts, sf_odd, reference_sql("stream_segment_churn_counts"))
    assert_same_rows(hourly, sf_odd, reference_sql("changes_per_hour_stream"))
    assert_same_rows(scores, sf_odd, reference_sql("score_changed_subscribers_stream"), rel=1e-9)
