"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest

from larder.queries import REPORT_DATE
from larder.sources import outputs
from larder.sources.outputs import Table
from larder.streaming import sales
from larder.streaming.runner import BatchConfig, run_batches, run_updates

ONE_FILE_PER_BATCH = BatchConfig(files_per_batch=1)

monitor_risk = partial(sales.monitor_risk, as_of=REPORT_DATE)


def test_batches_run_with_adaptive_execution(awkward, tmp_path):
    aqe_settings = []

    def record_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_batches(
        awkward.stream("purchases"), f"{tmp_path}/rows", BatchConfig(), record_setting
    )
    run_updates(
        awkward.stream("purchases").groupBy("user_id").count(),
        f"{tmp_path}/groups",
        BatchConfig(),
        record_setting,
    )
    assert aqe_settings == ["true", "true"]


def test_aggregation_uses_rocksdb_state_store(awkward, tmp_path):
    sales.track_weekly_sales(awkward, str(tmp_path))
    assert list(tmp_path.glob("_progress/state/**/*.zip")) and not list(
        tmp_path.glob("_progress/state/**/*.delta")
    )
