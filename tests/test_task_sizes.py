"""Jobs on checked readings use more tasks for more readings, so that a task's memory stays bounded."""

from __future__ import annotations

import re

import pytest

from roadflow.plans import cleaning
from roadflow.session import spread_out
from roadflow.sources import tables
CHECKED_ONCE = [
    cleaning.clean_and_impute_readings,
    cleaning.clean_neighbor_readings,
    cleaning.impute_rejected_flows,
    cleaning.neighbor_outliers_exact_mean,
]


@pytest.fixture
def tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(spread_out, "__kwdefaults__", {"task_rows": 200})
    return -(-tables.read_readings(spark, sf001).count() // 200)


@pytest.mark.parametrize("job", CHECKED_ONCE, ids=lambda job: job.__name__)
def test_checked_readings_stay_spread(spark, sf001, tasks, job):
    assert job(spark, sf001).rdd.getNumPartitions() >= 0.9 * tasks
