"""Physical plans of the jobs: the shapes that would not survive large inputs."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadflow.plans import cleaning, roads


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan_text(cleaning.clean_zone_readings(spark, sf001))
    assert "ReadSchema: struct<reading_id:bigint,lane_id:bigint,measurement_start:string,flow:int>" in text
    assert "PushedFilters: [IsNotNull(flow)]" in text


def shuffles(text: str) -> int:
    return len([line for line in text.splitlines() if line.strip().startswith("(") and "Exchange" in line
                and "Broadcast" not in line])


def test_zone_check_shuffles_readings_once(spark, sf001):
    assert shuffles(plan_text(cleaning.clean_zone_readings(spark, sf001))) == 1
    readings, lanes = cleaning._inputs(spark, sf001)
    assert shuffles(plan_text(cleaning._legacy_frame(readings, lanes))) == 1


def test_segment_counts_read_the_events_once(spark, sf001):
    text = plan_text(roads.segment_monthly_event_counts(spark, sf001))
    assert text.count("traffic_events.parquet") == 1
