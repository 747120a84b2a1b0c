"""The command-line jobs, run in-process on the smallest tables."""

from __future__ import annotations

import pytest

from roadflow.plans import cleaning, cli
from roadflow.session import run_folder
from roadflow.sources import tables


def test_forecast_job_writes_lines_in_request_order(spark, sf001):
    out = run_folder(spark, "test-cli-forecast")
    cli.main(["forecast-boxes", "--input", sf001, "--output", out])
    lines = [r["value"] for r in spark.read.text(f"{out}/forecast_lines").collect()]
    trials = spark.read.parquet(f"{sf001}/trials.parquet").orderBy("trial_id").collect()
    assert len(lines) == len(trials)
    assert all(len(line.split("\t")) == 6 for line in lines)
    forecasts = {r["trial_id"]: r for r in spark.read.parquet(f"{out}/forecasts").collect()}
    first = [float(v) for v in lines[0].split("\t")]
    row = forecasts[trials[0]["trial_id"]]
    assert first == pytest.approx([row["accidents"], row["precipitation"], row["roadwork"],
                                   row["device_status"], row["obstruction"],
                                   row["traffic_condition"]])


def test_ingest_jobs(spark, sf001):
    out = run_folder(spark, "test-cli-ingest")
    cli.main(["ingest-readings", "--input", sf001, "--output", f"{out}/r"])
    cli.main(["ingest-events", "--input", sf001, "--output", f"{out}/e"])
    cli.main(["ingest-map", "--input", sf001, "--output", f"{out}/m"])
    raw = spark.read.parquet(f"{sf001}/readings.parquet").count()
    typed = spark.read.parquet(f"{out}/r/readings").count()
    bad = spark.read.parquet(f"{out}/r/quarantine").count()
    assert typed + bad <= raw and typed == cleaning.ingest_readings(spark, sf001).count()
    assert spark.read.parquet(f"{out}/m/way_nodes").count() > 0
    assert spark.read.parquet(f"{out}/e/events").count() > 0


def test_as_of_model_through_the_cli(spark, sf001):
    out = run_folder(spark, "test-as-of")
    cli.main(["clean-zone", "--input", sf001, "--output", out])
    cli.main(["train-flow-model", "--labeled", f"{out}/labeled", "--lanes", sf001, "--output", f"{out}/model",
              "--as-of", "2016-01-01T00:00:00"])
    cli.main(["impute", "--labeled", f"{out}/labeled", "--lanes", sf001, "--model", f"{out}/model",
              "--output", f"{out}/imputed"])
    rejected = spark.read.parquet(f"{out}/labeled").where("NOT is_valid").count()
    assert spark.read.parquet(f"{out}/imputed").count() == rejected > 0


def test_box_series_files_are_ordered_by_box(spark, sf001):
    from glob import glob
    from urllib.parse import urlparse

    import pyarrow.parquet as pq

    from roadflow.plans import events

    files = [urlparse(f).path for f in events.export_box_series(spark, sf001).inputFiles()]
    assert files and all(glob(f) for f in files)
    for file in files:
        table = pq.ParquetFile(file).read().select(["lat1", "long1", "lat2", "long2", "date"])
        rows = list(zip(*(c.to_pylist() for c in table.columns), strict=True))
        assert rows == sorted(rows)


def test_partitioned_tables_have_few_files(spark, tmp_path):
    days = spark.range(0, 4000, numPartitions=40).selectExpr("id", "id % 3 AS day")
    tables.partitioned(days, "day").parquet(str(tmp_path / "days"))
    assert len(list((tmp_path / "days").glob("day=*/*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "days")).count() == 4000


def test_clean_and_recheck_text(spark, tmp_path):
    # Made-up records of one zone and minute: the last flow stands out, the third line is cut short.
    def record(lane, flow, place="site"):
        return f"{lane},2015-10-19 07:05:08-04,50.0,{flow},3.5,0,1,{lane % 100},n,st,R1,East,{place},t,o,loop,39.0,-77.0,E,55.0,300"

    lines = [record(101, 10), record(102, 10, '"by exit 3,\t""A"""'), "101,2015-10-19", record(103, 10), record(104, -1),
             record(101, 10), record(105, 90), record(106, "x")]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "lanes.csv").write_text(
        "zone_id,lane_id,road,direction,latitude,longitude,location_description\n"
        '1,101,R1,East,39.0,-77.0,"two\nlines"\n')
    cli.main(["clean-text", "--readings", str(tmp_path / "in.csv"), "--output", str(tmp_path / "clean")])
    cli.main(["recheck-text", "--labeled", str(tmp_path / "clean/labeled"), "--inventory", str(tmp_path / "lanes.csv"),
          "--output", str(tmp_path / "again")])
    clean = sorted(r[0] for r in spark.read.text(str(tmp_path / "clean/labeled")).collect())
    assert clean == sorted([lines[0] + "\t1", lines[1] + "\t1", lines[3] + "\t1", lines[4] + "\t0\tflow is negative",
                            lines[5] + "\t1", lines[6] + "\t0\tunsimilar for same zone "])
    again = sorted(r[0] for r in spark.read.text(str(tmp_path / "again/labeled")).collect())
    assert again == sorted(line + '\t"Correct"' if line.endswith("\t1") else line for line in clean)
    assert spark.read.text(str(tmp_path / "clean/quarantine")).count() == 2


def test_backtest_of_a_named_model(spark, odd):
    out = run_folder(spark, "test-cli-own-model")
    cli.main(["own-model-backtest", "--input", odd, "--model", "roadflow.operators.forecast:SeasonalMean", "--output", out])
    scores = spark.read.parquet(f"{out}/scores").collect()
    assert len(scores) == 6 and sum(r["n_failed"] for r in scores) > 0
    assert spark.read.parquet(f"{out}/failures").where("error IS NULL").count() == 0
