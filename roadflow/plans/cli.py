"""Command-line entry points for the batch and streaming jobs.

    python -m roadflow ingest-readings --input DATA --output OUT
    python -m roadflow ingest-events --input DATA --output OUT
    python -m roadflow ingest-map --input DATA --output OUT
    python -m roadflow export-box-series --input DATA --output OUT
    python -m roadflow clean-zone --input DATA --output OUT
    python -m roadflow clean-neighbors --labeled OUT/labeled --neighbors FILE --output OUT2
    python -m roadflow build-neighbors --input DATA --output FILE
    python -m roadflow train-flow-model --labeled OUT/labeled --lanes DATA --output MODEL
    python -m roadflow impute --labeled OUT/labeled --lanes DATA --model MODEL --output OUT3
    python -m roadflow clean-and-impute --input DATA --output OUT
    python -m roadflow forecast-boxes --input DATA --output OUT
    python -m roadflow box-event-counts --input DATA --output OUT
    python -m roadflow box-road-counts --input DATA --output OUT
    python -m roadflow forecast-segments --input DATA --output OUT
    python -m roadflow merge-readings --table TABLE --readings FILES --lanes DATA
    python -m roadflow stream-clean --source DIR --lanes DATA --output OUT --checkpoint CKPT
    python -m roadflow stream-box-counts --source DIR --trials DATA --output OUT --checkpoint CKPT
    python -m roadflow clean-text --readings CSV --output OUT
    python -m roadflow recheck-text --labeled OUT/labeled --inventory CSV --output OUT2
    python -m roadflow impute-text --labeled FOLDERS --output OUT3
    python -m roadflow forecast-text --history CSV --requests TSV --output OUT4
    python -m roadflow ingest-map-file --input OSM_XML --output OUT5
    python -m roadflow ingest-map-pbf --input OSM_PBF --output OUT6
    python -m roadflow forecast-reports --reports CSV --trials DATA --output OUT7
    python -m roadflow own-model-backtest --input DATA --model MODULE:CLASS --output OUT8

``DATA`` is a folder with one ``<table>.parquet`` per input table. The
last eight jobs want a new output folder. The session's
master, memory and ``spark.checkpoint.dir`` come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from roadflow.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadflow")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, *args):
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(f"--{a}", required=True)
        return sp

    job("ingest-readings", "input", "output")
    job("ingest-events", "input", "output")
    job("ingest-map", "input", "output")
    job("export-box-series", "input", "output")
    job("clean-zone", "input", "output")
    job("clean-neighbors", "labeled", "neighbors", "output")
    job("build-neighbors", "input", "output")
    t = job("train-flow-model", "labeled", "lanes", "output")
    t.add_argument("--as-of", default=None, help="as-of time for the time feature, ISO format")
    job("impute", "labeled", "lanes", "model", "output")
    job("clean-and-impute", "input", "output")
    job("forecast-boxes", "input", "output")
    job("box-event-counts", "input", "output")
    job("box-road-counts", "input", "output")
    job("forecast-segments", "input", "output")
    job("merge-readings", "table", "readings", "lanes")
    job("clean-text", "readings", "output")
    job("recheck-text", "labeled", "inventory", "output")
    job("impute-text", "labeled", "output")
    job("forecast-text", "history", "requests", "output")
    job("ingest-map-file", "input", "output")
    job("ingest-map-pbf", "input", "output")
    job("forecast-reports", "reports", "trials", "output")
    job("own-model-backtest", "input", "model", "output")
    s = job("stream-clean", "source", "lanes", "output", "checkpoint")
    s.add_argument("--recheck", action="store_true", help="also compare readings with nearby zones")
    s.add_argument("--continuous", action="store_true")
    s = job("stream-box-counts", "source", "trials", "output", "checkpoint")
    s.add_argument("--continuous", action="store_true")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"roadflow-{args.job}")
    from roadflow.plans import cleaning, events, roads, text, upsert, zones
    from roadflow.sources import schemas, tables

    if args.job == "ingest-readings":
        cleaning.run_ingest_readings(spark, args.input, args.output)
    elif args.job == "ingest-events":
        events.run_ingest_traffic_events(spark, args.input, args.output)
    elif args.job == "ingest-map":
        roads.run_ingest_map_extract(spark, args.input, args.output)
    elif args.job == "export-box-series":
        events.run_export_box_series(spark, args.input, args.output)
    elif args.job == "clean-zone":
        cleaning.run_clean_zone_readings(spark, args.input, args.output)
    elif args.job == "clean-neighbors":
        cleaning.run_clean_neighbor_readings(spark, args.labeled, args.neighbors, args.output)
    elif args.job == "build-neighbors":
        zones.run_build_zone_neighbors(spark, args.input, args.output)
    elif args.job == "train-flow-model":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
        model = cleaning.run_train_flow_model(spark, args.labeled, args.lanes, args.output, as_of)
        row = model.first()
        print(f"training mean squared error (scaled): {row['train_mse']} over {row['n_train']} rows")
    elif args.job == "impute":
        cleaning.run_impute_rejected_flows(spark, args.labeled, args.lanes, args.model, args.output)
    elif args.job == "clean-and-impute":
        cleaning.run_clean_and_impute(spark, args.input, args.output)
    elif args.job == "forecast-boxes":
        events.run_forecast_box_events(spark, args.input, args.output)
    elif args.job == "box-event-counts":
        events.run_box_event_counts(spark, args.input, args.output)
    elif args.job == "box-road-counts":
        roads.run_box_road_counts(spark, args.input, args.output)
    elif args.job == "forecast-segments":
        roads.run_forecast_segment_events(spark, args.input, args.output)
    elif args.job == "merge-readings":
        new = spark.read.schema(schemas.READINGS).parquet(args.readings)
        upsert.merge_readings(spark, args.table, new, tables.read_lanes(spark, args.lanes))
    elif args.job == "clean-text":
        text.clean_text_readings(spark, args.readings, args.output)
    elif args.job == "recheck-text":
        text.recheck_text_readings(spark, args.labeled, args.inventory, args.output)
    elif args.job == "impute-text":
        text.impute_text_batches(spark, args.labeled, args.output)
    elif args.job == "forecast-text":
        text.forecast_text_requests(spark, args.history, args.requests, args.output)
    elif args.job == "ingest-map-file":
        text.ingest_map_file(spark, args.input, args.output)
    elif args.job == "ingest-map-pbf":
        text.ingest_map_pbf(spark, args.input, args.output)
    elif args.job == "forecast-reports":
        text.forecast_event_reports(spark, args.reports, tables.read_trials(spark, args.trials), args.output)
    elif args.job == "own-model-backtest":
        module, _, name = args.model.partition(":")
        events.own_model_backtest(spark, args.input, getattr(importlib.import_module(module), name)(),
                                  f"{args.output}/failures").write.parquet(f"{args.output}/scores")
    elif args.job == "stream-clean":
        from roadflow.streaming import cleaning as sc
        q = sc.start_clean_readings_stream(
            spark, args.source, tables.read_lanes(spark, args.lanes), args.output, args.checkpoint,
            available_now=not args.continuous,
            edges=zones.zone_neighbor_edges(spark, args.lanes) if args.recheck else None)
        q.awaitTermination()
    elif args.job == "stream-box-counts":
        from roadflow.streaming import events as se
        q = se.start_box_count_stream(spark, args.source, tables.read_trials(spark, args.trials),
                                      args.output, args.checkpoint,
                                      available_now=not args.continuous)
        q.awaitTermination()


if __name__ == "__main__":
    main()
