"""Command line: run a batch job over a table folder, or start the streaming job.

    python -m aerograph run JOB DATA_DIR [--out PATH] [--show N] [--param key=value ...]
    python -m aerograph stream ROOT (--kafka HOST:PORT [--topic T] | --folder PATH) [--trigger SECONDS | --once]
        [--mongodb DATABASE]

Jobs are looked up by name in ``aerograph.plans`` (history, archive,
stream_batch, live, observations) and ``aerograph.streaming`` (pipeline, live_view, catch_up).
"""

from __future__ import annotations

import argparse
import sys

from aerograph.plans import archive, history, live, observations, stream_batch
from aerograph.session import build_session
from aerograph.sources.stores import ALERTS, READINGS, WINDOWED, Store
from aerograph.sources.topic import TopicSource
from aerograph.streaming import catch_up, live_view, pipeline

JOB_MODULES = (history, archive, stream_batch, live, observations, pipeline, live_view, catch_up)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerograph")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    stream = sub.add_parser("stream", help="start the three-store streaming job")
    stream.add_argument("root", help="deployment folder for stores and checkpoints")
    stream.add_argument("--kafka", help="bootstrap servers")
    stream.add_argument("--topic", default="streaming-data")
    stream.add_argument("--folder", help="a folder of Parquet message files instead of Kafka")
    stream.add_argument("--trigger", type=int, help="micro-batch interval in seconds")
    stream.add_argument("--mongodb", metavar="DATABASE", help="keep the three stores as collections of this database")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        df = find_job(args.job)(spark, args.data_dir, **_params(args.param))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.kafka:
        source = TopicSource(topic=args.topic, bootstrap=args.kafka)
    elif args.folder:
        source = TopicSource.parquet_folder(args.folder)
    else:
        parser.error("stream needs --kafka or --folder")
    trigger = {"availableNow": True} if args.once else (
        {"processingTime": f"{args.trigger} seconds"} if args.trigger else None)
    outputs = {name: Store(format="mongodb", database=args.mongodb, collection=name)
               for name in (READINGS, WINDOWED, ALERTS)} if args.mongodb else None
    pipeline.run_pipeline(spark, source, pipeline.JobPaths(args.root), trigger=trigger, outputs=outputs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
