"""Command-line entry point: run the jobs with spark-submit or ``python -m voxflow``.

    python -m voxflow route --input TOPIC_DUMP --output OUT [--on-error fail] [--start T --end T]
    python -m voxflow route-stream --input FOLDER --output OUT --checkpoint CKPT [--once]
    python -m voxflow load-clips --clips CLIP_FOLDER --topic TOPIC_FOLDER [--json JSON_FOLDER]
    python -m voxflow follow-results --input FOLDER --output RUN_FOLDER [--once]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="voxflow", description="Voice-command routing jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("route", help="batch routing job over a topic dump")
    r.add_argument("--input", required=True, help="Parquet message files (key, value, topic, partition, offset, ...)")
    r.add_argument("--output", required=True, help="output folder; one sub-folder per destination")
    r.add_argument("--on-error", choices=("quarantine", "fail"), default="quarantine")
    r.add_argument("--overwrite", action="store_true", help="replace an existing output instead of failing")
    r.add_argument("--start", default=None, help="replay window start, UTC 'YYYY-MM-DD HH:MM:SS' (inclusive)")
    r.add_argument("--end", default=None, help="replay window end, UTC (exclusive)")

    s = sub.add_parser("route-stream", help="streaming routing job over a folder of message files")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is there, then stop")
    s.add_argument("--files-per-batch", type=int, default=None)

    c = sub.add_parser("load-clips", help="clip folder -> commands -> JSON array files -> topic folder")
    c.add_argument("--clips", required=True)
    c.add_argument("--topic", required=True)
    c.add_argument("--json", default=None, help="also keep the JSON array files here")

    f = sub.add_parser("follow-results", help="consume both result topics into a table, resumably")
    f.add_argument("--input", required=True)
    f.add_argument("--output", required=True, help="run folder: out/ and checkpoint/ are kept under it")
    f.add_argument("--once", action="store_true")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from voxflow.plans import loading, routing
    from voxflow.sources import files, tables
    from voxflow.streaming import jobs

    if args.command == "route":
        msgs = tables.read_messages(spark, args.input)
        if args.start or args.end:
            msgs = routing.window_messages(msgs, args.start or "0001-01-01 00:00:00", args.end or "9999-12-31 23:59:59")
        routing.run_routing_job(msgs, args.output, on_error=args.on_error,
                                mode="overwrite" if args.overwrite else "errorifexists")
    elif args.command == "route-stream":
        q = jobs.start_routing(jobs.folder_messages(spark, args.input, None, args.files_per_batch),
                               args.output, args.checkpoint, available_now=args.once)
        jobs.run_to_end(q)
    elif args.command == "load-clips":
        commands = loading.ingest_clips(files.read_audio_folder(spark, args.clips))
        if args.json:
            loading.export_commands(commands, args.json)
            commands = loading.read_export(spark, args.json)
        loading.publish(loading.command_messages(commands), args.topic)
    elif args.command == "follow-results":
        q = jobs.start_follow_results(spark, args.input, args.output.rstrip("/"), available_now=args.once)
        jobs.run_to_end(q)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    from voxflow.session import build_session
    spark = build_session()
    run(args, spark)


if __name__ == "__main__":
    main()
