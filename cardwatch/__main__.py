"""Command line: run the monitoring job once over a landed topic, or as a streaming service.

    python -m cardwatch batch --messages <landed topic> --out <folder> [--format parquet]
    python -m cardwatch stream --out <folder> --checkpoints <folder>
        (--kafka-servers host:port --topic transactions | --topic-path <folder>)
        [--start latest|earliest] [--available-now] [--chain] [--format delta]

Both take the settings of the rules: --amount-threshold, --risk-countries, --spike-multiplier,
--velocity-threshold, --velocity-window and, for streams, --watermark-delay.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from cardwatch import schema as S
from cardwatch.plans import monitor as M
from cardwatch.sources import topic as TP


def _outputs(out: str, fmt: str, dlq: TP.Topic) -> M.Outputs:
    root = out.rstrip("/")
    return M.Outputs(
        transactions=f"{root}/transactions",
        velocity_alerts=f"{root}/velocity_alerts",
        unified_alerts=f"{root}/unified_alerts",
        dead_letters=dlq,
        format=fmt,
    )


def _checkpoints(root: str) -> M.Checkpoints:
    root = root.rstrip("/")
    return M.Checkpoints(
        transactions=f"{root}/transactions",
        velocity_alerts=f"{root}/velocity_alerts",
        dead_letters=f"{root}/dlq",
        unified_alerts=f"{root}/unified_alerts",
    )


def _add_rule_settings(p: argparse.ArgumentParser) -> None:
    default = M.Parameters()
    p.add_argument("--amount-threshold", type=float, default=default.amount_threshold)
    p.add_argument("--risk-countries", type=lambda codes: codes.split(","), help="country codes, comma-separated")
    p.add_argument("--spike-multiplier", type=float, default=default.spike_multiplier)
    p.add_argument("--velocity-threshold", type=int, default=default.velocity_threshold)
    p.add_argument("--velocity-window", default=default.velocity_window, help="for example '5 minutes'")
    p.add_argument("--watermark-delay", default=default.watermark_delay, help="how late a streamed message may count")


def _parameters(args: argparse.Namespace) -> M.Parameters:
    return M.Parameters(**{f.name: getattr(args, f.name) for f in fields(M.Parameters)})


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardwatch", description="Card-payment monitoring on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="one bounded run over a landed topic (Parquet records)")
    batch.add_argument("--messages", required=True, help="landed topic: Parquet file or folder of records")
    batch.add_argument("--out", required=True, help="folder for the three tables and the dead-letter topic")
    batch.add_argument("--format", default="parquet")
    stream = sub.add_parser("stream", help="the four streaming queries")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--format", default="parquet")
    stream.add_argument("--kafka-servers")
    stream.add_argument("--topic", default=S.DEFAULT_TOPIC)
    stream.add_argument("--topic-path", help="folder of record files standing in for the topic")
    stream.add_argument("--start", choices=["latest", "earliest"], default="latest")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    stream.add_argument("--chain", action="store_true", help="velocity and alerts read the scored table")
    for command in (batch, stream):
        _add_rule_settings(command)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    params = _parameters(args)
    spark = spark or SparkSession.builder.appName("cardwatch").getOrCreate()
    if args.command == "batch":
        dlq = TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="files", path=f"{args.out.rstrip('/')}/transactions_dlq")
        messages = spark.read.parquet(args.messages)
        for row in M.run_batch(spark, messages, _outputs(args.out, args.format, dlq), params).collect():
            print(f"{row.output}\t{row.row_count}")
        return 0
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers}
        source = TP.Topic(name=args.topic, format="kafka", options=options)
        dlq = TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="kafka", options=options)
    elif args.topic_path:
        source = TP.Topic(name=args.topic, format="files", path=args.topic_path)
        dlq = TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="files", path=f"{args.out.rstrip('/')}/transactions_dlq")
    else:
        print("stream needs --kafka-servers or --topic-path", file=sys.stderr)
        return 2
    outputs, checkpoints = _outputs(args.out, args.format, dlq), _checkpoints(args.checkpoints)
    if args.available_now:
        counts = M.run_stream_bounded(spark, source, outputs, checkpoints, params, start=args.start, chain=args.chain)
        for row in counts.collect():
            print(f"{row.output}\t{row.row_count}")
        return 0
    M.start_stream(spark, source, outputs, checkpoints, params, start=args.start, chain=args.chain)
    if args.chain:
        M.start_downstream(spark, outputs, checkpoints, params)
    M.await_any(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
