"""Run a stream: ``python -m tablewise.streaming.jobs STREAM --landing DIR --output DIR
--checkpoint DIR [--tables DIR] [--every "1 minute"]``.

``--landing`` is the folder new Parquet files of the streamed table arrive in; ``--tables`` is
the folder holding the static tables a stream joins (the seating chart). Without ``--every``
the stream processes what has arrived and stops; run it again with the same checkpoint to
continue where it left off.
"""

from __future__ import annotations

import argparse
import sys

from tablewise.schemas import PURCHASES, REPORTS, TEXT_LINES
from tablewise.session import build_session
from tablewise.sources.tables import read_table
from tablewise.streaming import purchases, tracing, words

STREAMS = {
    "reported_attendees": (REPORTS, tracing.reported_attendees_stream, True),
    "exposed_from_reports": (REPORTS, tracing.exposed_from_reports_stream, True),
    "table_concern": (REPORTS, tracing.table_concern_stream, True),
    "small_purchases": (PURCHASES, purchases.small_purchases_stream, False),
    "customer_spend": (PURCHASES, purchases.customer_spend_stream, False),
    "purchases_hourly": (PURCHASES, purchases.purchases_hourly_stream, False),
    "word_count": (TEXT_LINES, words.word_count_stream, False),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewise.streaming.jobs", description=__doc__)
    parser.add_argument("stream", choices=sorted(STREAMS))
    parser.add_argument("--landing", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--tables", help="folder of static tables (seating)")
    parser.add_argument("--every", help="keep running, one micro-batch per interval")
    parser.add_argument("--files-per-batch", type=int, default=100)
    parser.add_argument("--state-partitions", type=int,
                        help="partitions of the stream's state, fixed at its first start")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    schema, start, needs_seating = STREAMS[args.stream]
    if needs_seating and not args.tables:
        parser.error(f"{args.stream} needs --tables with the seating chart")
    spark = build_session(f"tablewise-{args.stream}", args.master)
    source = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", args.files_per_batch).parquet(args.landing))
    trigger = {"processingTime": args.every} if args.every else None
    options = {"trigger": trigger, "state_partitions": args.state_partitions}
    if needs_seating:
        query = start(source, read_table(spark, args.tables, "seating"), args.output,
                      args.checkpoint, **options)
    else:
        query = start(source, args.output, args.checkpoint, **options)
    try:
        query.awaitTermination()
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
