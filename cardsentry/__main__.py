"""Command line: ``python -m cardsentry <command> ...``.

Commands:

* ``screen RECORDS OUT [--intended] [--tz ZONE] [--resume CHANGELOG]`` -- batch
  screening of a record log; writes its tables and the topics' wire records under
  OUT.  ``--resume`` lets counts go on from a changelog of the counter.
* ``restore CHANGELOG OUT`` -- counter state from its changelog.
* ``stream-screen SOURCE OUT [--once]`` -- streaming screening of record files
  landing in SOURCE into the tables of OUT; ``--once`` drains what has landed and stops.
* ``query NAME FOLDER OUT`` -- run a named job over a table folder and write
  its result as parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardsentry")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("screen")
    s.add_argument("records")
    s.add_argument("out")
    s.add_argument("--intended", action="store_true")
    s.add_argument("--tz")
    s.add_argument("--resume")
    r = sub.add_parser("restore")
    r.add_argument("changelog")
    r.add_argument("out")
    st = sub.add_parser("stream-screen")
    st.add_argument("source")
    st.add_argument("out")
    st.add_argument("--once", action="store_true")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cardsentry-{args.command}").getOrCreate()
    from cardsentry.operators.rules import DEPLOYED_RULES, INTENDED_RULES

    if args.command == "screen":
        from cardsentry.plans.runner import run_screening

        rules = INTENDED_RULES if args.intended else DEPLOYED_RULES
        if args.tz:
            rules = rules.with_(tz=args.tz)
        for name, path in run_screening(spark, args.records, args.out, rules, args.resume).items():
            print(f"{name}: {path}")
    elif args.command == "restore":
        from cardsentry.plans.runner import run_counter_restore

        print(run_counter_restore(spark, args.changelog, args.out))
    elif args.command == "stream-screen":
        from cardsentry.sources.tables import read_records
        from cardsentry.streaming.screening import TOPICS, start_screening

        query = start_screening(read_records(spark, args.source, streaming=True), args.out, sinks=TOPICS,
                                available_now=args.once)
        query.awaitTermination()
    else:
        from cardsentry.plans import catalog

        catalog.job(args.name)(spark, args.folder).write.mode("error").parquet(args.out)


if __name__ == "__main__":
    main()
