"""Command line: run the hourly report over landed CSV folders.

    python -m hourtally.plans.cli report --input hdfs:///landing/reqlog/dateUTC=2026-03-15 \\
        --output hdfs:///reports/hourly --format orc
    python -m hourtally.plans.cli resume --input hdfs:///landing/reqlog --output hdfs:///reports/hourly

``report`` refuses hours that already exist unless ``--rerun`` is given;
``folder`` reports one hour folder into one output folder, as one submitted
run does; ``resume`` finishes a stopped multi-hour run, skipping hours
marked complete.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from hourtally.plans import jobs
from hourtally.sources.csv_lines import read_landed_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourtally")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="report landed CSV lines per hour")
    report.add_argument("--input", required=True, help="landing folder (searched recursively)")
    report.add_argument("--output", required=True, help="report root; one dateUTC=/hourUTC= folder per hour")
    report.add_argument("--format", choices=["orc", "csv"], default="orc")
    report.add_argument("--rerun", action="store_true", help="replace hours that already exist")
    report.add_argument("--failures", help="folder for landing folders that name no valid hour")
    folder = sub.add_parser("folder", help="report one landing folder into one output folder")
    folder.add_argument("--input", required=True, help="one hour folder, e.g. .../dateUTC=2026-03-15/hourUTC=07")
    folder.add_argument("--output", required=True)
    folder.add_argument("--format", choices=["orc", "csv"], default="orc")
    folder.add_argument("--qtime", help="hour label to use instead of the one the path names")
    folder.add_argument("--overwrite", action="store_true")
    resume = sub.add_parser("resume", help="finish a stopped multi-hour report run")
    resume.add_argument("--input", required=True)
    resume.add_argument("--output", required=True)
    resume.add_argument("--format", choices=["orc", "csv"], default="orc")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hourtally-{args.command}").getOrCreate()
    if args.command == "folder":
        jobs.run_folder_report(spark, args.input, args.output, args.format, args.qtime, args.overwrite)
        return 0
    lines = read_landed_lines(spark, args.input)
    if args.command == "report":
        jobs.run_hourly_report(
            spark,
            lines,
            args.output,
            fmt=args.format,
            rerun=args.rerun,
            failures_dir=args.failures,
        )
    else:
        done = jobs.resume_hourly_reports(spark, lines, args.output, fmt=args.format)
        print(f"wrote {len(done)} hours")
    return 0


if __name__ == "__main__":
    sys.exit(main())
