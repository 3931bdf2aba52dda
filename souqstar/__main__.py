"""Command line: ``python -m souqstar <command> ...`` (or via spark-submit).

Commands:

* ``load EXTRACTS SOURCE``: load the twelve ``<table>.psv`` extracts into
  typed tables under SOURCE (quarantine, refund repair, integrity report).
* ``reload-returns EXTRACT SOURCE``: replace only the returns table.
* ``build SOURCE WAREHOUSE``: build, check and publish the star.
* ``quality SOURCE RESULTS``: write the data-quality report; ``--fail-on``
  names checks that stop the run when they find violations.
* ``analysis SOURCE RESULTS``: store the KPI summary row.
* ``nightly EXTRACTS ROOT``: load, build and analysis in order under ROOT; a
  stopped run goes on from the stage that did not finish.
* ``report NAME SOURCE OUT``: write any report job (``sales_by_date``,
  ``seller_scorecard``, ...) as Parquet under OUT.

The shared work folder comes from ``spark.checkpoint.dir``; ``--work`` sets
it when the session does not already have one.
"""

from __future__ import annotations

import argparse
import sys

from souqstar.plans import approximate, models, nightly, operations, quality, reports, sales, warehouse
from souqstar.session import build_session
from souqstar.sources.load import reload_returns, source_load
from souqstar.sources.tables import SourceTables, replace_table

REPORT_MODULES = (sales, reports, operations, quality, approximate, models, warehouse)


def _report_job(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="souqstar")
    parser.add_argument("--master", default=None, help="Spark master (left to spark-submit when omitted)")
    parser.add_argument("--work", default=None, help="shared work folder if spark.checkpoint.dir is unset")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load")
    p.add_argument("extracts")
    p.add_argument("source")
    p.add_argument("--fill", default="0.00")
    p = sub.add_parser("reload-returns")
    p.add_argument("extract")
    p.add_argument("source")
    p.add_argument("--fill", default="0.00")
    p = sub.add_parser("build")
    p.add_argument("source")
    p.add_argument("warehouse")
    p = sub.add_parser("quality")
    p.add_argument("source")
    p.add_argument("results")
    p.add_argument("--fail-on", nargs="*", default=[])
    p = sub.add_parser("analysis")
    p.add_argument("source")
    p.add_argument("results")
    p = sub.add_parser("nightly")
    p.add_argument("extracts")
    p.add_argument("root")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("source")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.work and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.work)
        spark.sparkContext.setCheckpointDir(args.work)

    if args.command == "load":
        source_load(spark, args.extracts, args.source, fill=args.fill).show(truncate=False)
    elif args.command == "reload-returns":
        reload_returns(spark, args.extract, args.source, fill=args.fill).show()
    elif args.command == "build":
        warehouse.build_warehouse(spark, args.source, args.warehouse).show()
    elif args.command == "quality":
        quality.publish_quality_report(SourceTables(spark, args.source), args.results, tuple(args.fail_on)).show(
            200, truncate=False
        )
    elif args.command == "analysis":
        operations.analysis_run(spark, args.source, args.results).show()
    elif args.command == "nightly":
        nightly.nightly_run(spark, args.extracts, args.root).show(100, truncate=False)
    elif args.command == "report":
        replace_table(_report_job(args.name)(spark, args.source), args.out, args.name)
    return 0


if __name__ == "__main__":
    sys.exit(main())
