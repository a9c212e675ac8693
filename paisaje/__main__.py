"""Run one job from the command line.

    python -m paisaje plans.reports:quadrant_report /data/paises --output /data/out/cuadrantes
    python -m paisaje plans.documents:continent_category_medians /data/paises --show 20

The job is ``<module under paisaje>:<function>``; it receives the session and
the source folder.  With ``--output`` the result is written as Parquet
(``--mode`` overwrite by default), otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from paisaje.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m paisaje", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function under the paisaje package, e.g. plans.reports:notable_report")
    parser.add_argument("source_dir", help="folder holding one Parquet dataset per source table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master (defaults to the cluster's configuration)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"paisaje.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.source_dir)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
