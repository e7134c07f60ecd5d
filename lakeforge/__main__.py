"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files lakeforge.zip lakeforge/__main__.py <group>.<job> <data_dir> <output_dir>
    python -m lakeforge curation.order_cdc_apply /data/raw /data/out/live_orders

``<group>`` is a module of ``lakeforge.jobs`` (profiling, extraction, curation, quality,
landing, streams, marketplace) and ``<job>`` one of its jobs.  Without ``<output_dir>`` the first rows
are printed instead.  A job that fails, such as a gate that blocks its batch, ends the command with
an error.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

GROUPS = ("profiling", "extraction", "curation", "quality", "landing", "streams", "marketplace")


def resolve(name: str):
    group, _, job = name.partition(".")
    if group not in GROUPS or not job:
        raise SystemExit(f"job must be <group>.<job> with group one of {', '.join(GROUPS)}")
    module = importlib.import_module(f"lakeforge.jobs.{group}")
    fn = getattr(module, job, None)
    if fn is None or job.startswith("_"):
        raise SystemExit(f"no job {job!r} in lakeforge.jobs.{group}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<group>.<job>, for example curation.order_cdc_apply")
    parser.add_argument("data_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"lakeforge {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output_dir:
        result.write.mode("errorifexists").parquet(args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
