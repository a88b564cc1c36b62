"""Run one job from the command line.

    python -m quipu --list
    python -m quipu credit.age_by_education /data/tables --show 20
    python -m quipu store.monthly /data/tables --save quipu_retail.mensual

The job is ``quipu.plans.<module>.<function>``, called with the session and the
folder of input tables.  The session comes from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``); it must have
``spark.checkpoint.dir`` set to a folder every executor can reach.  From a
``spark-submit`` driver script, ship the package with ``--py-files`` and call
``quipu.__main__.main([...])``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from quipu.sources.catalog import save_table


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"give the job as <module>.<function>, not {job!r}")
    module = importlib.import_module(f"quipu.plans.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"quipu.plans.{module_name} has no job {function_name!r}") from None


PLAN_MODULES = [
    "credit", "credit_clean", "credit_history", "credit_model", "sales", "sales_repair", "store", "loans", "loan_streams", "orders", "order_patterns", "backlog", "reports", "source_db", "files"
]


def list_jobs() -> list[tuple[str, str]]:
    """Every ``(module.function, first line of its description)`` taking ``(spark, data_dir)``."""
    jobs = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"quipu.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]:
                continue
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            jobs.append((f"{module_name}.{name}", summary))
    return sorted(jobs)


def main(argv: list[str] | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        try:
            for job, summary in list_jobs():
                print(f"{job:45s} {summary}")
        except BrokenPipeError:
            # The reader stopped early (as ``| head`` does); nothing is wrong.
            sys.stdout = None
        return 0
    parser = argparse.ArgumentParser(prog="python -m quipu", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> under quipu.plans (see --list)")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    parser.add_argument("--save", metavar="TABLE", help="save the result as this catalog table")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"quipu {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.save:
        save_table(result, args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
