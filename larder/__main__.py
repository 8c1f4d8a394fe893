"""Run a job from the command line: ``python -m larder JOB LOCATION [--show N]``.

JOB is any job in ``larder.plans`` that needs only the store location (for example ``stock_alerts``, ``forecast_board``, ``refresh_plan``,
``post_sales``, ``import_products``, ``stock_levels_stream``). The result is written to ``--out`` as Parquet, or its
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from larder.plans import catalog_jobs, exchange_jobs, postings, replenishment, reports, stock_reports, stream_jobs, vendor_jobs

MODULES = (stock_reports, reports, replenishment, postings, catalog_jobs, exchange_jobs, stream_jobs, vendor_jobs)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = (fn.__module__ == module.__name__ and not name.startswith("_")
                        and [p.name for p in params[:2]] == ["spark", "location"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:])
                        and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))
            if runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("location", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"larder {args.job}").getOrCreate()
    result = available[args.job](spark, args.location)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
