"""Command line: run one named job over a folder of landed tables.

    python -m offerflow JOB DATA_DIR [--run-date YYYY-MM-DD] [--out PATH] [--format parquet|csv|json|show]

Without ``--out`` the first rows are printed. Daily jobs default to the
latest collection day with landed offers. Collecting jobs also need
``--transport MODULE:FUNCTION``, the function that calls the provider. Jobs that
load a database need its JDBC ``--url``; the password is read from the variable
OFFERFLOW_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os

from offerflow import jobs
from offerflow.config import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, then print or write its result."""
    ap = argparse.ArgumentParser(prog="offerflow", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=job_names())
    ap.add_argument("data_dir")
    ap.add_argument("--run-date")
    ap.add_argument("--out")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "show"])
    ap.add_argument("--master")
    ap.add_argument("--transport", metavar="MODULE:FUNCTION")
    ap.add_argument("--url")
    ap.add_argument("--user")
    ap.add_argument("--driver")
    args = ap.parse_args(argv)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if "transport" in inspect.signature(fn).parameters:
        if not args.transport or ":" not in args.transport:
            ap.error(f"{args.job} needs --transport MODULE:FUNCTION")
        module, function = args.transport.split(":")
        kwargs["transport"] = getattr(importlib.import_module(module), function)
    if "url" in inspect.signature(fn).parameters:
        if not args.url:
            ap.error(f"{args.job} needs --url")
        kwargs.update(url=args.url, user=args.user, driver=args.driver, password=os.environ.get("OFFERFLOW_DB_PASSWORD"))
    spark = build_session(args.master)
    if args.run_date and "run_date" in inspect.signature(fn).parameters:
        kwargs["run_date"] = args.run_date
    df = fn(spark, args.data_dir, **kwargs)
    if args.out and args.format != "show":
        w = df.write.mode("overwrite")
        getattr(w.option("header", "true") if args.format == "csv" else w, args.format)(args.out)
    else:
        df.show(50, truncate=80)


if __name__ == "__main__":
    main()
