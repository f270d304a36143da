"""Run one job from the command line.

    python -m custodia JOB ROOT [--out FOLDER] [--show N] [--who USER_ID]

JOB is a function of :mod:`custodia.plans.jobs` (``safe_avg_grades``,
``record_attendance``, ...), ROOT the folder of table exports.  The result is
shown, or written as Parquet to FOLDER.  ``--who`` runs a governed read as
that account.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from custodia.plans import jobs


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and not n.startswith("_")
                   and f.__module__ == jobs.__name__
                   and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])
    p = argparse.ArgumentParser(prog="custodia", description="Run one custodia job.")
    p.add_argument("job", choices=names)
    p.add_argument("root", help="folder holding the table exports")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--who", type=int, help="account to run a governed read as")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"custodia-{a.job}").getOrCreate()
    fn = getattr(jobs, a.job)
    governed = "who" in inspect.signature(fn).parameters
    if governed and a.who is None:
        p.error(f"{a.job} needs --who")
    kwargs = {"who": a.who} if governed else {}
    df = fn(spark, a.root, **kwargs)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
