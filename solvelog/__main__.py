"""Run one named job: python -m solvelog <job> <data_dir> [<output folder>].

Without an output folder every row is printed as a line of JSON; with one the result is written there
as Parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from solvelog.jobs import all_jobs
from solvelog.session import local_session


def main(argv: list[str]) -> int:
    jobs = all_jobs()
    if len(argv) < 2 or argv[0] not in jobs:
        print(__doc__.strip())
        print("jobs:", ", ".join(sorted(jobs)))
        return 2
    spark = SparkSession.getActiveSession() or local_session()
    result = jobs[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        for row in result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
            print(row[0])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
