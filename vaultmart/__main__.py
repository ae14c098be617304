"""Run one job from the command line: ``python -m vaultmart JOB DATA_DIR [OUT_DIR]``.

Prints the first rows of the result, or writes it as Parquet to OUT_DIR.
"""

from __future__ import annotations

import sys

from vaultmart.plans import jobs
from vaultmart.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        names = sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))
        print("usage: python -m vaultmart JOB DATA_DIR [OUT_DIR]\njobs: " + ", ".join(names))
        return 2
    job = getattr(jobs, f"{argv[0]}_job")
    spark = build_session()
    df = job(spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
