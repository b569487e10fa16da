"""Run one corpus job on <data_dir>/documents.parquet and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tachbook.llm import queries
from tachbook.session import build_session
from tachbook.workspace import scratch_space

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.simhash_groups,
        queries.secret_spans,
        queries.license_labels,
        queries.language_model_scores,
        queries.source_mix,
        queries.token_digests,
        queries.shuffled_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tachbook.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("save", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tachbook {args.job}")
    # Write the shards to a directory next to their manifest.
    options = (
        {"out_dir": f"{args.save.rstrip('/')}-shards"}
        if JOBS[args.job] is queries.shuffled_shards
        else {}
    )
    with scratch_space(spark):
        JOBS[args.job](spark, args.data_dir, **options).write.parquet(args.save)


if __name__ == "__main__":
    main()
