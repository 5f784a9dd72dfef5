"""Run one corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tideline.llm import jobs
from tideline.runtime.scratch import write_and_count
from tideline.runtime.session import build_session

JOBS = (
    jobs.near_duplicate_classes,
    jobs.toxicity_scores,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.token_round_trip,
    jobs.secret_spans,
    jobs.embedding_neighbours,
    jobs.page_texts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.benchmark_search,
    jobs.looping_text,
    jobs.fingerprint_classes,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m tideline.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    result = jobs_by_name[args.job](build_session(args.job), args.data_dir)
    print(f"{write_and_count(result, args.output)} rows written to {args.output}")


if __name__ == "__main__":
    main()
