"""Run a corpus job from the command line: `python -m peerloom.llm JOB FOLDER [--output PATH]`."""

import argparse
from collections.abc import Sequence

from peerloom.llm import jobs
from peerloom.session import build_session

_JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.personal_data_spans,
    jobs.secret_spans,
    jobs.spelling_variants,
    jobs.texts_without_boilerplate,
    jobs.near_duplicates,
    jobs.similar_pairs,
    jobs.benchmark_leaks,
    jobs.section_token_counts,
    jobs.packed_pieces,
    jobs.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument("folder", help="the folder of the input tables")
        job_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
