"""Command-line interface for the file-based jobs: ``python -m rankmargin --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rankmargin.jobs.compaction import compact_files
from rankmargin.jobs.factorize_files import (
    complete_ratings,
    svd_error,
    train_dsgd,
    train_sgd,
)
from rankmargin.jobs.svm_files import train_svm, train_svm_directly
from rankmargin.jobs.versioned_files import find_rate, update_svd
from rankmargin.session import create_session_builder

JOBS = {
    "compact": compact_files,
    "complete": complete_ratings,
    "dsgd": train_dsgd,
    "rate-search": find_rate,
    "sgd": train_sgd,
    "svd": svd_error,
    "svd-update": update_svd,
    "svm": train_svm,
    "svm-direct": train_svm_directly,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="rankmargin", description="Fit a model to text files."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("input_folder", help="a text file, or a folder of them")
        subparser.add_argument("output", help="a new folder for the results")
        for param in inspect.signature(job, eval_str=True).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                arg_type, *_ = get_args(param.annotation) or [param.annotation]
                arg_kwargs = (
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                )
                default = (
                    "chosen from the data" if param.default is None else param.default
                )
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help=f"default: {default}",
                    **arg_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankmargin").setLevel(logging.INFO)
    spark = spark or create_session_builder(f"rankmargin {job_name}").getOrCreate()
    result = JOBS[job_name](spark, **args)
    report_df = result if isinstance(result, DataFrame) else result.history
    report_df.show(1000, truncate=False)


if __name__ == "__main__":
    main()
