"""``python -m bankloom.llm``: run one corpus operator on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bankloom.llm import queries
from bankloom.session import build_session

REPORTS = {
    "repeated-passages": queries.repeated_passages,
    "contamination": queries.benchmark_contamination,
    "near-copies": queries.simhash_components,
    "packing": queries.packed_pieces,
    "languages": queries.predicted_languages,
    "exact-copies": queries.exact_duplicates,
    "copied-lines": queries.texts_without_copied_blocks,
    "toxicity": queries.toxicity_scores,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m bankloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in {**REPORTS, "shards": queries.training_shard_index}.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of documents.parquet and its companion tables",
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="a new folder; that of stopped shards may be given again",
        )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "shards":
        queries.training_shard_index(spark, args.data, args.out)
    else:
        REPORTS[args.command](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    arguments = parse_arguments()
    run_command(build_session(), arguments)
