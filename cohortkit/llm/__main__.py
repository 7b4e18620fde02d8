"""Command-line interface for the corpus tools: `python -m cohortkit.llm NAME --input FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from cohortkit.llm import queries
from cohortkit.llm.archive_files import read_archive_files
from cohortkit.llm.warc import convert_arc_files
from cohortkit.runtime.files import join_path
from cohortkit.runtime.session import build_session

REPORTS = (
    queries.language_predictions,
    queries.toxicity_severity,
    queries.secret_scan,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.repeated_passages,
    queries.chat_perspectives,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output path."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input",
        required=True,
        help="the folder with the Parquet tables, or with the ARC files",
    )
    common_parser.add_argument(
        "--output", required=True, help="a new folder to write to"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser = argparse.ArgumentParser(
        prog="cohortkit.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="NAME", required=True)
    for query in REPORTS:
        subparsers.add_parser(
            query.__name__, parents=[common_parser], help=inspect.getdoc(query)
        ).set_defaults(query=query)
    subparsers.add_parser(
        "convert_arc",
        parents=[common_parser],
        help="Convert ARC files to WARC, listing damage in _damaged.",
    )

    args = parser.parse_args(argv)
    spark = build_session(f"cohortkit {args.command}", args.master)
    if "query" in args:
        args.query(spark, args.input).write.parquet(args.output)
    else:
        corrupt_records = convert_arc_files(
            read_archive_files(spark, args.input), args.output
        )
        corrupt_records.write.parquet(join_path(args.output, "_damaged"))
    print(args.output)


if __name__ == "__main__":
    main()
