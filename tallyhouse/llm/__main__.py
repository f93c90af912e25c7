"""``python -m tallyhouse.llm``: apply one operator to the documents in a data directory and write the result."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse import paths
from tallyhouse.errors import JobError
from tallyhouse.llm import queries
from tallyhouse.scratch import clear_scratch

_OPERATORS = {
    "exact-dedup": queries.exact_dedup,
    "near-dedup": queries.jaccard_join,
    "line-dedup": queries.line_dedup,
    "contamination": queries.benchmark_contamination,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "licenses": queries.license_scan,
    "pseudonyms": queries.pii_pseudonyms,
    "sentencepiece": queries.sentencepiece_ids,
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the operator and its input and output directories. Exit with status 2 on invalid arguments."""
    parser = ArgumentParser(
        prog="tallyhouse.llm",
        description="Apply one operator to all documents of a data folder.",
    )
    commands = parser.add_subparsers(dest="command", metavar="operator", required=True)
    for name, query in _OPERATORS.items():
        description = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(query=query)
        command.add_argument(
            "data",
            help="a folder with the Parquet tables documents, labels and benchmark",
        )
        command.add_argument("output", help="a folder that does not exist yet")
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run the operator and write its result as Parquet.

    Raises:
        JobError: The output already exists, or pseudonymization is requested without a secret.
    """
    if options.query is queries.pii_pseudonyms and not spark.conf.get(
        queries.PSEUDONYM_SECRET, None
    ):
        raise JobError(
            f"set {queries.PSEUDONYM_SECRET}, or anyone could undo the pseudonyms"
        )
    paths.check_output_absent(spark, options.output)
    options.query(spark, options.data).write.parquet(options.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator in its own Spark session, and remove its scratch tables afterwards."""
    options = parse_arguments(argv)
    with SparkSession.builder.appName(
        f"tallyhouse {options.command}"
    ).getOrCreate() as spark:
        try:
            execute(spark, options)
        except JobError as error:
            sys.exit(str(error))
        finally:
            clear_scratch(spark)


if __name__ == "__main__":
    main()
