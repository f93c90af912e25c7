"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse import paths
from tallyhouse.errors import JobError
from tallyhouse.jobs import exports, loads, merges
from tallyhouse.jobs.sales_report import run_sales_report, run_subcategory_report
from tallyhouse.jobs.word_count import (
    merge_monthly_counts,
    run_word_count,
    store_monthly_counts,
)
from tallyhouse.queries.registry import discover_queries
from tallyhouse.scratch import clear_scratch
from tallyhouse.sinks.text import write_counts
from tallyhouse.sources.bad_lines import (
    BadLineHandler,
    fail_on_bad_lines,
    quarantine_to,
    skip_bad_lines,
)
from tallyhouse.sources.lines import read_lines
from tallyhouse.streaming.records import (
    CurrentProductsStream,
    DistinctOrderRowsStream,
    ReturnMatchStream,
)
from tallyhouse.streaming.sales import ProductSalesStream, WeeklySalesStream
from tallyhouse.streaming.words import DailyWordCountStream, WordCountStream

logger = logging.getLogger(__name__)

_LOADS = {"orders": loads.load_orders, "products": loads.load_products}

# Maps each table kind to its (initialize, merge) functions.
_MERGES = {
    "order-lines": (merges.open_order_lines, merges.merge_order_feed),
    "catalog": (merges.open_catalog, merges.merge_product_feed),
    "totals": (merges.open_totals, merges.add_order_files),
}

_EXPORTS = {
    "sorted-lines": exports.export_sorted_lines,
    "monthly-sales": exports.export_monthly_sales,
    "product-history": exports.export_product_history,
    "monthly-counts": store_monthly_counts,
    "index": exports.export_index,
    "vocabulary-summaries": exports.export_vocabulary_summaries,
    "word-summary": exports.export_word_summary,
}

_STREAMS = {
    "word-count": WordCountStream,
    "daily-word-counts": DailyWordCountStream,
    "distinct-order-rows": DistinctOrderRowsStream,
    "current-products": CurrentProductsStream,
    "matched-returns": ReturnMatchStream,
}
_STREAMS_WITH_CATALOG = {
    "product-sales": ProductSalesStream,
    "weekly-sales": WeeklySalesStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own SparkSession, then clean up its scratch tables."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"tallyhouse {options.command}"
    ).getOrCreate() as spark:
        try:
            return execute(spark, options)
        finally:
            clear_scratch(spark)


def execute(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command and return its exit status."""
    try:
        options.run(spark, options)
    except (JobError, PySparkException) as error:
        logger.error("%s failed: %s", options.command, error)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. Print the usage and exit if they are invalid."""
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Word counts and product sales reports on PySpark.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, add_args, handler in (
        ("word-count", _add_word_count_args, _run_word_count),
        ("sales-report", _add_sales_report_args, _run_sales_report),
        ("load", _add_load_args, _run_load),
        ("open", _add_open_args, _run_open),
        ("merge", _add_merge_args, _run_merge),
        ("export", _add_export_args, _run_export),
        ("merge-counts", _add_merge_counts_args, _run_merge_counts),
        ("stream", _add_stream_args, _run_stream),
        ("query", _add_query_args, _run_query),
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        add_args(command)
    return parser.parse_args(argv)


def _add_word_count_args(command: ArgumentParser) -> None:
    command.add_argument("input", help="a text file, a folder or a glob pattern")
    command.add_argument("output", help="a folder that does not exist yet")
    command.add_argument(
        "--ignore-case", action="store_true", help="lower-case the lines first"
    )
    command.add_argument(
        "--skip",
        action="append",
        default=[],
        metavar="PATH",
        help="regular expressions to delete; may be repeated",
    )
    _add_max_files_arg(command)


def _run_word_count(spark: SparkSession, options: Namespace) -> None:
    """Count the words of text files into sorted word-tab-count files."""
    case_sensitive = not options.ignore_case
    input_words = run_word_count(
        spark,
        options.input,
        options.output,
        case_sensitive,
        options.skip,
        options.max_files,
    )
    print(f"input words: {input_words}")


def _add_sales_report_args(command: ArgumentParser) -> None:
    command.add_argument("orders", help="tab-separated order files")
    command.add_argument("products", help="tab-separated product files")
    command.add_argument(
        "output", help="the report's folder; an earlier report in it is replaced"
    )
    command.add_argument(
        "--subcategories",
        metavar="PATH",
        help="add the names from this tab-separated file",
    )
    command.add_argument(
        "--on-missing",
        choices=("fail", "warn", "ignore"),
        default="fail",
        help="what an unlisted subcategory does",
    )
    _add_max_files_arg(command)
    _add_bad_line_args(command)


def _run_sales_report(spark: SparkSession, options: Namespace) -> None:
    """Report net quantity and amount per product."""
    feed_paths = [
        path
        for path in (options.orders, options.products, options.subcategories)
        if path is not None
    ]
    on_bad_lines = _build_bad_line_handler(spark, options, *feed_paths, options.output)
    if options.subcategories is None:
        run_sales_report(
            spark, *feed_paths, options.output, on_bad_lines, options.max_files
        )
    else:
        run_subcategory_report(
            spark,
            *feed_paths,
            options.output,
            on_bad_lines,
            options.on_missing,
            options.max_files,
        )


def _add_load_args(command: ArgumentParser) -> None:
    command.add_argument("kind", choices=_LOADS)
    command.add_argument("feed", help="tab-separated files")
    command.add_argument("table", help="the Parquet table to add them to")
    _add_bad_line_args(command)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Validate raw files and add them to a typed table, none of them twice."""
    on_bad_lines = _build_bad_line_handler(spark, options, options.feed, options.table)
    _LOADS[options.kind](spark, options.feed, options.table, on_bad_lines)


def _add_open_args(command: ArgumentParser) -> None:
    command.add_argument("kind", choices=_MERGES)
    command.add_argument(
        "history", help="a Parquet table of loaded order lines or products"
    )
    command.add_argument("table", help="the folder of the new table")


def _run_open(spark: SparkSession, options: Namespace) -> None:
    """Start a table of current order lines, products or totals from loaded history."""
    init_table, _ = _MERGES[options.kind]
    init_table(spark.read.parquet(options.history), options.table)


def _add_merge_args(command: ArgumentParser) -> None:
    command.add_argument("kind", choices=_MERGES)
    command.add_argument("feed", help="tab-separated files")
    command.add_argument("table", help="the folder of the table")
    _add_bad_line_args(command)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Bring a table of current order lines, products or totals up to date with raw files."""
    paths.check_no_input_overlap(spark, options.table, [options.feed])
    on_bad_lines = _build_bad_line_handler(spark, options, options.feed, options.table)
    _, merge = _MERGES[options.kind]
    merge(read_lines(spark, options.feed), options.table, on_bad_lines)


def _add_export_args(command: ArgumentParser) -> None:
    command.add_argument("kind", choices=_EXPORTS)
    command.add_argument(
        "table",
        help="Parquet: order lines for the first two kinds, then products, else texts",
    )
    command.add_argument(
        "output",
        help="a new folder; the monthly kinds also take that of an earlier run",
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Store a table's sorted rows, monthly figures, history, index or sketches for later use."""
    paths.check_no_input_overlap(spark, options.output, [options.table])
    _EXPORTS[options.kind](spark.read.parquet(options.table), options.output)


def _add_merge_counts_args(command: ArgumentParser) -> None:
    command.add_argument("store", help="the output of 'export monthly-counts'")
    command.add_argument("output", help="a folder that does not exist yet")


def _run_merge_counts(spark: SparkSession, options: Namespace) -> None:
    """Add up stored monthly counts into sorted word-tab-count files, without reading any text."""
    input_words = write_counts(
        merge_monthly_counts(spark, options.store), options.output
    )
    print(f"input words: {input_words}")


def _add_stream_args(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(dest="job", metavar="job", required=True)
    for name, job_type in (_STREAMS | _STREAMS_WITH_CATALOG).items():
        parser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job_type),
            description=_get_doc_summary(job_type),
        )
        parser.set_defaults(job_type=job_type, products=None)
        parser.add_argument("landing", help="the folder in which files arrive")
        parser.add_argument(
            "output", help="the folder of the job's tables and checkpoints"
        )
        parser.add_argument(
            "--interval",
            help="keep running, and look for files this often, such as '1 minute'",
        )
        parser.add_argument(
            "--max-files-per-batch",
            type=_positive_int,
            metavar="N",
            help="cut a backlog into batches",
        )
        if name in _STREAMS_WITH_CATALOG:
            parser.add_argument(
                "--products",
                required=True,
                metavar="TABLE",
                help="the catalogue in Parquet",
            )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Work off the files that have arrived in a folder since the job last ran."""
    catalog_kwargs = (
        {}
        if options.products is None
        else {"products": spark.read.parquet(options.products)}
    )
    job_paths = (options.landing, options.output)
    options.job_type(
        spark,
        *job_paths,
        options.interval,
        options.max_files_per_batch,
        **catalog_kwargs,
    ).run()


def _add_query_args(command: ArgumentParser) -> None:
    queries = discover_queries()
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_doc_summary(query)}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("data_dir", help="a folder of Parquet tables")
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows here as Parquet instead of showing some",
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(options.output)


def _add_max_files_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--max-files",
        type=_positive_int,
        metavar="N",
        help="write at most this many files",
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


def _add_bad_line_args(command: ArgumentParser) -> None:
    group = command.add_argument_group(
        "bad lines fail the job, unless"
    ).add_mutually_exclusive_group()
    group.add_argument(
        "--quarantine", metavar="TABLE", help="they go to this Parquet table"
    )
    group.add_argument(
        "--skip-bad-lines", action="store_true", help="they are left out"
    )


def _build_bad_line_handler(
    spark: SparkSession, options: Namespace, *job_paths: str
) -> BadLineHandler:
    if options.quarantine is None:
        return skip_bad_lines if options.skip_bad_lines else fail_on_bad_lines
    paths.check_no_input_overlap(spark, options.quarantine, job_paths)
    return quarantine_to(options.quarantine)


def _get_doc_summary(obj: object) -> str:
    return (obj.__doc__ or "").partition("\n")[0]
