"""Text analysis queries on ``text_files`` and ``documents``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs.exports import export_index
from tallyhouse.jobs.word_count import (
    merge_monthly_counts,
    run_word_count,
    store_monthly_counts,
)
from tallyhouse.operators import text
from tallyhouse.plans import phrases, search, vocabulary, word_counts
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.text import read_counts
from tallyhouse.sources.archive import restore_lines, restore_texts
from tallyhouse.sources.skip_files import (
    STANDARD_SKIP_FILE,
    read_archived_patterns,
    read_archived_skip_lines,
    read_pattern_steps,
)
from tallyhouse.sources.tables import read_table, read_tables, read_texts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a case-sensitive word count on the text files, writing sorted, tab-separated output."""
    return _run_word_count(spark, data_dir, case_sensitive=True)


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a case-insensitive, file-based word count after removing the standard skip patterns."""
    skip_lines = read_archived_skip_lines(spark, data_dir, STANDARD_SKIP_FILE)
    return _run_word_count(spark, data_dir, skip_lines, case_sensitive=False)


def word_count_all_skip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a case-sensitive, file-based word count after removing the patterns listed in all skip files."""
    skip_lines = read_archived_skip_lines(spark, data_dir)
    return _run_word_count(spark, data_dir, skip_lines, case_sensitive=True)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts per arrival month, then merge them into overall totals."""
    counts_path = new_scratch_path(spark, "monthly-counts")
    store_monthly_counts(read_texts(spark, data_dir), counts_path)
    return merge_monthly_counts(spark, counts_path)


def load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the skip patterns in order, deduplicated, with the position of each pattern's first occurrence."""
    return read_pattern_steps(
        spark,
        restore_lines(
            read_archived_skip_lines(spark, data_dir), new_scratch_path(spark, "skip")
        ),
    )


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every text file into numbered lines, regardless of line ending style."""
    texts = read_table(spark, data_dir, "text_files").select("file_id", "body")
    return text.split_lines(texts, "body").withColumnRenamed("line", "line_text")


def clean_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line after lowercasing and after removing the standard skip patterns."""
    patterns = read_archived_patterns(spark, data_dir, STANDARD_SKIP_FILE)
    return word_counts.clean_lines(read_texts(spark, data_dir), patterns)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text files, returning each word with its position in the file."""
    return text.tokenize(
        read_table(spark, data_dir, "text_files").select("file_id", "body"), "body"
    )


def count_input_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each folder's files, lines and words, before and after the standard cleaning."""
    patterns = read_archived_patterns(spark, data_dir, STANDARD_SKIP_FILE)
    return word_counts.compute_input_counters(read_texts(spark, data_dir), patterns)


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and document frequency per source."""
    documents = read_texts(spark, data_dir, "documents")
    return word_counts.count_words_and_texts(
        documents, "text", ["source"], n_texts="n_docs"
    )


def skip_pattern_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each standard skip pattern removes, to find unused or overly broad patterns."""
    patterns = read_archived_patterns(spark, data_dir, STANDARD_SKIP_FILE)
    return word_counts.measure_pattern_impact(read_texts(spark, data_dir), patterns)


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per folder after removing all skip patterns."""
    return vocabulary.find_top_words_per_folder(
        read_texts(spark, data_dir), read_archived_patterns(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency and compute cumulative corpus coverage."""
    return vocabulary.compute_coverage(read_texts(spark, data_dir))


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the case variants that a case-insensitive count merges."""
    return vocabulary.find_case_variants(read_texts(spark, data_dir))


def monthly_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words with the largest increase in frequency for each month."""
    return vocabulary.compute_monthly_trends(read_texts(spark, data_dir))


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring bigrams and trigrams."""
    return phrases.phrase_counts(read_texts(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby words and compare their co-occurrence frequency with that expected by chance."""
    return phrases.cooccurrence(read_texts(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export an inverted index mapping each word to the files that contain it."""
    return export_index(read_texts(spark, data_dir), new_scratch_path(spark, "index"))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each document."""
    return search.extract_keywords(read_texts(spark, data_dir, "documents"))


def product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each product number in the text files and add the product's net quantity."""
    products, order_lines = read_tables(spark, data_dir, "products", "order_details")
    return search.count_product_mentions(
        read_texts(spark, data_dir), products, order_lines
    )


def _run_word_count(
    spark: SparkSession, data_dir: str, *skip_files: DataFrame, case_sensitive: bool
) -> DataFrame:
    input_path, *skip_paths = run_concurrently(
        spark,
        partial(
            restore_texts, read_texts(spark, data_dir), new_scratch_path(spark, "texts")
        ),
        *(
            partial(restore_lines, skip_lines, new_scratch_path(spark, "skip"))
            for skip_lines in skip_files
        ),
    )
    output_path = new_scratch_path(spark, "counts")
    run_word_count(spark, input_path, output_path, case_sensitive, skip_paths)
    return read_counts(spark, output_path)
