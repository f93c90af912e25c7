"""N-gram and word co-occurrence counts within lines of text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_case, split_words
from tallyhouse.operators.aggregates import count_by_key, summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.sizing import estimate_text_task_count
from tallyhouse.operators.text import split_lines
from tallyhouse.scratch import materialize
from tallyhouse.settings import use_min_shuffle_partitions


def phrase_counts(
    text_files: DataFrame, max_words: int = 3, min_count: int = 2
) -> DataFrame:
    """Count lowercased n-grams of 2 to ``max_words`` words that occur at least ``min_count`` times.

    N-grams do not cross line boundaries.
    """
    with _lines_in_small_tasks(text_files) as lines:
        contexts = _words_with_neighbours(lines, before=0, after=max_words - 1)
        ngram_exprs = {
            size: " || ' ' || ".join(contexts.columns[:size])
            for size in range(2, max_words + 1)
        }
        stack_args = ", ".join(f"{expr}, {size}" for size, expr in ngram_exprs.items())
        occurrences = contexts.selectExpr(
            f"stack({len(ngram_exprs)}, {stack_args}) AS (phrase, n_words)"
        )
        counts = count_by_key(
            occurrences.filter("phrase IS NOT NULL"), "phrase", "n_words"
        )
        return materialize(counts.filter(f"n >= {min_count:d}"), "phrases")


def cooccurrence(
    text_files: DataFrame, max_distance: int = 3, min_count: int = 5
) -> DataFrame:
    """Return pairs of distinct lowercased words that co-occur at least ``min_count`` times, with their PMI.

    Two words co-occur when they are at most ``max_distance`` positions apart in a line. Pointwise mutual
    information (PMI) is the log ratio of a pair's observed count to the count expected from its marginals.

    Pair counts, marginals and the total come from one aggregation, so the long tail of rare pairs is never
    materialized.
    """
    pair_total = Observation()
    with _lines_in_small_tasks(text_files) as lines:
        counts = summarize(
            _emit_cooccurrences(lines, max_distance), ["word_a", "word_b"], n="sum(n)"
        )
        counts = counts.observe(
            pair_total, F.expr("coalesce(sum(nvl2(word_b, n, 0)), 0) AS n")
        )
        frequent = materialize(counts.filter(f"n >= {min_count:d}"), "word-meetings")

    pairs = frequent.filter("word_b IS NOT NULL")
    marginals = frequent.filter("word_b IS NULL").drop("word_b")
    for side in "ab":
        pairs = balanced_join(
            pairs,
            marginals.toDF(f"word_{side}", f"n_{side}"),
            [f"word_{side}"],
            "inner",
        )
    return pairs.selectExpr(
        "word_a",
        "word_b",
        "n",
        f"ln(2D * {pair_total.get['n']} * n / (1D * n_a * n_b)) AS pmi",
    )


@contextmanager
def _lines_in_small_tasks(text_files: DataFrame) -> Iterator[DataFrame]:
    """Yield ``line`` rows repartitioned for the input size. The aggregation must run inside the ``with`` block.

    Most n-grams and pairs occur once, so a task counting them needs about 30 times its input size in memory. The
    partition count therefore scales with the input on both the map and reduce sides of the shuffle. Repartitioning
    by phrase would also size the reduce side, but would send every occurrence of a common phrase to one task
    without map-side aggregation.
    """
    n_partitions = estimate_text_task_count(text_files, "body")
    with use_min_shuffle_partitions(text_files.sparkSession, n_partitions):
        yield split_lines(text_files.select("body"), "body").select("line").repartition(
            n_partitions
        )


def _emit_cooccurrences(lines: DataFrame, max_distance: int) -> DataFrame:
    """Emit (word_a, word_b, 1) for each co-occurrence and (word, null, co-occurrence count) for each token."""
    contexts = _words_with_neighbours(lines, before=max_distance, after=max_distance)
    following_columns = contexts.columns[max_distance + 1 :]
    pair_exprs = [
        f"least(word, {other}), greatest(word, {other}), if(word != {other}, 1, 0)"
        for other in following_columns
    ]
    marginal_expr = " + ".join(
        f"if(word != {other}, 1, 0)" for other in contexts.columns if other != "word"
    )
    row_exprs = [*pair_exprs, f"word, NULL, {marginal_expr}"]
    return contexts.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (word_a, word_b, n)"
    ).filter("n > 0")


def _words_with_neighbours(lines: DataFrame, before: int, after: int) -> DataFrame:
    """Return one row per lowercased ``word``, with columns for the preceding and following words in text order.

    Neighbours beyond the line boundaries are null. Zipping the token array with shifted copies of itself takes
    linear time and avoids a window function.
    """
    tokenized = lines.selectExpr(f"{split_words(lower_case('line'))} AS words")
    shifted = {
        **{
            f"before{offset}": f"concat(array_repeat(string(NULL), {offset}), words)"
            for offset in range(before, 0, -1)
        },
        "word": "words",
        **{
            f"after{offset}": f"slice(words, {offset + 1}, size(words))"
            for offset in range(1, after + 1)
        },
    }
    zipped = tokenized.selectExpr(
        f"inline(arrays_zip({', '.join(shifted.values())})) AS ({', '.join(shifted)})"
    )
    return zipped.filter("word IS NOT NULL")
