"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined by hash to its occurrences in the templates. Each match votes for a diagonal:
its position in the document minus its position in the template. A verbatim copy puts all its votes on one diagonal.
An inserted or deleted word shifts subsequent votes to an adjacent diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import ascii_lower, select_keyed_texts
from tallyhouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize

# Matches runs of digits, a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Shorter templates must match exactly, because a single word, such as the version, can indicate a different license.
_MIN_FUZZY_MATCH_WORDS = 12

_DIAGONAL_WINDOW = "OVER (PARTITION BY doc_key, template ORDER BY diagonal)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
    ngram_size: int = 3,
    max_drift: int = 5,
    min_score: float = 0.7,
) -> DataFrame:
    """Find document spans that match ``templates``, ignoring ASCII punctuation and case.

    All verbatim matches are found, including overlapping ones. A null or empty text has no words and no spans.
    Duplicate rows get the same spans.

    Args:
        templates: (label, text) pairs. Each text must have at least ``ngram_size`` words.
        max_drift: Maximum gap between merged diagonals, i.e. how many consecutive words may be inserted or deleted.
        min_score: Minimum score for a non-verbatim span.

    Returns:
        One row per input row: doc_id, n_words and spans, an array of (first_word, last_word, label, template_no,
        verbatim, score) in text order. Word and template indices are zero-based. The score is the number of words that
        match in order, divided by the length of the span or the template, whichever is longer.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    joined = balanced_join(
        _explode_ngrams(select_keyed_texts(docs), ngram_size),
        template_ngrams,
        ["gram_hash"],
        "left",
    )
    # Keep each row's first n-gram as a placeholder for the row, so the texts are scanned only once.
    votes = joined.filter("template IS NOT NULL OR place = 0").selectExpr(
        "doc_key",
        "n_words",
        "place = 0 AND coalesce(is_first_of_hash, true) AS stands_for_row",
        "template",
        "place",
        "template_place",
        "gram = template_gram AS words_agree",
    )
    votes = materialize(votes, "license-votes")
    diagonals = _group_votes_by_diagonal(
        votes.filter("template IS NOT NULL"), ngram_size
    )
    spans = _verify_spans(
        _merge_adjacent_diagonals(diagonals, max_drift), ngram_size
    ).filter(F.col("span.score") >= min_score)
    spans_by_doc = materialize(
        summarize(spans, ["doc_key"], spans="sort_array(collect_list(span))"),
        "license-spans",
    )
    doc_rows = votes.filter("stands_for_row").select("doc_key", "n_words")
    return balanced_join(doc_rows, spans_by_doc, ["doc_key"], "left").selectExpr(
        "doc_key.doc_id", "n_words", "coalesce(spans, array()) AS spans"
    )


def _explode_ngrams(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``text`` into (n_words, place, gram, gram_hash) rows. A text with too few words yields one null gram."""
    other_cols = [name for name in texts.columns if name != "text"]
    words = F.regexp_extract_all(F.expr(ascii_lower("text")), F.lit(_WORD), 0)
    ngram_count = f"greatest(size(words) - {ngram_size - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {offset + 1}, {ngram_count})" for offset in range(ngram_size)
    )
    tokenized = texts.select(*other_cols, words.alias("words")).selectExpr(
        "*", "bigint(size(words)) AS n_words"
    )
    ngrams = tokenized.selectExpr(
        *other_cols,
        "n_words",
        f"posexplode_outer(arrays_zip({slices})) AS (place, gram)",
    )
    return ngrams.withColumns(
        {"place": F.expr("coalesce(place, 0)"), "gram_hash": F.xxhash64("gram")}
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], ngram_size: int
) -> DataFrame:
    if not templates or any(
        len(re.findall(_WORD, text.lower())) < ngram_size for _, text in templates
    ):
        raise ValueError(f"a scan needs templates, each of at least {ngram_size} words")

    def to_struct(index: int, label: str, text: str) -> Column:
        return F.struct(
            F.lit(index).alias("number"),
            F.lit(label).alias("label"),
            F.lit(text).alias("text"),
        )

    structs = F.array(
        *(to_struct(index, *template) for index, template in enumerate(templates))
    )
    ngrams = _explode_ngrams(
        spark.range(1, numPartitions=1).select(F.inline(structs)), ngram_size
    ).selectExpr(
        "gram_hash",
        "gram AS template_gram",
        "place AS template_place",
        "struct(number, label, n_words) AS template",
        "row_number() OVER (PARTITION BY gram_hash ORDER BY number, place) = 1 AS is_first_of_hash",
    )
    return materialize(ngrams, "license-templates")


def _group_votes_by_diagonal(votes: DataFrame, ngram_size: int) -> DataFrame:
    """Group votes by diagonal, discarding hash collisions. A diagonal matching every template n-gram is verbatim."""
    diagonals = summarize(
        votes.selectExpr("*", "place - template_place AS diagonal"),
        ["doc_key", "template", "diagonal"],
        votes="collect_set(struct(place, template_place)) FILTER (WHERE words_agree)",
    )
    flagged = diagonals.selectExpr(
        "*", f"size(votes) = template.n_words - {ngram_size - 1} AS verbatim"
    )
    return flagged.filter(
        f"verbatim OR (size(votes) > 0 AND template.n_words >= {_MIN_FUZZY_MATCH_WORDS})"
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge adjacent diagonals into bands, with votes in text order. Verbatim diagonals are never merged."""
    same_band = f"diagonal - lag(diagonal) {_DIAGONAL_WINDOW} <= {max_drift:d} AND NOT lag(verbatim) {_DIAGONAL_WINDOW}"
    flagged = diagonals.selectExpr(
        "*", f"verbatim OR ({same_band}) IS NOT TRUE AS opens_band"
    )
    with_band_ids = flagged.selectExpr(
        "*", f"count_if(opens_band) {_DIAGONAL_WINDOW} AS band"
    )
    keys = ["doc_key", "template", "band", "verbatim"]
    return summarize(
        with_band_ids, keys, votes="sort_array(flatten(collect_list(votes)))"
    )


def _verify_spans(bands: DataFrame, ngram_size: int) -> DataFrame:
    """Score each band and return (doc_key, span). Only votes that advance in both the text and the template count."""
    n_matching_words = f"""aggregate(
        votes,
        named_struct('place', {-ngram_size}, 'template_place', {-ngram_size}, 'n', 0),
        (seen, vote) -> if(
            vote.place > seen.place AND vote.template_place > seen.template_place,
            named_struct(
                'place', vote.place,
                'template_place', vote.template_place,
                'n', seen.n + least({ngram_size}, vote.place - seen.place, vote.template_place - seen.template_place)),
            seen),
        seen -> seen.n)"""
    with_bounds = bands.selectExpr(
        "*",
        "bigint(votes[0].place) AS first_word",
        f"element_at(votes, -1).place + {ngram_size - 1}L AS last_word",
    )
    score = (
        f"{n_matching_words} / greatest(template.n_words, last_word - first_word + 1)"
    )
    return with_bounds.selectExpr(
        "doc_key",
        f"struct(first_word, last_word, template.label, template.number AS template_no, verbatim, {score} AS score)"
        " AS span",
    )
