"""Tests that license scans find all verbatim matches and detect edited notices by merging nearby diagonals."""

import re
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tests.comparing import normalize_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, lowercase_ascii

NOTICE = [f"w{n}" for n in range(40)]


def expected_base_columns(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    phrases = [(label, phrase.split()) for label, phrase in queries.BASE_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def test_report_matches_brute_force_search(spark, either_scale, tmp_path):
    rng = Random(11)
    fragments = [
        "under the",
        "MIT license",
        "Apache License, Version",
        "2.0",
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "ncé",
        "MİT",
    ]
    texts = [
        rng.choice(" \n_").join(rng.choices(fragments, k=rng.randint(1, 25)))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "cc by nc " * 2000)] * 2]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in report] == normalize_rows(
        expected_base_columns(*row) for row in rows
    )
    assert all(
        (labels, score) == (base_labels, float(bool(labels)))
        for *_, base_labels, labels, score in report
    )


def test_edited_copies_are_merged_across_diagonals_and_scored(spark):
    texts = {
        1: ["intro", *NOTICE, *NOTICE],
        2: [*NOTICE[:10], "two", "more", *NOTICE[10:25], *NOTICE[26:]],
        3: NOTICE[:20],
        4: [*NOTICE[:20], *["far"] * 50, *NOTICE[20:]],
        5: NOTICE[20:] + NOTICE[:20],
    }
    docs = create_documents_df(
        spark, ((doc_id, " ".join(words)) for doc_id, words in texts.items())
    )
    assert collect_sorted_rows(scan_licenses(docs, [("own", " ".join(NOTICE))])) == [
        (1, 81, ((1, 40, "own", 0, True, 1.0), (41, 80, "own", 0, True, 1.0))),
        (2, 41, ((0, 40, "own", 0, False, 39 / 41),)),
        (3, 20, ()),
        (4, 90, ()),
        (5, 40, ()),
    ]


def test_default_templates_distinguish_license_versions(spark):
    texts = [
        "Under the GNU General Public License, version 3.",
        "Redistribution and use in source or binary forms, with or without any modification, are permitted provided "
        "that the following conditions are met:",
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(scanned_df.select("doc_id", "spans.label")) == [
        (0, ("gpl-3",)),
        (1, ("bsd",)),
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(create_documents_df(spark, []), [("mit", "MIT license")])


def test_empty_corpus(spark):
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, []))) == []
