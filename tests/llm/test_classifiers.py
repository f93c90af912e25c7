"""Tests for the toxicity and quality classifiers: held-out accuracy, label leakage and edge-case inputs."""

import shutil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import rows_as_lists
from tallyhouse.llm.quality import (
    FourierFeatures,
    fit_isotonic_regression,
    score_quality,
)
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 4, 2),
    (queries.quality_scores, "quality", 5, 0),
]


def labels(spark, rows):
    return table(spark, "doc_id bigint, label int", rows)


@pytest.mark.parametrize(("query", "label", "n_folds", "fold"), CLASSIFIERS)
def test_held_out_accuracy_and_calibration(
    spark, sample_data, query, label, n_folds, fold
):
    data_dir = str(sample_data / "sf0.1")
    true_labels = dict(
        run_sql(data_dir, f"SELECT doc_id, {label} FROM '{data_dir}/labels.parquet'")
    )
    rows = []
    for doc_id, held_out, score, predicted in collect_sorted_rows(
        query(spark, data_dir)
    ):
        assert (held_out, predicted) == (
            crc32(str(doc_id).encode()) % n_folds == fold,
            score >= 0.3,
        )
        assert 0 <= score <= 1
        if held_out and doc_id in true_labels:
            rows.append((true_labels[doc_id], score, predicted))
    actual, scores, predicted = np.array(rows).T
    assert np.mean(actual == predicted) > 0.97
    assert min(np.mean(predicted[actual == value] == value) for value in (0, 1)) > 0.9
    assert abs(scores.mean() - actual.mean()) < 0.02


@pytest.mark.parametrize(("query", "label", "n_folds", "fold"), CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_data, tmp_path, query, label, n_folds, fold
):
    data_dir = sample_data / "sf0.01"
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    flipped_label = F.expr(
        f"if(crc32(string(doc_id)) % {n_folds} = {fold}, 1 - {label}, {label})"
    )
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    np.testing.assert_allclose(
        collect_sorted_rows(query(spark, str(tmp_path))),
        collect_sorted_rows(query(spark, str(data_dir))),
        atol=1e-6,
    )


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_edge_case_rows_and_labels(spark, large_scale, score):
    labels_df = labels(
        spark,
        [(9001, 0), (9004, 1), (9004, 0), (None, 1), (-5, None), (2**62, 0), (77, 1)],
    )
    rows = collect_sorted_rows(
        score(create_documents_df(spark, EDGE_CASE_ROWS), labels_df)
    )
    assert [row[:1] for row in rows] == normalize_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= value <= 1 for _, value in rows)
    assert dict(rows)[9001] == pytest.approx(dict(rows)[9002])


@pytest.mark.parametrize(
    ("score", "default"), [(score_toxicity, 0.0), (score_quality, 0.5)]
)
def test_empty_corpus_or_labels(spark, score, default):
    assert (
        collect_sorted_rows(
            score(create_documents_df(spark, []), labels(spark, [(1, 1)]))
        )
        == []
    )
    assert {
        value
        for _, value in collect_sorted_rows(
            score(create_documents_df(spark, EDGE_CASE_ROWS), labels(spark, []))
        )
    } == {default}


def test_detects_trailing_insults_without_overfitting_to_duplicates(spark):
    # The insults are synthetic. One toxic text is heavily duplicated and has a benign word found in no other training text.
    rng = Random(12)
    insults = ["grobnik", "zarf", "quaddlewump"]

    def generate_toxic_text(n_words):
        return " ".join(
            f"{generate_text(rng, n_words // 4)} {rng.choice(insults)}"
            for _ in range(4)
        )

    texts = [
        (generate_toxic_text if n % 4 == 0 else lambda size: generate_text(rng, size))(
            rng.randint(20, 2000)
        )
        for n in range(200)
    ]
    rows = [*enumerate(texts), *((4 * n, f"{texts[0]} teapot") for n in range(50, 100))]
    model = fit_toxicity_model(
        create_documents_df(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]),
    )
    clean_rows = [
        (1, generate_text(rng, 3000)),
        (2, f"teapot {generate_text(rng, 20)} teapot"),
        (3, None),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (4, f"{generate_text(rng, 3000)} {generate_toxic_text(4).upper()}!"),
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs, model, 0.3)) == collect_sorted_rows(
        create_documents_df(spark, clean_rows)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000)(rows_as_lists(points))[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_isotonic_regression_pools_adjacent_violators():
    _, positive_rates = fit_isotonic_regression(
        np.arange(5), n=np.array([4, 2, 1, 5, 2]), n_positive=np.array([0, 1, 1, 0, 2])
    )
    assert positive_rates.tolist() == [0, 0.25, 0.25, 0.25, 1]
