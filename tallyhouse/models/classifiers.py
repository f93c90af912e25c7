"""Multinomial naive Bayes classifiers for product subcategories and text file folders.

Naive Bayes is count-based, so it trains in one pass and its result does not depend on row order. Feature
hashing bounds the model size regardless of the vocabulary size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from tallyhouse.functions.text import extract_normalized_words, lower_case
from tallyhouse.models.holdout import is_held_out
from tallyhouse.operators.aggregates import summarize
from tallyhouse.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_CATEGORICAL_COLUMNS = (
    "product_model_id",
    "product_line",
    "product_class",
    "product_style",
    "product_size",
    "color",
    "make_flag",
)
_NUMERIC_COLUMNS = ("list_price", "weight")


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on the labelled holdout rows."""

    rows: DataFrame
    n_held_out: int
    n_correct: int

    @property
    def accuracy(self) -> float | None:
        """The fraction of held-out rows predicted correctly, or None if the holdout set is empty."""
        return self.n_correct / self.n_held_out if self.n_held_out else None


def predict_subcategories(products: DataFrame) -> Predictions:
    """Return (product_id, actual_id, predicted_id) for held-out products and those without a subcategory.

    Features come from each product's latest record: name tokens, categorical attributes, and log-scale buckets
    of price and weight. Among records with the same date, features are selected independently of the
    subcategory, so that a held-out label cannot leak into its own prediction.
    """
    categorical_exprs = (
        f"'{name}=' || {lower_case(f'string({name})')}" for name in _CATEGORICAL_COLUMNS
    )
    numeric_exprs = (f"'{name}=' || floor(2 * ln({name}))" for name in _NUMERIC_COLUMNS)
    tokens_expr = f"concat({extract_normalized_words('product_name')}, array_compact(array({', '.join([*categorical_exprs, *numeric_exprs])})))"
    latest_products = summarize(
        products.selectExpr(
            "product_id", "modified_date", "subcategory_id", f"{tokens_expr} AS tokens"
        ),
        ["product_id"],
        subcategory_id="max(struct(modified_date, subcategory_id)).subcategory_id",
        tokens="max(struct(modified_date, tokens)).tokens",
    )
    examples = latest_products.selectExpr(
        "product_id",
        "if(subcategory_id > 0, subcategory_id, NULL) AS actual_id",
        "tokens",
    )
    return _train_and_predict(
        materialize(examples, "product-examples"),
        predicted="predicted_id",
        n_features=2**15,
        smoothing=0.01,
    )


def predict_folders(text_files: DataFrame) -> Predictions:
    """Return (file_id, folder, predicted_folder) for the held-out files, using body tokens as features."""
    examples = text_files.selectExpr(
        "file_id", "folder", f"{extract_normalized_words('body')} AS tokens"
    )
    return _train_and_predict(
        examples, predicted="predicted_folder", n_features=2**16, smoothing=0.2
    )


def _train_and_predict(
    examples: DataFrame, predicted: str, n_features: int, smoothing: float
) -> Predictions:
    """Train on the labelled (id, label, tokens) rows that are not held out, and predict all others."""
    (id_col, _), (label_col, label_type), _ = examples.dtypes
    featurized = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features
    ).transform(examples)
    is_training = f"{label_col} IS NOT NULL AND NOT {is_held_out(id_col)}"
    training_set = featurized.filter(is_training)
    scoring_set = featurized.filter(f"NOT ({is_training})")

    label_indexer = StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_set)
    labels = label_indexer.labels
    if labels:
        model = NaiveBayes(smoothing=smoothing).fit(
            label_indexer.transform(training_set)
        )
        scored = IndexToString(
            inputCol="prediction", outputCol="guess", labels=labels
        ).transform(model.transform(scoring_set))
    else:
        scored = scoring_set.selectExpr("*", "NULL AS guess")

    prediction_rows, metrics = materialize_with_metrics(
        scored.selectExpr(
            id_col, label_col, f"CAST(guess AS {label_type}) AS {predicted}"
        ),
        "predictions",
        n_held_out=f"count({label_col})",
        n_correct=f"count_if({label_col} = {predicted})",
    )
    predictions = Predictions(prediction_rows, **metrics)
    logger.info(
        "held-out accuracy for %s: %s of %d rows",
        predicted,
        predictions.accuracy,
        predictions.n_held_out,
    )
    return predictions
