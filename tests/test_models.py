"""Tests that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import JobError
from tallyhouse.models.classifiers import predict_folders, predict_subcategories
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.segments import segment_products
from tallyhouse.models.topics import fit_topics
from tallyhouse.queries import models
from tallyhouse.queries.common_sql import WITH_SALES
from tallyhouse.settings import session_settings
from tallyhouse.sources.tables import read_table, read_tables, read_texts
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql

LABELS_SQL = """
SELECT product_id, if(subcategory_id > 0, subcategory_id, NULL) FROM products
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY modified_date DESC NULLS LAST, subcategory_id DESC NULLS LAST)"""

ORDERS_SQL = """
SELECT sales_order_id, list(DISTINCT product_id) FROM order_details
WHERE order_qty > 0 AND product_id IS NOT NULL GROUP BY sales_order_id"""


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def error_ratio(predictions, labels: dict) -> float:
    """Validate the predictions and return their held-out error relative to a majority-class baseline."""
    train_label_counts = Counter(
        label for key, label in labels.items() if key % 5 and label is not None
    )
    rows = collect_sorted_rows(predictions.rows)
    assert [row[:2] for row in rows] == normalize_rows(
        row for row in labels.items() if row[0] % 5 == 0 or row[1] is None
    )
    assert {predicted for _, _, predicted in rows} <= set(train_label_counts)

    held_out = [(label, predicted) for _, label, predicted in rows if label is not None]
    n_errors = sum(label != predicted for label, predicted in held_out)
    assert predictions.accuracy == pytest.approx(1 - n_errors / len(held_out))
    return n_errors / sum(
        label != train_label_counts.most_common(1)[0][0] for label, _ in held_out
    )


def collect_predictions(predictions) -> list:
    return [
        (key, predicted) for key, _, predicted in collect_sorted_rows(predictions.rows)
    ]


def test_subcategory_accuracy(spark, data_dir):
    predictions = predict_subcategories(read_table(spark, data_dir, "products"))
    assert error_ratio(predictions, dict(run_sql(data_dir, LABELS_SQL))) <= 0.5


def test_held_out_subcategory_labels_do_not_leak_into_training(spark, awkward_dir):
    products_df = read_table(spark, awkward_dir, "products")
    relabelled_df = products_df.withColumn(
        "subcategory_id", F.expr("if(product_id % 5 = 0, 777, subcategory_id)")
    )
    predictions = predict_subcategories(products_df)
    error_ratio(predictions, dict(run_sql(awkward_dir, LABELS_SQL)))
    assert collect_predictions(
        predict_subcategories(relabelled_df.repartition(3))
    ) == collect_predictions(predictions)


def test_folder_accuracy(spark, data_dir):
    labels = dict(run_sql(data_dir, "SELECT file_id, folder FROM text_files"))
    assert error_ratio(predict_folders(read_texts(spark, data_dir)), labels) <= 0.9


def test_held_out_folder_labels_do_not_leak_into_training(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "text_files")
    relabelled_df = files_df.withColumn(
        "folder", F.expr("if(file_id % 5 = 0, 'unseen', folder)")
    )
    predictions = predict_folders(files_df)
    error_ratio(
        predictions,
        dict(run_sql(awkward_dir, "SELECT file_id, folder FROM text_files")),
    )
    assert collect_predictions(
        predict_folders(relabelled_df.repartition(3))
    ) == collect_predictions(predictions)


@pytest.mark.parametrize(("training", "guess"), [([], None), ([(1, "only")], "only")])
def test_predict_folders_with_zero_or_one_training_class(spark, training, guess):
    assert collect_predictions(
        predict_folders(table(spark, "text_files", [*training, (5, "news")]))
    ) == [(5, guess)]


def test_forecasts_beat_training_mean_baseline(spark, data_dir):
    sql = f"""{WITH_SALES}
        SELECT subcategory_id, date_trunc('month', modified_date)::DATE, count(DISTINCT sales_order_id)
        FROM order_details JOIN placed USING (product_id)
        WHERE order_qty > 0 AND modified_date IS NOT NULL GROUP BY ALL"""
    demand = Counter(
        {(subcategory, month): n for subcategory, month, n in run_sql(data_dir, sql)}
    )
    months = sorted({month for _, month in demand})
    train_subcategories = {
        subcategory for subcategory, month in demand if month < months[-3]
    }
    train_means = {
        key: np.mean([demand[key, month] for month in months[:-3]])
        for key in train_subcategories
    }

    rows = collect_sorted_rows(models.forecast_subcategory_demand(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (key, month, demand[key, month])
        for key in train_subcategories
        for month in months[-3:]
    )
    total_abs_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert total_abs_error < sum(
        abs(train_means[key] - actual) for key, _, actual, _ in rows
    )


def test_held_out_demand_does_not_leak_into_training(spark, awkward_dir):
    order_lines_df, products_df = read_tables(
        spark, awkward_dir, "order_details", "products"
    )
    original_rows = collect_sorted_rows(forecast_demand(order_lines_df, products_df))
    held_out_df = order_lines_df.filter(
        F.col("modified_date").cast("date")
        >= min(month for _, month, _, _ in original_rows)
    )
    extra_orders_df = held_out_df.withColumn(
        "sales_order_id", F.col("sales_order_id") + 1000
    )
    expected = [
        (key, month, 2 * actual, forecast)
        for key, month, actual, forecast in original_rows
    ]
    assert (
        collect_sorted_rows(
            forecast_demand(order_lines_df.union(extra_orders_df), products_df)
        )
        == expected
    )
    assert all(0 <= forecast < np.inf for *_, forecast in original_rows)


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    sql = """SELECT product_id, ln(count(*)), avg(ln(order_qty)), avg(ln(unit_price)) FROM order_details
             WHERE product_id IS NOT NULL AND order_qty > 0 AND unit_price > 0 GROUP BY product_id"""
    rows = np.array(collect_sorted_rows(models.product_segments(spark, data_dir)))
    np.testing.assert_allclose(
        rows[:, :4], normalize_rows(run_sql(data_dir, sql)), rtol=1e-11, atol=1e-12
    )
    assert set(rows[:, 4]) == set(range(1, 9))

    features = rows[:, 1:4] / rows[:, 1:4].std(axis=0)
    assignments = rows[:, 4].astype(int) - 1
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.98
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segments_are_independent_of_row_order(spark, awkward_dir):
    order_lines_df = read_table(spark, awkward_dir, "order_details")
    assert collect_sorted_rows(
        segment_products(order_lines_df.repartition(5))
    ) == collect_sorted_rows(segment_products(order_lines_df))


def test_segments_are_independent_of_partition_count(spark, sample_data):
    def collect_segments(n_partitions):
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with session_settings(
            spark,
            {**no_coalesce_conf, "spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            return collect_sorted_rows(
                models.product_segments(spark, str(sample_data / "sf0.01"))
            )

    assert collect_segments(4) == collect_segments(8) == collect_segments(200)


def test_segmentation_raises_when_not_converged(spark, awkward_dir):
    with pytest.raises(JobError, match="did not settle"):
        segment_products(read_table(spark, awkward_dir, "order_details"), max_steps=1)


def test_products_with_identical_features_form_one_segment(spark):
    order_lines_df = spark.range(3).selectExpr(
        "id AS product_id", "1 AS order_qty", "1.0 AS unit_price"
    )
    assert collect_sorted_rows(segment_products(order_lines_df)) == [
        (product, 0.0, 0.0, 0.0, 1) for product in range(3)
    ]


def get_validated_recommendations(spark, data_dir):
    orders = {
        order_id: set(products) for order_id, products in run_sql(data_dir, ORDERS_SQL)
    }
    popularity = Counter(
        product
        for order_id, products in orders.items()
        if order_id % 5
        for product in products
    )
    top_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )[:6]

    def count_hits(recommendations):
        held_out = (
            products for order_id, products in orders.items() if order_id % 5 == 0
        )
        return sum(
            len(products & set(recommendations.get(product, ())))
            for products in held_out
            for product in products
        )

    result = recommend(read_table(spark, data_dir, "order_details"))
    recommended = defaultdict(list)
    for product, rank, candidate in collect_sorted_rows(result.rows):
        assert rank == len(recommended[product]) + 1
        assert candidate in popularity and candidate not in [
            product,
            *recommended[product],
        ]
        recommended[product].append(candidate)
    assert {
        product: len(candidates) for product, candidates in recommended.items()
    } == dict.fromkeys(popularity, 5)
    assert result.hits == count_hits(recommended)
    assert result.baseline_hits == count_hits(
        {
            product: [candidate for candidate in top_products if candidate != product][
                :5
            ]
            for product in popularity
        }
    )
    return result


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    result = get_validated_recommendations(spark, data_dir)
    assert result.hits > result.baseline_hits


def test_recommendations_match_brute_force_ranking(spark, either_scale):
    rng = Random(3)
    # Products 50 and 51 co-occur only in orders that also contain twelve products of higher popularity.
    orders = [{50, 51, *range(start, start + 12)} for start in (0, 12, 24)] * 2
    orders += [set(range(start, start + 12)) for start in (0, 12, 24)] * 5
    orders += [
        set(rng.sample(range(60, 100), rng.choice([2, 3, 5, 14]))) for _ in range(60)
    ] + [{11, 10}, {9, 60}]
    rows = [
        (5 * n + 1, product, 1) for n, order in enumerate(orders) for product in order
    ]
    popularity = Counter(product for _, product, _ in rows)
    expected = []
    for product in popularity:
        cooccurrences = Counter(
            candidate for order in orders if product in order for candidate in order
        )
        scores = {
            candidate: max(cooccurrences[candidate] - 1, 0) + 20 * n / len(orders)
            for candidate, n in popularity.items()
        }
        top_candidates = sorted(
            (-score, candidate)
            for candidate, score in scores.items()
            if candidate != product
        )[:5]
        expected += [
            (product, rank, candidate)
            for rank, (_, candidate) in enumerate(top_candidates, start=1)
        ]
    assert (50, 1, 51) in expected
    order_lines_df = table(
        spark, "sales_order_id bigint, product_id bigint, order_qty int", rows
    )
    assert collect_sorted_rows(recommend(order_lines_df).rows) == normalize_rows(
        expected
    )


def test_held_out_orders_do_not_leak_into_training(spark, awkward_dir):
    train_df = read_table(spark, awkward_dir, "order_details").filter(
        "sales_order_id % 5 != 0"
    )
    assert collect_sorted_rows(recommend(train_df).rows) == collect_sorted_rows(
        get_validated_recommendations(spark, awkward_dir).rows
    )


def test_topics_separate_disjoint_vocabularies(spark):
    rng = Random(8)
    vocabularies = [
        [f"{prefix}{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
        for prefix in ("x", "y")
    ]
    documents = [
        (file_id, " ".join(rng.choices(vocabularies[file_id % 2], k=25)))
        for file_id in range(600)
    ]
    topics = fit_topics(
        table(spark, "file_id bigint, body string", documents), n_topics=2
    )

    topic_prefixes = {
        (topic, word[0]) for topic, word, _ in collect_sorted_rows(topics.words)
    }
    assert sorted(prefix for _, prefix in topic_prefixes) == ["x", "y"]
    dominant_topics = [
        (topic, "xy"[file_id % 2])
        for topic, file_id, share in collect_sorted_rows(topics.mixes)
        if share > 0.5
    ]
    assert sum(pair in topic_prefixes for pair in dominant_topics) >= 0.98 * len(
        documents
    )


def test_rare_word_topics_are_found_regardless_of_partitioning(spark):
    rng = Random(9)
    common_words = [f"c{n}" for n in range(5500)]
    vocabularies = [[f"{prefix}{n}" for n in range(1000)] for prefix in "xy"]
    documents = [
        rng.sample(common_words, 1500) + rng.sample(vocabularies[file_id % 2], 200)
        for file_id in range(200)
    ]
    most_frequent = Counter(word for words in documents for word in words).most_common(
        5000
    )
    assert all(word.startswith("c") for word, _ in most_frequent)

    documents_df = table(
        spark, "file_id bigint, body string", enumerate(map(" ".join, documents))
    )
    results = [
        fit_topics(documents_df.repartition(n_partitions), n_topics=2)
        for n_partitions in (2, 5)
    ]
    assert collect_sorted_rows(results[0].as_table()) == collect_sorted_rows(
        results[1].as_table()
    )
    dominant_topics = {
        (file_id % 2, topic)
        for topic, file_id, share in collect_sorted_rows(results[0].mixes)
        if share > 0.5
    }
    assert dominant_topics in ({(0, 1), (1, 2)}, {(0, 2), (1, 1)})


def test_every_edge_case_file_has_a_topic_distribution(spark, awkward_dir):
    result_df = models.text_topics(spark, awkward_dir)
    share_totals = dict(
        collect_sorted_rows(
            result_df.filter("kind = 'file_mix'").groupBy("file_id").sum("share")
        )
    )
    assert share_totals == pytest.approx(
        dict(run_sql(awkward_dir, "SELECT file_id, 1 FROM text_files"))
    )
    assert (
        result_df.filter("kind = 'topic_word'").select("topic_no").distinct().count()
        == 12
    )
