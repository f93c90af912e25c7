"""Queries that fit a model and return its output. Holdout metrics are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import classifiers, demand, recommendations, segments, topics
from tallyhouse.sources.tables import read_table, read_tables, read_texts


def predict_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subcategory of held-out and unlabeled products."""
    return classifiers.predict_subcategories(
        read_table(spark, data_dir, "products")
    ).rows


def predict_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the folder of each held-out text file from its words."""
    return classifiers.predict_folders(read_texts(spark, data_dir)).rows


def forecast_subcategory_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast orders per subcategory for the latest three months, training on earlier months."""
    return demand.forecast_demand(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log order quantity on discount for each subcategory."""
    return demand.fit_discount_response(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight segments by sales frequency, quantity and price."""
    return segments.segment_products(read_table(spark, data_dir, "order_details"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a recommender and return the top five recommendations for each product."""
    return recommendations.recommend(read_table(spark, data_dir, "order_details")).rows


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return the top words per topic and the topic distribution per text file."""
    return topics.fit_topics(read_texts(spark, data_dir)).as_table()
