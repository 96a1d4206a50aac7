"""Queries for product sales, pricing and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, products
from tillroll.plans.retail_data import RetailData


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    data = RetailData(spark, data_dir)
    return products.top_products_per_category(data.facts, data.products)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, repeat buyers and realised price per product, including unsold products."""
    data = RetailData(spark, data_dir)
    return products.product_performance(data.products, data.with_known_customer)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity of demand per category from discounts off the list price."""
    return products.price_elasticity(RetailData(spark, data_dir).facts)


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of customer purchase sequences."""
    return products.product_flow_rank(RetailData(spark, data_dir).transactions)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products purchased together, with confidence and lift."""
    return baskets.basket_product_pairs(RetailData(spark, data_dir).transactions)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products purchased on the same day."""
    return baskets.frequent_product_sets(RetailData(spark, data_dir).transactions)
