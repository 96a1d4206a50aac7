"""Access to the raw Parquet tables in a data directory and the DataFrames derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, integrity, revenue
from tillroll.operators.facts import customer_visits, transaction_facts
from tillroll.schemas import TABLE_SCHEMAS, LoadedTables, RawInputs
from tillroll.scratch import materialize


class RetailData:
    """Lazy DataFrames over `<data_dir>/<table>.parquet`. Each table is opened on demand."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table using its schema from `TABLE_SCHEMAS`."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def materialized(self) -> RetailData:
        """Return a copy with `transactions` materialized, for jobs that read it repeatedly."""
        data = RetailData(self._spark, self._data_dir)
        data.transactions = materialize(data.transactions)
        data.customer_revenue = revenue.customer_revenue(data.transactions)
        return data

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self.table("raw_products")

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @cached_property
    def raw(self) -> RawInputs:
        return RawInputs(self.raw_customers, self.raw_products, self.raw_transactions)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        """Cleaned transactions, including orphans."""
        return self._clean_arrivals.drop("received_at")

    @cached_property
    def with_known_customer(self) -> DataFrame:
        """Cleaned transactions with a valid customer. Saves a join if products are joined later."""
        return integrity.filter_with_parent(
            self.clean_transactions, self.customers, "customer_id"
        )

    @cached_property
    def with_known_product(self) -> DataFrame:
        """Cleaned transactions with a valid product. Saves a join if customers are joined later."""
        return integrity.filter_with_parent(
            self.clean_transactions, self.products, "product_id"
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """Cleaned transactions that reference both a cleaned customer and a cleaned product."""
        return integrity.filter_valid_transactions(
            self.clean_transactions, self.customers, self.products
        )

    @cached_property
    def facts(self) -> DataFrame:
        """`transactions` with `received_at`, month, product details and registration date."""
        return transaction_facts(self._clean_arrivals, self.customers, self.products)

    @cached_property
    def customer_revenue(self) -> DataFrame:
        """Revenue per customer. Customer keys are checked after aggregation to join fewer rows."""
        revenue_df = revenue.customer_revenue(self.with_known_product)
        return integrity.filter_known_customers(revenue_df, self.customers)

    @cached_property
    def visits(self) -> DataFrame:
        """`customer_visits` for valid transactions. Customer keys are checked after aggregation."""
        visits_df = customer_visits(self.with_known_product)
        return integrity.filter_known_customers(visits_df, self.customers)

    @cached_property
    def first_load(self) -> LoadedTables:
        """The tables an initial load into an empty directory would write."""
        return LoadedTables(
            self.customers, self.products, self.transactions, self.customer_revenue
        )

    @cached_property
    def next_load(self) -> LoadedTables:
        """The tables a subsequent load would write, with revenue upserted into `stored_revenue`."""
        merged_df = revenue.upsert_revenue(
            self.table("stored_revenue"), self.customer_revenue
        )
        return self.first_load._replace(customer_revenue=merged_df.drop("action"))

    @cached_property
    def _clean_arrivals(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw_transactions)
