"""Rejected records and their reasons, used to reconcile raw row counts and amounts exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cells, money, text
from tillroll.functions.months import month_label
from tillroll.operators import cleaning
from tillroll.operators.cleaning import PURCHASE_KEY
from tillroll.operators.frames import lookup_join, union_all
from tillroll.operators.integrity import with_parent_flags
from tillroll.operators.screening import screen_transactions
from tillroll.schemas import INPUT_COLUMNS, RawInputs
from tillroll.scratch import materialize

INVALID_DATE = "invalid_date"
DUPLICATE = "duplicate"

TRANSACTION_COLUMNS = ("line_no", *INPUT_COLUMNS["transactions"])
RAW_TEXT_COLUMNS = ("transaction_date", "quantity", "amount")
AUDITED_RULES = ("invalid_emails", "invalid_dates", "duplicates", "invalid_numbers")


def rejected_values(raw_customers: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """List all invalid emails and transaction dates for correction in the source system."""

    def format_rejects(
        df: DataFrame, table: str, id_column: str, reason: str, value_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(id_column).alias("record_id"),
            F.lit(reason).alias("reason"),
            cells.null_if_missing(value_column).alias("value"),
        )

    invalid_emails = raw_customers.filter(~text.is_valid_email("email"))
    invalid_dates = raw_transactions.filter(
        cells.read_date("transaction_date").isNull()
    )
    return format_rejects(
        invalid_emails, "customers", "customer_id", "invalid_email", "email"
    ).union(
        format_rejects(
            invalid_dates,
            "transactions",
            "transaction_id",
            INVALID_DATE,
            "transaction_date",
        )
    )


def duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return each duplicate purchase alongside the first occurrence, which deduplication keeps.

    `sale_lost` flags a valid duplicate whose first occurrence is not a valid sale, in which case
    cleaning drops both.
    """
    with_valid_dates = cleaning.filter_valid_dates(raw_transactions)
    duplicate_groups = (
        with_valid_dates.groupBy(*PURCHASE_KEY)
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.min_by("transaction_id", "line_no").alias("first_transaction_id"),
            F.min_by("quantity", "line_no").alias("first_quantity"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(with_valid_dates, duplicate_groups, PURCHASE_KEY, nulls_match=True)
        .filter("line_no <> first_line_no")
        .select(
            "line_no",
            "transaction_id",
            "first_line_no",
            "first_transaction_id",
            "copies",
            F.expr("quantity IS DISTINCT FROM first_quantity AS quantity_differs"),
            (cleaning.is_sale() & ~cells.is_positive("first_quantity")).alias(
                "sale_lost"
            ),
        )
    )


def category_spellings(raw_products: DataFrame) -> DataFrame:
    """List raw category spellings with their standard form, row count and spellings per form."""
    spelling = F.coalesce(cells.null_if_missing("category"), F.lit(""))
    spellings = (
        raw_products.groupBy(spelling.alias("raw_category"))
        .agg(F.count("*").alias("product_rows"))
        .withColumn("category", text.standard_category("raw_category"))
    )
    spelling_counts = spellings.groupBy("category").agg(F.count("*").alias("spellings"))
    return lookup_join(
        spellings, spelling_counts, ["category"], nulls_match=True
    ).select("raw_category", "category", "product_rows", "spellings")


def first_occurrence_reject_reason() -> Column:
    """Return the reject reason for a first occurrence with parent flags, or null if it is valid."""
    return (
        F.when(~cells.is_positive("quantity"), "invalid_quantity")
        .when(~cells.is_positive("amount"), "invalid_amount")
        .when(~F.col("has_customer"), "orphan_customer")
        .when(~F.col("has_product"), "orphan_product")
    )


def classify_transactions(
    raw_transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    screened: bool = False,
) -> DataFrame:
    """Parse every raw transaction and add its reject `reason`, which is null for valid rows.

    The reason is the first rule the row fails. `raw` preserves a rejected row's unparsed values.
    If `screened`, rows are materialized eagerly and only candidate duplicates and orphans are
    shuffled.
    """

    def flag_duplicates_and_orphans(df: DataFrame) -> DataFrame:
        # Join only the few duplicated purchases, materialized first so their size is known.
        duplicate_groups = (
            df.groupBy(*PURCHASE_KEY)
            .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("copies"))
            .filter("copies > 1 AND transaction_date IS NOT NULL")
        )
        joined = lookup_join(
            df, materialize(duplicate_groups), PURCHASE_KEY, "left", nulls_match=True
        )
        return with_parent_flags(joined, customers, products)

    parsed = cleaning.parse_transaction_columns(
        raw_transactions.select(
            *TRANSACTION_COLUMNS, F.struct(*RAW_TEXT_COLUMNS).alias("raw")
        )
    )
    if screened:
        candidates, non_candidates, _ = screen_transactions(
            materialize(parsed, compact=True), customers, products
        )
        flagged = union_all([flag_duplicates_and_orphans(candidates), non_candidates])
    else:
        flagged = flag_duplicates_and_orphans(parsed)
    reason = (
        F.when(F.col("transaction_date").isNull(), INVALID_DATE)
        .when(F.col("line_no") > F.col("first_line_no"), DUPLICATE)
        .otherwise(first_occurrence_reject_reason())
    )
    return flagged.withColumn("reason", reason).selectExpr(
        *TRANSACTION_COLUMNS, "reason", "if(reason IS NULL, NULL, raw) AS raw"
    )


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Return the valid rows from `classify_transactions`, with parsed values."""
    return classified.filter("reason IS NULL").select(*TRANSACTION_COLUMNS)


def get_quarantined_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected rows from `classify_transactions`, with their raw values and reason."""
    with_raw_values = classified.withColumns(
        {name: F.col("raw")[name] for name in RAW_TEXT_COLUMNS}
    )
    return with_raw_values.filter("reason IS NOT NULL").select(
        *TRANSACTION_COLUMNS, "reason"
    )


def deduplicate_and_flag_purchases(
    raw_transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    screened: bool = False,
) -> DataFrame:
    """Return the first occurrence of each purchase with its `_copies` count and parent flags.

    Purchases with invalid dates are included. If `screened`, rows are materialized eagerly and
    only candidate duplicates and orphans are shuffled.
    """

    def deduplicate_and_flag(df: DataFrame) -> DataFrame:
        purchases = cleaning.deduplicate_purchases(df, count_as="_copies")
        return with_parent_flags(purchases, customers, products)

    parsed = cleaning.parse_transaction_columns(raw_transactions)
    if not screened:
        return deduplicate_and_flag(parsed)
    candidates, non_candidates, _ = screen_transactions(
        materialize(parsed, compact=True), customers, products
    )
    return deduplicate_and_flag(candidates).unionByName(
        non_candidates.withColumn("_copies", F.lit(1))
    )


def revenue_reconciliation(purchases: DataFrame) -> DataFrame:
    """Reconcile raw to loaded revenue with row counts and amounts by month and outcome.

    `purchases` is the output of `deduplicate_and_flag_purchases`.
    """
    date_reason = F.when(F.col("transaction_date").isNull(), INVALID_DATE)
    first_occurrence = F.coalesce(
        date_reason, first_occurrence_reject_reason(), F.lit("loaded")
    ), F.lit(1).cast("bigint")
    duplicates = F.coalesce(date_reason, F.lit(DUPLICATE)), F.col("_copies") - 1
    month = F.coalesce(month_label("transaction_date"), F.lit("undated")).alias("month")
    return (
        purchases.select(
            month,
            "amount",
            F.stack(F.lit(2), *first_occurrence, *duplicates).alias("outcome", "n"),
        )
        .filter("n > 0")
        .groupBy("month", "outcome")
        .agg(
            F.sum("n").alias("row_count"),
            money.total(F.expr("n * amount")).alias("amount_total"),
            F.expr("sum(if(amount IS NULL, n, 0)) AS unreadable_amounts"),
        )
    )


def removal_count_aggregates(table: str) -> dict[str, Column]:
    """Return aggregates for `rows_in` and for removed rows, counted under the first rule they fail.

    They apply to raw customers, raw products, or deduplicated transactions with a `_copies` count.
    """
    if table == "customers":
        has_valid_email = text.is_valid_email("email")
        has_invalid_date = cells.read_date_dropping_time("registration_date").isNull()
        return {
            "rows_in": F.count("*"),
            "invalid_emails": F.count_if(~has_valid_email),
            "invalid_dates": F.count_if(has_valid_email & has_invalid_date),
        }
    if table == "products":
        has_invalid_price = F.zeroifnull(cells.read_number("price")) <= 0
        return {
            "rows_in": F.count("*"),
            "invalid_numbers": F.count_if(has_invalid_price),
        }
    has_valid_date = F.col("transaction_date").isNotNull()
    occurrences = F.col("_copies")
    return {
        "rows_in": F.sum(occurrences),
        "invalid_dates": F.sum(F.when(~has_valid_date, occurrences)),
        "duplicates": F.sum(F.when(has_valid_date, occurrences - 1)),
        "invalid_numbers": F.count_if(has_valid_date & ~cleaning.is_sale()),
    }


def cleaning_audit(raw: RawInputs) -> DataFrame:
    """Report each input's rows in, rows out and removed rows by the first rule they fail."""
    parsed = cleaning.parse_transaction_columns(raw.transactions)
    audit_inputs = raw._replace(
        transactions=cleaning.deduplicate_purchases(parsed, count_as="_copies")
    )
    audits = union_all(
        df.agg(
            F.lit(table).alias("table_name"),
            *(
                count.alias(name)
                for name, count in removal_count_aggregates(table).items()
            ),
        )
        for table, df in audit_inputs._asdict().items()
    )
    rows_removed = sum(F.col(rule) for rule in AUDITED_RULES)
    return audits.fillna(0).select(
        "table_name",
        "rows_in",
        (F.col("rows_in") - rows_removed).alias("rows_out"),
        rows_removed.alias("rows_removed"),
        *AUDITED_RULES,
    )
