"""A transaction load that quarantines rejected rows and reprocesses them once corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators import rejects
from tillroll.operators.cleaning import PURCHASE_KEY, filter_valid_dates
from tillroll.operators.frames import prefilter_by_keys, union_all
from tillroll.operators.rejects import RAW_TEXT_COLUMNS
from tillroll.operators.sieve import split_by_candidate_keys, anti_join_keys
from tillroll.operators.validation import ValidationError
from tillroll.plans.batch_load import stage_revenue
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_transactions"


def load_with_quarantine(
    raw_transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Publish a load's four tables and a quarantine table; return the quarantined transactions.

    Raises `ValidationError`, without publishing, if the loaded and quarantined row counts do not
    reconcile with the input row count.
    """
    spark = raw_transactions.sparkSession
    warehouse = Warehouse(spark, output_dir)
    parents = warehouse.replace("customers", customers), warehouse.replace(
        "products", products
    )
    with scratch_scope(spark):
        outcomes = rejects.classify_transactions(
            raw_transactions, *parents, screened=True
        )
        outcomes = materialize(outcomes, compact=True)
        _publish(
            warehouse, rejects.loaded_rows(outcomes), outcomes, raw_transactions.count()
        )
    return warehouse.read(QUARANTINE_TABLE)


def replay_quarantine(corrections: DataFrame, output_dir: str) -> DataFrame:
    """Correct quarantined rows and update the tables to match a full load of the corrected data.

    `corrections` has `line_no`, `column_name` and the new raw value as `suggestion`. Only
    quarantined rows and their loaded duplicates are revalidated. Returns the rows whose values or
    outcome changed; if there are none, as in a repeated replay, nothing is written.
    """
    warehouse = Warehouse(corrections.sparkSession, output_dir)
    existing = warehouse.read("transactions")
    corrected = materialize(
        _apply_corrections(warehouse.read(QUARANTINE_TABLE), corrections), compact=True
    )
    keys = filter_valid_dates(corrected).select(*PURCHASE_KEY)
    quarantined_count = corrected.count()
    matches = prefilter_by_keys(
        split_by_candidate_keys(existing, keys)[0], keys, quarantined_count
    )
    raw_matches = matches.withColumns(
        {name: F.col(name).cast("string") for name in RAW_TEXT_COLUMNS}
    )
    replay_input = materialize(union_all([corrected, raw_matches]), compact=True)
    parents = warehouse.read("customers"), warehouse.read("products")
    outcomes = materialize(
        rejects.classify_transactions(replay_input, *parents), compact=True
    )

    changes = materialize(_diff_outcomes(replay_input, outcomes))
    if not changes.isEmpty():
        recovered = rejects.loaded_rows(outcomes).join(changes, "line_no", "left_semi")
        loaded = anti_join_keys(existing, changes.select("line_no")).unionByName(
            recovered
        )
        _publish(warehouse, loaded, outcomes, existing.count() + quarantined_count)
    return changes


def _apply_corrections(quarantined: DataFrame, corrections: DataFrame) -> DataFrame:
    corrections_by_line = corrections.groupBy("line_no").agg(
        *(
            F.max(F.when(F.col("column_name") == name, F.col("suggestion"))).alias(
                f"new_{name}"
            )
            for name in RAW_TEXT_COLUMNS
        )
    )
    updates = {name: F.coalesce(f"new_{name}", name) for name in RAW_TEXT_COLUMNS}
    repair_count = sum(
        (~col.eqNullSafe(F.col(name))).cast("int") for name, col in updates.items()
    )
    return (
        quarantined.join(corrections_by_line, "line_no", "left")
        .withColumns(updates | {"repaired_cells": repair_count})
        .select(*quarantined.columns, "repaired_cells")
    )


def _diff_outcomes(replay_input: DataFrame, outcomes: DataFrame) -> DataFrame:
    previous_outcomes = replay_input.selectExpr(
        "line_no", "repaired_cells", "reason AS old_reason"
    )
    count_change = "int(reason IS NULL) - int(old_reason IS NULL)"
    return (
        outcomes.join(previous_outcomes, "line_no")
        .filter("repaired_cells > 0 OR NOT reason <=> old_reason")
        .selectExpr(
            "line_no",
            "zeroifnull(repaired_cells) AS repaired_cells",
            "coalesce(old_reason, 'loaded') AS outcome_before",
            "coalesce(reason, 'loaded') AS outcome_after",
            f"cast(zeroifnull(amount) * ({count_change}) AS {AMOUNT_TYPE}) AS revenue_change",
        )
    )


def _publish(
    warehouse: Warehouse, loaded: DataFrame, outcomes: DataFrame, rows_in: int
) -> None:
    loaded = warehouse.replace("transactions", loaded)
    quarantined = warehouse.replace(
        QUARANTINE_TABLE, rejects.get_quarantined_rows(outcomes)
    )
    if row_count_diff := rows_in - loaded.count() - quarantined.count():
        raise ValidationError("outputs_add_up_to_input", abs(row_count_diff))
    stage_revenue(warehouse, full_refresh=True)
    warehouse.publish()
