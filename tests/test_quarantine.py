"""Replaying corrections must produce the same tables as a fresh load of the corrected export."""

from tests.support import create_df, make_transaction_row, rows_of
from tillroll.plans.quarantine import (
    QUARANTINE_TABLE,
    load_with_quarantine,
    replay_quarantine,
)
from tillroll.sources.warehouse import Warehouse

# Maps each transaction's line number to (initial overrides, corrections).
# Some initial values are deliberately invalid.
FIELD_OVERRIDES = {
    1: ({"day": "05.03.2024"}, {"day": "2024-03-05"}),
    2: ({}, {}),
    3: ({"amount": "$10"}, {"amount": "10"}),
    4: ({"quantity": "two", "amount": "4,50"}, {"quantity": "2", "amount": "4.50"}),
    5: ({"amount": "?"}, {}),
    6: ({"customer": 9, "quantity": "one"}, {"quantity": "1"}),
    7: ({"amount": "7"}, {}),
}


def test_replay_matches_fresh_load_of_corrected_rows_and_is_idempotent(spark, tmp_path):
    def read_tables(subdir):
        table_names = ("transactions", QUARANTINE_TABLE, "customer_revenue")
        return [
            rows_of(Warehouse(spark, tmp_path / subdir).read(name))
            for name in table_names
        ]

    dimension_dfs = create_df(spark, "customer_id bigint", [(1,)]), create_df(
        spark, "product_id bigint", [(10,)]
    )
    exports = {
        "replayed": [
            make_transaction_row(line_no, **fields)
            for line_no, (fields, _) in FIELD_OVERRIDES.items()
        ],
        "fresh": [
            make_transaction_row(line_no, **fields | fixes)
            for line_no, (fields, fixes) in FIELD_OVERRIDES.items()
        ],
    }
    for subdir, rows in exports.items():
        load_with_quarantine(
            create_df(spark, "raw_transactions", rows),
            *dimension_dfs,
            tmp_path / subdir
        )
    correction_rows = [
        (line_no, name.replace("day", "transaction_date"), value)
        for line_no, (_, fields) in FIELD_OVERRIDES.items()
        for name, value in fields.items()
    ]
    corrections_df = create_df(
        spark, "line_no bigint, column_name string, suggestion string", correction_rows
    )
    assert rows_of(replay_quarantine(corrections_df, tmp_path / "replayed")) == [
        (1, 1, "invalid_date", "loaded", 10),
        (2, 0, "loaded", "duplicate", -10),
        (3, 1, "invalid_amount", "duplicate", 0),
        (4, 2, "duplicate", "loaded", 4.5),
        (5, 0, "duplicate", "invalid_amount", 0),
        (6, 1, "invalid_quantity", "orphan_customer", 0),
    ]
    assert read_tables("replayed") == read_tables("fresh")
    assert replay_quarantine(corrections_df, tmp_path / "replayed").isEmpty()
    assert Warehouse(spark, tmp_path / "replayed").release == 2
