"""Row-by-row reference implementation of the cell and CSV rules, to verify Spark expressions."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from tillroll.functions.cells import NULL_MARKERS
from tillroll.sources.deliveries import RECORD_COLUMNS, REQUIRED_FILES

CENT = Decimal("0.01")

Deliveries = dict[int, dict[str, str | None]]


def read_date(cell: str | None, allow_time: bool = False) -> date | None:
    if cell and allow_time:
        cell = re.sub(r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\Z", "", cell)
    if not cell or set(cell) - set("0123456789-"):
        return None
    try:
        return datetime.strptime(cell, "%Y-%m-%d").date()
    except ValueError:
        return None


def read_number(cell: str | None) -> Decimal | None:
    cell = (cell or "").strip(" \t\n\r\f\v")
    if set(cell) - set("0123456789+-.eE"):
        return None
    try:
        number = Decimal(cell).quantize(CENT, ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return number if abs(number) < 10**8 else None


def read_quantity(cell: str | None) -> int | None:
    number = read_number(cell)
    return int(number) if number is not None and number == int(number) else None


def read_id(cell: str | None) -> int | None:
    return (
        int(cell)
        if cell and cell.isascii() and cell.isdigit() and int(cell) < 2**63
        else None
    )


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse CSV records into lists of fields, or return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    saw_quote = False
    for character in content.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            if character == '"':
                state = "closing"
            else:
                field += character
        elif character == '"' and state in ("start", "closing"):
            field += '"' if state == "closing" else ""
            state, saw_quote = "quoted", True
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            if fields or saw_quote or field.strip(" \t"):
                records.append([*fields, field])
            fields = []
            field = ""
            state = "start"
            saw_quote = False
        else:
            field, state = field + character, "plain"
    return None if state == "quoted" else records


def read_file(files: dict[str, str | None], name: str) -> tuple[str, list[dict]]:
    """Return a required delivery file's status and records (empty unless the status is "ok")."""
    if name not in files:
        return "absent", []
    lines = parse_csv(files[name] or "")
    if lines == []:
        return "empty", []
    if lines is None or max(map(len, lines)) > len(lines[0]):
        return "malformed", []
    header, columns = lines[0], REQUIRED_FILES[name]
    if not set(columns) <= set(header):
        return "missing_columns", []
    padded = [line + [""] * len(header) for line in lines[1:]]
    cleaned = [
        [None if cell in NULL_MARKERS else cell for cell in line] for line in padded
    ]
    return "ok", [
        {column: line[header.index(column)] for column in columns} for line in cleaned
    ]


def delivery_files(data_dir: str) -> Deliveries:
    deliveries = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/delivery_files.parquet").to_pylist():
        deliveries[row["delivery_id"]][row["file_name"]] = row["content"]
    return deliveries


def file_checks(deliveries: Deliveries) -> list[tuple]:
    rows = []
    for delivery_id, files in deliveries.items():
        parsed = {name: read_file(files, name) for name in REQUIRED_FILES}
        is_ready = all(status == "ok" for status, _ in parsed.values())
        for name, (status, records) in parsed.items():
            record_count = len(records) if status == "ok" else None
            rows.append((delivery_id, name, status, record_count, is_ready))
    return rows


def reference_extract_records(deliveries: Deliveries) -> list[tuple]:
    return [
        (delivery_id, name, record_no, *map(record.get, RECORD_COLUMNS))
        for delivery_id, files in deliveries.items()
        for name in REQUIRED_FILES
        for record_no, record in enumerate(read_file(files, name)[1], start=1)
    ]


def delivery_progress(deliveries: Deliveries) -> list[tuple]:
    rows = []
    for delivery_id, files in deliveries.items():
        parsed = [read_file(files, name) for name in REQUIRED_FILES if name in files]
        ok_count = sum(status == "ok" for status, _ in parsed)
        record_count = sum(len(records) for _, records in parsed)
        rows.append(
            (
                delivery_id,
                len(files),
                ok_count,
                len(parsed) - ok_count,
                record_count,
                ok_count == 3,
            )
        )
    return rows


def reference_delivery_summary(files: dict[str, str | None]) -> tuple:
    """Return the load status and eight summary metrics for one delivery."""
    statuses, (customers, products, transactions) = zip(
        *(read_file(files, name) for name in REQUIRED_FILES), strict=True
    )
    if set(statuses) != {"ok"}:
        return ("failed", *[None] * 8)
    customer_ids = [
        read_id(row["customer_id"])
        for row in customers
        if re.match(
            r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$", row["email"] or ""
        )
        and read_date(row["registration_date"], allow_time=True)
    ]
    product_ids = [
        read_id(row["product_id"])
        for row in products
        if (read_number(row["price"]) or 0) > 0
    ]
    first_quantities = {}
    for row in transactions:
        ids = read_id(row["customer_id"]), read_id(row["product_id"])
        key = (*ids, read_date(row["transaction_date"]), read_number(row["amount"]))
        first_quantities.setdefault(key, read_quantity(row["quantity"]) or 0)
    spending = defaultdict(list)
    for key, quantity in first_quantities.items():
        customer, product, _, amount = key
        if None not in key and min(quantity, amount) > 0:
            if customer in customer_ids and product in product_ids:
                spending[customer].append(amount)
    totals = [sum(amounts) for amounts in spending.values()] or [Decimal(0)]
    mean = (sum(totals) / len(totals)).quantize(CENT, ROUND_HALF_EVEN)
    counts = (
        len(customer_ids),
        len(product_ids),
        sum(map(len, spending.values())),
        len(spending),
    )
    return ("loaded", *counts, mean, max(totals), min(totals), sum(totals))
