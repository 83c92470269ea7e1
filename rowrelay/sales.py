"""Sales database schema: two published tables, two unpublished child tables and foreign keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from rowrelay.functions import json_objects, wire
from rowrelay.functions.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from rowrelay.spec import ForeignKey, TableSpec

INVOICES = TableSpec(
    name="Sales.Invoices",
    schema=schema_of(
        invoice_id=BIGINT,
        customer_id=BIGINT,
        bill_to_customer_id=BIGINT,
        order_id=BIGINT,
        delivery_method_id=BIGINT,
        contact_person_id=BIGINT,
        accounts_person_id=BIGINT,
        salesperson_person_id=BIGINT,
        packed_by_person_id=BIGINT,
        invoice_date=DATE,
        customer_purchase_order_number=STRING,
        is_credit_note=BOOLEAN,
        credit_note_reason=STRING,
        comments=STRING,
        delivery_instructions=STRING,
        internal_comments=STRING,
        total_dry_items=INT,
        total_chiller_items=INT,
        delivery_run=STRING,
        run_position=STRING,
        returned_delivery_data=STRING,
        last_edited_by=BIGINT,
        last_edited_when=TIMESTAMP_NTZ,
    ),
    key=("invoice_id",),
    root_tag="Invoices",
    row_tag="Invoice",
    max_lengths={
        "customer_purchase_order_number": 20,
        "delivery_run": 5,
        "run_position": 5,
    },
    never_sent=("ConfirmedDeliveryTime", "ConfirmedReceivedBy"),
)

ORDERS = TableSpec(
    name="Sales.Orders",
    schema=schema_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        salesperson_person_id=BIGINT,
        picked_by_person_id=BIGINT,
        contact_person_id=BIGINT,
        backorder_order_id=BIGINT,
        order_date=DATE,
        expected_delivery_date=DATE,
        customer_purchase_order_number=STRING,
        is_undersupply_backordered=BOOLEAN,
        comments=STRING,
        delivery_instructions=STRING,
        internal_comments=STRING,
        picking_completed_when=TIMESTAMP_NTZ,
        last_edited_by=BIGINT,
        last_edited_when=TIMESTAMP_NTZ,
    ),
    key=("order_id",),
    root_tag="Orders",
    row_tag="Order",
    max_lengths={"customer_purchase_order_number": 20},
)

INVOICE_LINES = TableSpec(
    name="Sales.InvoiceLines",
    schema=schema_of(
        invoice_line_id=BIGINT,
        invoice_id=BIGINT,
        stock_item_id=BIGINT,
        quantity=INT,
        unit_price=DOUBLE,
    ),
    key=("invoice_line_id",),
)

LEDGER_ENTRIES = TableSpec(
    name="Sales.LedgerEntries",
    schema=schema_of(
        entry_id=BIGINT,
        ledger=STRING,
        invoice_id=BIGINT,
        entry_date=DATE,
        amount=DOUBLE,
    ),
    key=("entry_id",),
)

PUBLISHED_SPECS = (INVOICES, ORDERS)

# Known data types of the columns that some publishers add to these tables.
ADDED_COLUMN_TYPES = {"BranchCode": STRING, "RushLevel": INT}

BACKORDER_FOREIGN_KEY = ForeignKey(ORDERS, "backorder_order_id", ORDERS)
INVOICE_FOREIGN_KEYS = (
    ForeignKey(INVOICE_LINES, "invoice_id", INVOICES),
    ForeignKey(LEDGER_ENTRIES, "invoice_id", INVOICES),
)
FOREIGN_KEYS = (
    BACKORDER_FOREIGN_KEY,
    ForeignKey(INVOICES, "order_id", ORDERS),
    *INVOICE_FOREIGN_KEYS,
)


def add_confirmed_delivery(invoices: DataFrame) -> DataFrame:
    """Add delivery time and recipient columns parsed from each invoice's JSON delivery report."""
    report = json_objects.parse_string_fields(
        "returned_delivery_data", ["deliveredAt", "signedBy"]
    )
    return (
        invoices.selectExpr("*", f"{report} AS _report")
        .selectExpr(
            "*",
            f"{wire.try_parse_timestamp_seconds('_report.deliveredAt')} AS confirmed_delivery_time",
            "_report.signedBy AS confirmed_received_by",
        )
        .drop("_report")
    )


INVOICES_WITH_DELIVERY = replace(INVOICES, compute=add_confirmed_delivery)

# Subscriber-side specs of the published tables, including computed columns that are never sent.
REPLICATED_SPECS = (INVOICES_WITH_DELIVERY, ORDERS)
