"""Declared schemas of the raw input tables.

Reading with a declared schema skips schema inference (a footer-reading job per table) and pins
the types the operators rely on: money as decimal(18,2), zoneless timestamps, numbers that
arrive as text kept as text until the operators read them.
"""

from __future__ import annotations

INPUT_SCHEMAS = {
    "box_log": "tracking string, order_date string, weight double, dimensions string, order_ref string",
    "fedex_invoices": (
        "tracking_prefix string, tracking_id string, invoice_date date, actual_weight double, "
        "height string, length string, width string, net_charge decimal(18,2)"
    ),
    "ups_invoices": (
        "tracking string, transaction_date date, invoice_date date, entered_weight double, "
        "billed_weight double, package_dimensions string, keyed_dimensions string, "
        "charge_description string, net_charge decimal(18,2)"
    ),
    "usps_monthly": (
        "tracking string, postmark_ts timestamp_ntz, transaction_ts string, weight double, height double, "
        "length double, width double, net_charge decimal(18,2)"
    ),
    "usps_weekly": (
        "tracking string, postmark_ts timestamp_ntz, transaction_ts string, weight double, height double, "
        "length double, width double, net_charge decimal(18,2)"
    ),
    "shipping_lines": (
        "line_id bigint, order_id string, order_date date, fulfillment_order string, tracking string, "
        "sku string, uom string, uom_qty double, quantity double, estimated_cost decimal(18,2)"
    ),
    "sku_catalog": (
        "sku string, uom string, uom_qty double, base_unit string, spec_weight double, spec_height double, "
        "spec_length double, spec_width double, catalog_weight string, catalog_height string, "
        "catalog_length string, catalog_width string"
    ),
    "sales_facts": (
        "tracking string, parent_sku string, order_ts timestamp_ntz, sales_status string, "
        "total_sales decimal(18,2), total_cost decimal(18,2)"
    ),
    "usps_report_files": "file_name string, received_ts timestamp_ntz, content binary",
}
