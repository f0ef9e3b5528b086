"""Hand-computed metrics, compliance rows, repaired measures and prediction spans; the learned shipping cost."""

import datetime as dt
from decimal import Decimal
from cartonwise.operators import cleaning, reports, sales

D = dt.date


def test_metrics_have_a_column_per_month_and_null_without_sales(spark):
    monthly = spark.createDataFrame(
        [("2025-03", "A", "EA", Decimal("100.00")), ("2025-05", "A", "EA", Decimal("150.00")), ("2025-04", "B", "EA", Decimal("-8.00")),
         ("2025-05", "B", "EA", Decimal("4.00"))], "month string, sku string, uom_norm string, total_sales decimal(28,2)")
    flags = spark.createDataFrame([("A", "EA", "over"), ("B", "EA", "under"), ("C", "EA", "within")], "sku string, uom_norm string, weight_flag string")
    got = {r.sku: tuple(r)[3:] for r in sales.sku_metrics(flags, monthly).collect()}
    # A: April repeats March, then half more in May, over two changes. B begins in April: (4 + 8) / -8.
    assert got == {"A": (100.0, 0.0, 150.0, 0.25), "B": (0.0, -8.0, 4.0, -1.5), "C": (None, None, None, None)}


def test_compliance_report_shows_chosen_flags_and_the_last_months(spark):
    names = ["sku", "uom_norm", "base_unit", "weight", "spec_weight", "limit_weight", "dim_sum", "spec_dim_sum", "limit_dim_sum",
             "weight_flag", "dim_flag", "2025-02", "2025-03", "2025-04", "trend"]
    rows = [("A", "EA", True, 1.0, 1.0, 1.1, 9.0, 9.0, 9.9, "over", "within", 1.0, 2.0, 3.0, -0.1),
            ("B", "EA", True, 1.0, 1.0, 1.1, 9.0, 9.0, 9.9, "over", "under", 1.0, 2.0, 3.0, 0.1),
            ("C", "EA", True, 1.0, 1.0, 1.1, 9.0, 9.0, 9.9, "within", "within", 1.0, 2.0, 3.0, 0.1),
            ("D", "EA", True, 1.0, 1.0, 1.1, 9.0, 9.0, 9.9, "over", "within", 1.0, 2.0, 3.0, 0.0)]
    got = reports.compliance_report(spark.createDataFrame(rows, names), ["over"], ["within"], months=2)
    assert got.columns[11:] == ["2025-03", "2025-04", "trend", "trend_down"]
    assert sorted((r.sku, r.trend_down) for r in got.collect()) == [("A", True), ("D", False)]


def test_original_measures_stand_beside_repaired_ones(spark):
    cols = cleaning.REPAIRED_COLUMNS
    kinds = {"tran_ts": "timestamp_ntz", "invoice_ts": "timestamp_ntz", "total_sales": "decimal(18,2)", "total_cost": "decimal(18,2)",
             **{c: "double" for c in cols if c == "uom_qty" or c.split("_")[-1] in cleaning.MEASURES}}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in cols)
    row = lambda i, weight: tuple({"tracking": str(i), "sku": "A", "uom": "each", "uom_norm": "EA", "weight": weight, "height": 3.0,
                                   "length": 2.0, "width": 1.0}.get(c) for c in cols)
    history = spark.createDataFrame([row(i, w) for i, w in enumerate([5.0, 5.0, 5.5, 6.0, 60.0])], schema)
    got = cleaning.original_measurements(history, cleaning.median_repair(history))
    assert {r.tracking: (r.weight_original, r.weight) for r in got.collect()} == {
        "0": (5.0, 5.0), "1": (5.0, 5.0), "2": (5.5, 5.5), "3": (6.0, 6.0), "4": (60.0, 5.25)}
