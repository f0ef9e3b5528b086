"""Hand-computed cases for the operators, on small rows built here (odd rows included)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartonwise.config import RunConfig
from cartonwise.operators import attribution, carriers, cleaning, compliance, costs, prediction, reports, sales
from cartonwise.plans.sinks import chunk_sizes

AS_OF = dt.date(2025, 6, 16)
CFG = RunConfig(as_of=AS_OF)
D = dt.date


def box_log(spark, rows):
    return spark.createDataFrame(rows, "tracking string, order_date string, weight double, dimensions string, order_ref string")


def test_box_measurements_dims_and_dates(spark):
    rows = [("A", "2025-06-01", 1.0, "12x10x4", "r1"), ("B", "6/1/2025", 1.0, "1x2", "r2"),
            ("C", "2025-06-01", 1.0, None, "r3"), ("D", "2025-06-01", 1.0, "12x10", "r4"),
            ("E", "n/a", 1.0, "12x10x4", "r5"), ("F", "", 1.0, "12x10x4", "r6"), ("G", None, 1.0, "1x1x1", "r7")]
    got = {r.tracking: (r.height, r.length, r.width) for r in carriers.box_measurements(box_log(spark, rows)).collect()}
    assert got == {"A": (12.0, 10.0, 4.0), "B": (0.0, 0.0, 0.0), "C": (0.0, 0.0, 0.0), "D": (12.0, 10.0, None)}


def test_fedex_blank_dims_fall_back_but_zero_text_and_weight_do_not(spark):
    fedex = spark.createDataFrame(
        [("T", "1", D(2025, 6, 1), None, "", "0", "5", Decimal("3.00")),
         ("T", "1", D(2025, 3, 16), 1.0, "1", "1", "1", Decimal("3.00"))],
        "tracking_prefix string, tracking_id string, invoice_date date, actual_weight double, height string, "
        "length string, width string, net_charge decimal(18,2)")
    box = carriers.box_measurements(box_log(spark, [("T1", "2025-05-30", 2.0, "9x8x7", "r")]))
    got = carriers.fedex_measurements(fedex, box, CFG).collect()
    assert len(got) == 1  # the 03-16 invoice is on the cutoff day and is dropped
    r = got[0]
    assert (r.height, r.length, r.width, r.weight, r.order_ref) == (9.0, 0.0, 5.0, None, "r")


def ups_rows(spark, rows):
    return spark.createDataFrame(rows, "tracking string, transaction_date date, invoice_date date, entered_weight double, "
                                       "billed_weight double, package_dimensions string, keyed_dimensions string, "
                                       "charge_description string, net_charge decimal(18,2)")


def test_ups_weight_fallback_and_dimension_source(spark):
    box = carriers.box_measurements(box_log(spark, [("U2", "2025-05-30", 2.0, "9x8x7", "r")]))
    ups = ups_rows(spark, [
        ("U1", D(2025, 6, 1), D(2025, 6, 2), 0.0, 3.0, "10x9x8", "", "Ground", Decimal("1.00")),
        ("U1", D(2025, 6, 1), D(2025, 6, 9), 0.0, 3.0, "  ", "11x9x8", "Audit", Decimal("1.00")),
        ("U2", D(2025, 6, 1), D(2025, 6, 2), 0.0, 0.0, None, "1x1", "Ground", Decimal("1.00")),
    ])
    lines = carriers.ups_resolved_lines(ups, box, CFG)
    best = {r.tracking: r for r in carriers.ups_measurements(lines).collect()}
    assert (best["U1"].height, best["U1"].invoice_date, best["U1"].weight) == (10.0, D(2025, 6, 2), 3.0)
    assert (best["U2"].weight, best["U2"].height, best["U2"].width) == (2.0, 9.0, 7.0)


def shipping(spark, rows):
    return spark.createDataFrame(rows, "line_id long, order_id string, order_date date, fulfillment_order string, "
                                       "tracking string, sku string, uom string, uom_qty double, quantity double, "
                                       "estimated_cost decimal(18,2)")


def test_single_sku_orders_and_single_pack_lines(spark):
    lines = shipping(spark, [
        (1, "O1", D(2025, 6, 1), "F1", "T1", "A", "EA", 1.0, 1.0, Decimal("5")),
        (2, "O1", D(2025, 6, 1), "F1", "T1", "A", "EA", 1.0, 1.0, Decimal("5")),
        (3, "O2", D(2025, 6, 1), "F2", "T2", "A", "EA", 1.0, 1.0, Decimal("5")),
        (4, "O2", D(2025, 6, 1), "F2", "T2", "B", "EA", 1.0, 1.0, Decimal("5")),
        (5, "O3", D(2025, 6, 1), "F3", "T3", "C", "CASE_6", 6.0, 6.0, Decimal("5")),
        (6, "O4", D(2025, 6, 1), "F4", "T4", "D", "EA", 1.0, 2.0, Decimal("5")),
        (7, "O5", D(2025, 6, 1), "F5", "T5", "E", "EA", 1.0, 0.0, Decimal("5")),
        (8, "O6", D(2025, 6, 1), "F6", "  ", "F", "EA", 1.0, 1.0, Decimal("5")),
        (9, "O7", D(2025, 1, 1), "F7", "T7", "G", "EA", 1.0, 1.0, Decimal("5")),
    ])
    orders = attribution.single_sku_orders(lines, CFG)
    assert {r.order_id: r.sku for r in orders.collect()} == {"O1": "A", "O3": "C", "O4": "D", "O5": "E", "O6": "F"}
    packs = attribution.single_pack_lines(lines, orders)
    assert sorted(r.line_id for r in packs.collect()) == [1, 2, 5]


def enriched_rows(spark, rows):
    cols = ("tran_ts timestamp_ntz, invoice_ts timestamp_ntz, tracking string, sku string, uom string, uom_norm string, "
            "uom_qty double, invoice_rank int, weight double, height double, length double, width double, "
            "spec_weight double, spec_height double, spec_length double, spec_width double, base_unit string, "
            "sales_status string, total_sales decimal(18,2), total_cost decimal(18,2)")
    return spark.createDataFrame(rows, cols)


def ts(day):
    return dt.datetime(2025, 6, day)


def row(tran, inv, tracking="T", sku="A", weight=1.0, dims=(3.0, 2.0, 1.0), spec=(1.0, 3.0, 2.0, 1.0), base="True",
        sales=None, uom="EA"):
    return (tran, inv, tracking, sku, uom, "EA", 1.0, 1, weight, *dims, *spec, base, None, sales, None)


def test_latest_per_shipment_orders_invoice_then_transaction(spark):
    df = enriched_rows(spark, [row(ts(1), ts(5)), row(ts(3), ts(5)), row(ts(4), ts(4)), row(None, ts(9))])
    got = cleaning.latest_per_shipment(df).collect()
    assert [(r.tran_ts, r.invoice_ts) for r in got] == [(ts(3), ts(5))]


def test_mode_imputation_takes_smallest_of_tied_modes(spark):
    df = enriched_rows(spark, [row(ts(1), ts(2), tracking=f"T{i}", weight=w) for i, w in enumerate([3.0, 3.0, 1.0, 1.0, None, 0.0])])
    got = sorted((r.tracking, r.weight) for r in cleaning.weight_mode_imputation(df).collect())
    assert got == [("T0", 3.0), ("T1", 3.0), ("T2", 1.0), ("T3", 1.0), ("T4", 1.0), ("T5", 1.0)]


def test_history_fills_height_sorts_dims_and_drops_incomplete(spark):
    df = enriched_rows(spark, [row(ts(1), ts(2), tracking="T1", dims=(None, 8.0, 4.0), spec=(1.0, 2.0, 9.0, 5.0)),
                               row(ts(1), ts(2), tracking="T2", dims=(10.0, None, 4.0))])
    got = cleaning.parcel_history(cleaning.weight_mode_imputation(df)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.height, r.length, r.width) == (8.0, 4.0, 0.0)
    assert (r.spec_height, r.spec_length, r.spec_width) == (9.0, 5.0, 2.0)


@pytest.mark.parametrize("values,expected", [([1, 2, 3, 4, 100], [1, 2, 3, 4, 2.5]), ([5, 5, 5, 5, 6], [5, 5, 5, 5, 5])])
def test_iqr_mask_and_median_repair(spark, values, expected):
    df = enriched_rows(spark, [row(ts(1), ts(2), tracking=f"T{i}", weight=float(v)) for i, v in enumerate(values)])
    history = cleaning.parcel_history(cleaning.weight_mode_imputation(df))
    got = sorted((r.tracking, r.weight) for r in cleaning.median_repair(history).collect())
    assert [w for _, w in got] == [float(e) for e in expected]


def repaired_rows(spark, boxes):
    rows = [row(ts(1), ts(2), tracking=f"T{i}", weight=w, dims=d) for i, (d, w) in enumerate(boxes)]
    return cleaning.parcel_history(cleaning.weight_mode_imputation(enriched_rows(spark, rows)))


@pytest.mark.parametrize("boxes,expected", [
    ([((10, 8, 4), 1.0), ((11, 9, 5), 2.0), ((14, 8, 4), 3.0)], ("5_4_2", 11.0, 9.0, 5.0, 1.5, 2)),
    ([((10, 8, 4), 1.0), ((14, 8, 4), 1.0)], ("7_4_2", 14.0, 8.0, 4.0, 1.0, 1)),
    ([((20, 4, 2), 1.0), ((8, 6, 6), 1.0)], ("10_2_1", 20.0, 4.0, 2.0, 1.0, 1)),
])
def test_modal_box(spark, boxes, expected):
    boxes = [(tuple(float(x) for x in d), w) for d, w in boxes]
    modal = prediction.modal_box(prediction.box_bin_stats(repaired_rows(spark, boxes))).collect()
    assert len(modal) == 1
    r = modal[0]
    assert (r.box_key, r.height, r.length, r.width, r.weight, r.n) == expected


def test_prediction_limits_alerts_and_flags(spark):
    modal = spark.createDataFrame(
        [("A", "EA", "k", 0.9, 10.0, 8.0, 4.0, 3, 34.0), ("B", "EA", "k", 2.0, 10.0, 8.0, 4.0, 3, 34.0),
         ("C", "CASE_6", "k", 9.0, 20.0, 10.0, 8.0, 3, 56.0)],
        "sku string, uom string, box_key string, weight double, height double, length double, width double, n long, length_girth double")
    spec = spark.createDataFrame(
        [("A", "EA", 1.0, True, 0.5, 6.0, 4.0, 2.0), ("B", "EA", 1.0, True, 0.0, 6.0, 4.0, 2.0),
         ("C", "CASE_6", 6.0, False, 5.0, 1.0, 1.0, 1.0)],
        "sku string, uom string, uom_qty double, base_unit boolean, spec_weight double, spec_height double, spec_length double, spec_width double")
    got = {r.sku: r for r in compliance.prediction_table(modal, spec).collect()}
    a = got["A"]
    assert (a.limit_weight, a.limit_height, a.limit_length, a.limit_width) == (0.81, 9.0, 7.0, 5.0)
    assert (a.alert_weight, a.alert_height, a.alert_length, a.alert_width) == (True, True, True, False)
    assert not any([got["B"].alert_weight, got["B"].alert_height, got["B"].alert_length, got["B"].alert_width])
    assert got["C"].spec_weight is None and got["C"].limit_weight is None and got["C"].alert_weight is False
    assert got["C"].final_weight == 9.0


def test_compliance_flags_zero_spec_reads_overweight(spark):
    df = enriched_rows(spark, [row(ts(1), ts(2), tracking="T1", weight=2.0, spec=(0.0, 6.0, 4.0, 2.0)),
                               row(ts(1), ts(2), tracking="T2", sku="N", weight=2.0, base="0")])
    repaired = cleaning.median_repair(cleaning.parcel_history(cleaning.weight_mode_imputation(df)))
    got = {r.sku: r for r in compliance.compliance_flags(compliance.sku_medians(repaired)).collect()}
    assert got["A"].weight_flag == "Overweight" and got["A"].limit_weight == 0.31
    assert (got["N"].weight_flag, got["N"].dim_flag, got["N"].spec_weight) == ("No spec", "No spec", None)


def test_sales_trend_forward_fills_gaps(spark):
    monthly = spark.createDataFrame(
        [("2025-01", "A", "EA", Decimal("100")), ("2025-03", "A", "EA", Decimal("150")),
         ("2025-03", "B", "EA", Decimal("80")), ("2025-04", "B", "EA", Decimal("40")),
         ("2025-04", "C", "EA", Decimal("50")), ("2025-02", "Z", "EA", Decimal("1"))],
        "month string, sku string, uom_norm string, total_sales decimal(28,2)")
    got = {r.sku: r.trend for r in sales.sales_trend(monthly).collect()}
    assert (got["A"], got["B"], got["C"]) == (0.17, -0.5, 0.0)


def test_charges_and_costs(spark):
    fedex = spark.createDataFrame([("P", "1", D(2025, 6, 10), Decimal(x)) for x in ("5", "5", "2")],
                                  "tracking_prefix string, tracking_id string, invoice_date date, net_charge decimal(18,2)")
    ups = ups_rows(spark, [("U1", D(2025, 6, 9), D(2025, 6, 10), 1.0, 1.0, "", "", "x", Decimal(x)) for x in ("5", "5", "2")])
    feed = spark.createDataFrame([(ts(9), ts(10), "S1", Decimal(x)) for x in ("5", "5", "2")],
                                 "tran_ts timestamp_ntz, invoice_ts timestamp_ntz, tracking string, net_charge decimal(18,2)")
    charges = costs.carrier_charges(fedex, ups, feed)
    got = sorted((r.carrier, r.net_charge) for r in charges.collect())
    assert got == [("fedex", Decimal("5.00")), ("ups", Decimal("12.00")), ("usps", Decimal("2.00")), ("usps", Decimal("5.00"))]
    lines = shipping(spark, [(1, "O1", D(2025, 6, 1), "F1", "U1", "A", "EA", 1.0, 1.0, Decimal("10")),
                             (2, "O1", D(2025, 6, 1), "F1", "U1", "A", "EA", 1.0, 1.0, Decimal("10"))])
    orders = attribution.single_sku_orders(lines, CFG)
    cost = costs.cost_variance(costs.shipment_costs(charges, lines, orders, CFG)).collect()
    assert [(r.cost, r.cost_change, r.iso_week) for r in cost] == [(Decimal("24.00"), 1.4, 24)]


def test_cost_change_zero_estimate_and_summary(spark):
    log = spark.createDataFrame([(Decimal("12"), Decimal("10")), (Decimal("5"), Decimal("10")), (Decimal("3"), Decimal("0"))],
                                "cost decimal(28,2), estimated_cost decimal(18,2)")
    changes = [r[0] for r in log.select(costs.relative_change(F.col("cost"), F.col("estimated_cost"))).collect()]
    assert changes == [0.2, -0.5, None]
    s = reports.cost_summary(log).collect()[0]
    assert (s.above, s.below, s.total_cost, s.total_estimate, s.gap_pct) == (2, 1, Decimal("20.00"), Decimal("20.00"), 0.0)


def test_previous_week_window_label(spark):
    weekly = spark.createDataFrame([(dt.datetime(2025, 5, 26, 0, 0, 1),), (dt.datetime(2025, 6, 1, 23, 59),),
                                    (dt.datetime(2025, 6, 2, 0, 0),)], "postmark_ts timestamp_ntz")
    got = reports.previous_week_window(weekly, D(2025, 6, 4)).collect()
    assert len(got) == 2 and got[0].period_label == "May 26th thru June 1st"


def test_histogram_bins_closed_on_the_right(spark):
    hist = spark.createDataFrame([("A", "EA", w, None, None, None) for w in (1.0, 1.04, 1.05, 1.06)],
                                 "sku string, uom_norm string, weight double, height double, length double, width double")
    got = sorted((round(r.bin_center, 6), r.n) for r in reports.measure_histogram(hist).collect())
    assert got == [(1.0, 3), (1.1, 1)]


def test_chunk_sizes_are_balanced():
    assert chunk_sizes(10001, 5000) == [3334, 3334, 3333]
    assert chunk_sizes(0, 5000) == []
    assert chunk_sizes(5000, 5000) == [5000]


def test_savings_are_labelled_half_to_even_without_a_signed_zero(spark):
    ratios = [-0.00125, -0.00001, -0.12345, None]
    rows = [(None, str(i), None, None, None, None, None, None, -1.0, r) for i, r in enumerate(ratios)]
    deviation = spark.createDataFrame(rows, "invoice_ts timestamp_ntz, tracking string, fulfillment_order string, sku string, "
                                      "uom string, uom_qty double, cost decimal(28,2), estimated_cost decimal(18,2), "
                                      "deviation double, deviation_ratio double")
    got = {r.tracking: (r["rank"], r.pct_label) for r in reports.cost_ranking(deviation, "under").collect()}
    assert got == {"3": (1, None), "2": (2, "-12.34%"), "0": (3, "-0.12%"), "1": (4, "0.00%")}
