"""One function per named query, each taking ``(spark, input_dir)``.

``input_dir`` is a folder holding the raw input tables as ``<name>.parquet``. Queries run for the
default run date (``RunConfig().as_of``); the operators and plans take any ``RunConfig``. Queries
that publish tables or logs keep them under the session's ``spark.checkpoint.dir`` (see
``plans.workspace``), in a folder per input data set.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.config import RunConfig
from cartonwise.operators import carriers, cleaning, clustering, forecast, outcomes, reports, sketches, weight_model
from cartonwise.plans import runs
from cartonwise.plans.ingest import ReportStore
from cartonwise.plans.sinks import export_chunks
from cartonwise.plans.weekly import WeeklyPlan
from cartonwise.plans.workspace import workspace
from cartonwise.sources.csv import read_csv_table, write_csv_table
from cartonwise.sources.tables import INPUT_TABLES, InputTables
from cartonwise.streaming import incremental


def _plan(spark: SparkSession, input_dir: str, cfg: RunConfig = RunConfig()) -> WeeklyPlan:
    return WeeklyPlan(InputTables(spark, input_dir), cfg)


# Conforming carrier feeds ---------------------------------------------------------------------


def dimension_text_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct dimension text of the packing log and UPS lines as three numbers."""
    t = InputTables(spark, input_dir)
    return carriers.dimension_text_parse(t.box_log, t.ups_invoices)


def box_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Packing-log fallback measurements: records with a valid order date, dims parsed."""
    return _plan(spark, input_dir).box


def usps_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly and weekly postage feeds aligned, windowed, deduplicated per feed and stacked."""
    return _plan(spark, input_dir).usps_feed


def fedex_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """FedEx parcels of the lookback with blank dims filled from the packing log."""
    return _plan(spark, input_dir).fedex


def ups_resolved_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every UPS line of the lookback with its weight and one chosen dimension source."""
    return _plan(spark, input_dir).ups_lines


def ups_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """One UPS measurement per tracking: best dimension source, then latest invoice."""
    return _plan(spark, input_dir).ups


def usps_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """USPS parcels of the lookback, missing measures filled from the packing log."""
    return _plan(spark, input_dir).usps


def carrier_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """FedEx, UPS and USPS measurements stacked into one parcel table."""
    return _plan(spark, input_dir).parcels


# Attribution ----------------------------------------------------------------------------------


def single_sku_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders of the lookback naming exactly one distinct SKU."""
    return _plan(spark, input_dir).orders


def parcel_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parcels joined to the single-pack lines of single-SKU orders by tracking."""
    return _plan(spark, input_dir).attributed


def measurement_query(spark: SparkSession, input_dir: str) -> DataFrame:
    """Largest measures per parcel, SKU and invoice, ranked by recency, with supplier specs."""
    return _plan(spark, input_dir).measurements


def sales_window_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales rows of the lookback with the columns the weekly job uses."""
    return _plan(spark, input_dir).sales_rows


def sales_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measurements with sales status, revenue and cost, and the normalised unit."""
    return _plan(spark, input_dir).enriched


def uom_normalization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct unit spelling of the order lines with its normalised code."""
    return _plan(spark, input_dir).uom_codes


# Cleaning -------------------------------------------------------------------------------------


def latest_per_shipment(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per tracking, SKU and unit: latest invoice, then latest transaction."""
    return _plan(spark, input_dir).latest


def invoice_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standalone repair: gaps filled from older invoices, newest invoice row kept."""
    return cleaning.invoice_backfill(_plan(spark, input_dir).enriched)


def weight_mode_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing weights filled with the most frequent weight of the SKU and unit."""
    return _plan(spark, input_dir).imputed.select(
        "tracking", "sku", "uom_norm", "weight", "height", "length", "width"
    )


def parcel_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the parcel history (replacing the previous snapshot) and return it as written."""
    plan = WeeklyPlan(InputTables(spark, input_dir), RunConfig(), history_path=workspace(spark, input_dir, "history"))
    return plan.history


def iqr_outlier_mask(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures outside their SKU and unit's interquartile fences blanked out."""
    return _plan(spark, input_dir).masked.select(
        "tracking", "sku", "uom", "uom_norm", "weight", "height", "length", "width"
    )


def median_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Blanked measures filled with the median of the surviving values (repaired parcels)."""
    return _plan(spark, input_dir).repaired


def original_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each parcel's measures before outlier repair beside the repaired ones."""
    plan = _plan(spark, input_dir)
    return cleaning.original_measurements(plan.history, plan.repaired)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL count per column of every raw input table, with row counts."""
    t = InputTables(spark, input_dir)
    return cleaning.null_profile({name: t.table(name) for name in INPUT_TABLES})


# Prediction and compliance --------------------------------------------------------------------


def box_bin_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repaired parcels grouped into two-inch box cells per SKU and raw unit."""
    return _plan(spark, input_dir).bins


def modal_box_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most frequent box cell per SKU and raw unit, rounded."""
    return _plan(spark, input_dir).modal


def supplier_spec(spark: SparkSession, input_dir: str) -> DataFrame:
    """One supplier specification and base-unit flag per SKU and raw unit."""
    return _plan(spark, input_dir).spec


def base_unit_upload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted box and weight of base units, ready for the catalog upload."""
    return _plan(spark, input_dir).upload


def prediction_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The published predictions with supplier limits and out-of-band alerts."""
    return _plan(spark, input_dir).predictions


def sku_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median measured and specified weight and dimension sums per SKU and unit."""
    return _plan(spark, input_dir).medians


def compliance_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median weight and dims labelled under, within or over the supplier band."""
    return _plan(spark, input_dir).flags


# Sales ----------------------------------------------------------------------------------------


def monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly revenue per SKU and unit over the repaired parcels."""
    return _plan(spark, input_dir).monthly


def sales_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean month-on-month relative change of revenue per SKU and unit."""
    return _plan(spark, input_dir).trend


def sku_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compliance rows with monthly revenue columns and the trend (the metrics table)."""
    return _plan(spark, input_dir).metrics()


# Costs and drift ------------------------------------------------------------------------------


def carrier_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net charge per parcel and billing date from all three carriers."""
    return _plan(spark, input_dir).charges


def shipment_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Billed and estimated cost per billed parcel and order line of the last two weeks."""
    return _plan(spark, input_dir).shipment_costs


def cost_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cost log: relative change of billed over estimated cost, with the ISO week."""
    return _plan(spark, input_dir).cost_log


def shipment_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each billed parcel with its predicted package dims and weight."""
    return _plan(spark, input_dir).manifest


def catalog_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Base-unit predictions beside the catalog's current values, with relative changes."""
    return _plan(spark, input_dir).drift


# Reports --------------------------------------------------------------------------------------


def facet_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Selectable values of the report filters."""
    p = _plan(spark, input_dir)
    return reports.facet_values(p.history, p.metrics(), p.drift, p.cost_log)


def sku_history_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parcel history rows of the chosen SKUs and units (all by default)."""
    return reports.sku_history_report(_plan(spark, input_dir).history)


def sku_prediction_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Final predictions with lower and upper supplier limits (all by default)."""
    return reports.sku_prediction_report(_plan(spark, input_dir).predictions)


def measure_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts of each measure per SKU and unit in bins of width 0.1."""
    return reports.measure_histogram(_plan(spark, input_dir).history)


def flag_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and share of metrics rows per weight flag and per dims flag."""
    return reports.flag_distribution(_plan(spark, input_dir).flags)


def compliance_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compliance metrics with the last four months of revenue and the trend (all flags)."""
    return reports.compliance_report(_plan(spark, input_dir).metrics())


def period_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cost log rows in the chosen invoice dates and weeks (all by default)."""
    return reports.period_filter(_plan(spark, input_dir).cost_log)


def period_filter_chosen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cost log rows of three chosen invoice dates that lie in two chosen ISO weeks."""
    dates = [dt.date(2025, 6, 4), dt.date(2025, 6, 10), dt.date(2025, 6, 12)]
    return reports.period_filter(_plan(spark, input_dir).cost_log, dates, [24, 25])


def drift_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """SKUs compared and drift rows whose weight or dims went up or down."""
    return reports.drift_summary(_plan(spark, input_dir).drift)


def drift_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each drift row's weight and dims labelled up, down or unchanged."""
    return reports.drift_detail(_plan(spark, input_dir).drift)


def drift_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted beside catalog measures for chosen pairs (all by default)."""
    return reports.drift_drilldown(_plan(spark, input_dir).drift)


def drift_drilldown_chosen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted beside catalog measures for the SKUs and units whose weight went up."""
    drift = materialize(_plan(spark, input_dir).drift)
    heavier = reports.drift_detail(drift).filter("weight_status = 'up'").select("sku", "uom")
    return reports.drift_drilldown(drift, heavier)


def cost_deviation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dollar and relative deviation of billed from estimated cost per cost row."""
    return reports.cost_deviation(_plan(spark, input_dir).cost_log)


def cost_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows above and below estimate, totals and the gap between totals."""
    return reports.cost_summary(_plan(spark, input_dir).cost_log)


def cost_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overruns ranked by relative deviation, zero estimates first, with percent labels."""
    return reports.cost_ranking(reports.cost_deviation(_plan(spark, input_dir).cost_log))


def cost_ranking_under(spark: SparkSession, input_dir: str) -> DataFrame:
    """Savings ranked by relative deviation, largest first, with percent labels."""
    return reports.cost_ranking(reports.cost_deviation(_plan(spark, input_dir).cost_log), "under")


def parcel_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Billed parcels per carrier, and how many reach an order, a SKU and the parcel history."""
    plan = _plan(spark, input_dir)
    plan.parcels = materialize(plan.parcels)  # read three times: by itself, with SKUs, in the history
    return reports.parcel_coverage(plan.parcels, plan.inputs.shipping_lines, plan.attributed, plan.history)


def missing_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordered SKUs and units without a prediction, and where their parcels were lost."""
    cfg, plan = RunConfig(), _plan(spark, input_dir)
    plan.parcels = materialize(plan.parcels)  # read by itself, with SKUs and in the predictions
    since = carriers.months_before(cfg.as_of, cfg.order_months)
    lines = plan.inputs.shipping_lines.filter(F.col("order_date").between(F.lit(since), F.lit(cfg.as_of)))
    return outcomes.missing_predictions(lines, plan.parcels, plan.attributed, plan.predictions)


def sku_shipping_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each SKU and unit earns after goods cost and billed shipping."""
    plan = _plan(spark, input_dir)
    return outcomes.sku_shipping_margin(plan.history, plan.charges)


def previous_week_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Postage rows of the previous Monday-to-Sunday week with the period label."""
    return reports.previous_week_window(InputTables(spark, input_dir).usps_weekly, RunConfig().as_of)



# Publishing jobs ------------------------------------------------------------------------------


def _folder(spark: SparkSession, input_dir: str) -> str:
    return workspace(spark, input_dir, "weekly")


def usps_report_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load new report workbooks into the weekly feed; returns every report row loaded so far."""
    cfg = RunConfig()
    store = ReportStore(spark, _folder(spark, input_dir) + "/reports")
    store.load(InputTables(spark, input_dir).usps_report_files, cfg.as_of)
    return store.loaded_rows()


def weekly_prediction_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weekly prediction job: ingest, publish history, predictions, uploads, log, metrics."""
    return runs.weekly_prediction_run(InputTables(spark, input_dir), _folder(spark, input_dir))


def weekly_cost_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weekly cost job: cost log of the last two weeks, replaced by invoice date."""
    return runs.weekly_cost_run(InputTables(spark, input_dir), _folder(spark, input_dir))


def weekly_drift_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weekly drift job: drift log replaced for the run date, manifest written."""
    return runs.weekly_drift_run(InputTables(spark, input_dir), _folder(spark, input_dir))


def upload_chunk_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The upload set written as balanced CSV files of at most 5,000 rows."""
    cfg = RunConfig()
    upload = _plan(spark, input_dir, cfg).upload
    return export_chunks(upload, _folder(spark, input_dir) + "/upload", cfg.as_of, cfg.chunk_rows)


def prediction_log_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Two weekly runs and a rerun of the second into a fresh log; returns the log afterwards."""
    log_path = workspace(spark, input_dir, "prediction_log_runs", uuid.uuid4().hex)
    dates = [dt.date(2025, 6, 9), dt.date(2025, 6, 16), dt.date(2025, 6, 16)]
    return runs.prediction_log_runs(InputTables(spark, input_dir), log_path, dates)


def weekly_prediction_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """The prediction log rebuilt for every Monday from 2025-03-03 to 2025-06-16, resumable."""
    dates = runs.mondays(dt.date(2025, 3, 3), dt.date(2025, 6, 16))
    return runs.weekly_prediction_backfill(InputTables(spark, input_dir), workspace(spark, input_dir, "backfill"), dates)


def prediction_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spans of weekly runs since March 2025 in which a SKU's prediction stayed the same."""
    return outcomes.prediction_changes(weekly_prediction_backfill(spark, input_dir))


def catalog_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """The catalog after the week's upload; upload rows that fit none of its rows are set aside."""
    return runs.load_catalog(InputTables(spark, input_dir), workspace(spark, input_dir, "catalog"))


def report_log_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drift and cost logs rebuilt for every Monday since March 2025, as headline figures per ISO week."""
    dates = runs.mondays(dt.date(2025, 3, 3), dt.date(2025, 6, 16))
    return runs.report_log_backfill(InputTables(spark, input_dir), workspace(spark, input_dir, "report_backfill"), dates)


def dated_sku_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """One SKU's parcels and predictions written as date-stamped CSV extracts; returns the parcels."""
    return runs.sku_extracts(InputTables(spark, input_dir), workspace(spark, input_dir, "extracts"), "HX-10000A")


PUBLISHED_PREDICTION_SCHEMA = (
    "sku string, uom string, uom_norm string, box_key string, weight double, height double, "
    "length double, width double, n bigint, length_girth double, uom_qty double, base_unit boolean, "
    "final_weight double, final_height double, final_length double, final_width double"
)


def published_csv_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the predictions as CSV with a header and read them back under the declared schema."""
    cols = [c.split(" ")[0] for c in PUBLISHED_PREDICTION_SCHEMA.split(", ")]
    path = workspace(spark, input_dir, "published", "predictions_csv")
    write_csv_table(_plan(spark, input_dir).predictions.select(*cols), path)
    return read_csv_table(spark, path, PUBLISHED_PREDICTION_SCHEMA)


# Incremental jobs -----------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, input_dir: str) -> str:
    return workspace(spark, input_dir, "streams")


def _schema(spark: SparkSession, input_dir: str, name: str):
    return InputTables(spark, input_dir).table(name).schema


def usps_report_ingest_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report loader as a restartable stream over arriving files."""
    return incremental.report_ingest_stream(
        spark, input_dir, _stream_folder(spark, input_dir), RunConfig().as_of,
        _schema(spark, input_dir, "usps_report_files"),
    )


def invoice_charge_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """FedEx and UPS charge totals per parcel kept current as lines arrive."""
    return incremental.invoice_charge_stream(
        spark, input_dir, _stream_folder(spark, input_dir),
        _schema(spark, input_dir, "fedex_invoices"), _schema(spark, input_dir, "ups_invoices"),
    )


def ups_measurement_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """The best UPS measurement per tracking kept current as lines arrive."""
    box = carriers.box_measurements(InputTables(spark, input_dir).box_log)
    return incremental.ups_measurement_stream(
        spark, input_dir, _stream_folder(spark, input_dir), _schema(spark, input_dir, "ups_invoices"), box,
    )


def cost_overrun_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Billed-over-estimate parcel lines kept current as charges arrive."""
    names = ["fedex_invoices", "ups_invoices", "usps_monthly", "usps_weekly"]
    schemas = {n: _schema(spark, input_dir, n) for n in names}
    shipping = InputTables(spark, input_dir).shipping_lines
    return incremental.cost_overrun_stream(
        spark, input_dir, _stream_folder(spark, input_dir), schemas, shipping
    )


# Approximate statistics and alternative models -----------------------------------------------


def approx_measure_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate quartiles of each measure per SKU and unit (rank error 1%)."""
    return sketches.approx_measure_quartiles(_plan(spark, input_dir).history)


def approx_weekly_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct parcels billed per carrier and ISO week."""
    t = InputTables(spark, input_dir)
    return sketches.approx_weekly_parcels(t.fedex_invoices, t.ups_invoices, t.usps_monthly, t.usps_weekly)


def box_cluster_dbscan(spark: SparkSession, input_dir: str) -> DataFrame:
    """The densest cluster of each SKU's boxes (grid DBSCAN) as its predicted box."""
    return clustering.box_cluster_prediction(_plan(spark, input_dir).repaired)


def monthly_sales_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next month's revenue per SKU and unit from a least-squares trend line."""
    return forecast.monthly_sales_forecast(_plan(spark, input_dir).monthly)


def weight_model_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing weights filled by a linear model of dims, pack size and spec."""
    return weight_model.weight_model_imputation(materialize(_plan(spark, input_dir).latest))  # read by every fit


def shipping_cost_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cost lines of the last two weeks with the cost learned from earlier invoices."""
    return runs.learned_shipping_costs(InputTables(spark, input_dir))


def prediction_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Error of predictions made from parcels before 2025-05-19 on the parcels shipped since."""
    return runs.prediction_backtest(InputTables(spark, input_dir), dt.date(2025, 5, 19))


def weight_model_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean absolute error of the learned weight model and of the group mode on held-out parcels."""
    return weight_model.holdout_error(materialize(_plan(spark, input_dir).latest))
