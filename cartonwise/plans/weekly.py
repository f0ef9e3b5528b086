"""The weekly plan: every intermediate table of the prediction, cost and drift jobs.

``WeeklyPlan`` wires the operators together for one set of inputs and one run date. Each property
is a lazy DataFrame built once; nothing runs until a caller acts on one, except at two cuts:
the parcel history and the repaired parcels are written to the shared checkpoint folder. Both
feed several branches (group statistics joined back to their own rows), so without the cut every
later stage would re-plan and re-run the whole carrier and attribution lineage once per branch,
and a lost executor would recompute it from the raw feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from cartonwise.config import RunConfig
from cartonwise.operators import attribution, carriers, cleaning, compliance, costs, drift, prediction, sales
from cartonwise.checkpoints import materialize
from cartonwise.plans.sinks import write_snapshot
from cartonwise.sources.tables import InputTables


class WeeklyPlan:
    def __init__(self, inputs: InputTables, cfg: RunConfig = RunConfig(), history: DataFrame | None = None,
                 history_path: str | None = None):
        """``history`` replaces the parcel history by a given table; ``history_path`` publishes the
        computed history there (replacing the previous snapshot) instead of a scratch table."""
        self.inputs = inputs
        self.cfg = cfg
        self._history_override = history
        self._history_path = history_path

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it."""
        return materialize(df)

    # Conforming carrier feeds -------------------------------------------------------------
    @cached_property
    def box(self) -> DataFrame:
        return carriers.box_measurements(self.inputs.box_log)

    @cached_property
    def usps_feed(self) -> DataFrame:
        return carriers.usps_feed(self.inputs.usps_monthly, self.inputs.usps_weekly, self.cfg)

    @cached_property
    def fedex(self) -> DataFrame:
        return carriers.fedex_measurements(self.inputs.fedex_invoices, self.box, self.cfg)

    @cached_property
    def ups_lines(self) -> DataFrame:
        return carriers.ups_resolved_lines(self.inputs.ups_invoices, self.box, self.cfg)

    @cached_property
    def ups(self) -> DataFrame:
        return carriers.ups_measurements(self.ups_lines)

    @cached_property
    def usps(self) -> DataFrame:
        return carriers.usps_measurements(self.usps_feed, self.box, self.cfg)

    @cached_property
    def parcels(self) -> DataFrame:
        return carriers.measure_parcels(self.inputs.fedex_invoices, self.inputs.ups_invoices, self.usps_feed, self.box, self.cfg)

    # Attribution ----------------------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return attribution.single_sku_orders(self.inputs.shipping_lines, self.cfg)

    @cached_property
    def pack_lines(self) -> DataFrame:
        return attribution.single_pack_lines(self.inputs.shipping_lines, self.orders)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute_to_lines(self.parcels, self.pack_lines)

    @cached_property
    def measurements(self) -> DataFrame:
        return attribution.measurement_query(self.attributed, self.inputs.sku_catalog)

    @cached_property
    def sales_rows(self) -> DataFrame:
        return attribution.sales_window_scan(self.inputs.sales_facts, self.cfg)

    @cached_property
    def uom_codes(self) -> DataFrame:
        return attribution.uom_codes(self.inputs.shipping_lines)

    @cached_property
    def enriched(self) -> DataFrame:
        return attribution.attach_sales(self.measurements, self.sales_rows)

    # Cleaning -------------------------------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        return cleaning.latest_per_shipment(self.enriched)

    @cached_property
    def imputed(self) -> DataFrame:
        return cleaning.weight_mode_imputation(self.latest)

    @cached_property
    def history(self) -> DataFrame:
        if self._history_override is not None:
            return self._history_override
        # The mode imputation reads the latest rows twice (group modes, then the rows they fill),
        # so they are written once in between.
        rows = cleaning.parcel_history(cleaning.weight_mode_imputation(self.cut(self.latest)))
        return self.cut(rows) if self._history_path is None else write_snapshot(rows, self._history_path)

    @cached_property
    def masked(self) -> DataFrame:
        return cleaning.mask_iqr_outliers(self.history, k=self.cfg.iqr_k)

    @cached_property
    def repaired(self) -> DataFrame:
        return self.cut(cleaning.median_repair(self.history, k=self.cfg.iqr_k))

    # Prediction and compliance --------------------------------------------------------------
    @cached_property
    def bins(self) -> DataFrame:
        return prediction.box_bin_stats(self.repaired, self.cfg.bin_size)

    @cached_property
    def modal(self) -> DataFrame:
        return prediction.modal_box(self.bins)

    @cached_property
    def spec(self) -> DataFrame:
        return prediction.supplier_spec(self.repaired)

    @cached_property
    def upload(self) -> DataFrame:
        return prediction.base_unit_upload(self.modal, self.spec)

    @cached_property
    def predictions(self) -> DataFrame:
        return compliance.prediction_table(self.modal, self.spec)

    @cached_property
    def medians(self) -> DataFrame:
        return compliance.sku_medians(self.repaired)

    @cached_property
    def flags(self) -> DataFrame:
        return compliance.compliance_flags(self.medians)

    # Sales ----------------------------------------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return sales.monthly_sales(self.repaired)

    @cached_property
    def trend(self) -> DataFrame:
        return sales.sales_trend(self.monthly)

    def metrics(self, months: list[str] | None = None) -> DataFrame:
        return sales.sku_metrics(self.flags, self.monthly, months)

    # Costs and drift ------------------------------------------------------------------------
    @cached_property
    def charges(self) -> DataFrame:
        return costs.carrier_charges(self.inputs.fedex_invoices, self.inputs.ups_invoices, self.usps_feed)

    @cached_property
    def shipment_costs(self) -> DataFrame:
        return costs.shipment_costs(self.charges, self.inputs.shipping_lines, self.orders, self.cfg)

    @cached_property
    def cost_log(self) -> DataFrame:
        return costs.cost_variance(self.shipment_costs)

    @cached_property
    def manifest(self) -> DataFrame:
        return costs.shipment_manifest(self.shipment_costs, self.predictions)

    @cached_property
    def drift(self) -> DataFrame:
        return drift.catalog_drift(self.upload, self.inputs.sku_catalog, self.cfg.as_of)
