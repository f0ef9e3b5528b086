"""Physical-plan checks: filters reach the scans, and no Python runs in the prediction path."""

import os

from cartonwise import jobs
from cartonwise.operators import carriers
from cartonwise.plans.weekly import WeeklyPlan
from cartonwise.sources.tables import InputTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_invoice_window_is_pushed_to_the_scan(spark, data_dir):
    df = jobs.fedex_measurements(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "GreaterThan(invoice_date,2025-03-16)" in text
    assert "net_charge" not in text.split("ReadSchema")[1].split("\n")[0]


def test_prediction_path_has_no_python_evaluation(spark, data_dir):
    df = jobs.prediction_table(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_parcels_read_the_packing_log_once(spark, data_dir):
    text = plan_text(jobs.carrier_measurements(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("box_log.parquet") == 1


def test_one_join_gives_the_rows_of_three(spark, data_dir):
    plan = WeeklyPlan(InputTables(spark, os.path.join(data_dir, "sf0.01")))
    apart = carriers.carrier_measurements(plan.fedex, plan.ups, plan.usps)
    assert sorted(map(str, plan.parcels.collect())) == sorted(map(str, apart.collect()))
