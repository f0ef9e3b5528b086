"""Workbook parsing on made-up files, and incremental jobs against their batch definitions."""

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

from cartonwise import jobs

HEADER = ["Tracking Number", "Postmark Date", "Transaction Date (GMT)", "Weight (lb)", "Package Height",
          "Package Length", "Package Width", "Transaction Amount"]


def make_workbook(rows):
    """A minimal .xlsx made up for the test: one sheet, inline strings and numbers."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    letters = "ABCDEFGH"
    xml_rows = []
    for i, r in enumerate([HEADER] + rows, start=1):
        xml_rows.append(f'<row r="{i}">' + "".join(cell(f"{letters[j]}{i}", v) for j, v in enumerate(r)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>")
    return buf.getvalue()


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ups_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert sorted_rows(jobs.ups_measurement_stream(spark, folder)) == sorted_rows(jobs.ups_measurements(spark, folder))


def test_charge_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = jobs.carrier_charges(spark, folder).filter("carrier <> 'usps'")
    assert sorted_rows(jobs.invoice_charge_stream(spark, folder)) == sorted_rows(batch)


def test_overrun_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = jobs.cost_deviation(spark, folder).filter("deviation > 0")
    assert sorted_rows(jobs.cost_overrun_stream(spark, folder)) == sorted_rows(batch)


def test_report_ingest_is_once_per_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = jobs.usps_report_ingest(spark, folder).count()
    again = jobs.usps_report_ingest(spark, folder).count()
    streamed = jobs.usps_report_ingest_stream(spark, folder).count()
    assert first == again == streamed > 0


def test_streams_take_late_files_after_a_restart(spark, data_dir, tmp_path):
    """Tables as folders of files; the oldest lines arrive last, after the stream has stopped once."""
    source, folder, names = f"{data_dir}/sf0.001", str(tmp_path / "in"), ["fedex_invoices", "ups_invoices", "usps_monthly", "usps_weekly"]
    for name in ["box_log", "shipping_lines"]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    streams = [(jobs.ups_measurement_stream, jobs.ups_measurements, "true"),
               (jobs.invoice_charge_stream, jobs.carrier_charges, "carrier <> 'usps'"),
               (jobs.cost_overrun_stream, jobs.cost_deviation, "deviation > 0")]
    for late in (False, True):
        for name in names:
            table = spark.read.parquet(f"{source}/{name}.parquet")
            day = "invoice_date" if "invoice_date" in table.columns else "postmark_ts"
            part = table.filter(f"({day} < '2025-06-04') = {late}")
            part.repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")
        for stream, batch, kept in streams:
            rows = sorted_rows(stream(spark, folder))
            assert rows == sorted_rows(batch(spark, folder).filter(kept)) and rows
