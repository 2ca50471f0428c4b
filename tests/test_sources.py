"""CSV landing and the table store. The files and patients are made up for
the tests."""

import gzip
import os

from carelake.operators.lineage import normalize_headers
from carelake.plans.raw import feed_to_raw
from carelake.sources.csv_feeds import read_csv_feed
from carelake.sources.store import TableStore

CSV_DAY1 = (
    'Patient_ID,Patient_NAME,Contact,address,payment_mode(UPI/cash)\n'
    'P001,Ann,0123 456,"12 Lake Road\nFlat 4",UPI\n'
    ' P002 ,"Bo, Jr.",,"",cash\n'
)
CSV_DAY2 = (
    'Patient_ID,Patient_NAME,Contact,address,payment_mode(UPI/cash)\n'
    'P001,Ann Lee,0123 456,"12 Lake Road",UPI\n'
)


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_feed_keeps_text_and_delivery(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _land(folder, "Patient_records_20240101.csv", CSV_DAY1)
    _land(folder, "Patient_records_20240102.csv", CSV_DAY2)
    header = ["Patient_ID", "Patient_NAME", "Contact", "address", "payment_mode(UPI/cash)"]
    df = read_csv_feed(spark, folder, header)
    rows = sorted(df.collect(), key=lambda r: (r.delivery_file, r.Patient_NAME))
    assert len(rows) == 3
    first = [r for r in rows if r.delivery_file == "Patient_records_20240101.csv"]
    assert {r.Patient_ID for r in first} == {"P001", " P002 "}
    ann = [r for r in first if r.Patient_ID == "P001"][0]
    assert ann.Contact == "0123 456" and ann.address == "12 Lake Road\nFlat 4"
    assert all(r.delivered_at is not None for r in rows)
    raw = feed_to_raw(df)
    assert "payment_mode_upi_cash" in raw.columns and raw.count() == 3


def test_compressed_csv_feed(spark, tmp_path):
    (tmp_path / "Patient_records_20240101.csv.gz").write_bytes(gzip.compress(CSV_DAY1.encode()))
    rows = read_csv_feed(spark, str(tmp_path), ["Patient_ID", "Patient_NAME"]).collect()
    assert {(r.Patient_ID, r.Patient_NAME) for r in rows} == {("P001", "Ann"), (" P002 ", "Bo, Jr.")}


def test_inferred_headers_normalize(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _land(folder, "Patient_records_20240101.csv", CSV_DAY1)
    df = normalize_headers(read_csv_feed(spark, folder), keep=("delivery_file", "delivered_at"))
    assert df.columns[:5] == ["patient_id", "patient_name", "contact", "address", "payment_mode_upi_cash"]
    assert df.filter("patient_id = 'P001'").first().contact == "0123 456"


def test_store_versions_and_appends(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    assert not store.exists("t")
    store.replace(spark.createDataFrame([(1,)], "a int"), "t")
    store.replace(spark.createDataFrame([(2, None), (3, "y")], "a int, b string"), "t")
    assert sorted(r.a for r in store.read("t").collect()) == [2, 3]
    store.write_part(spark.createDataFrame([(1,)], "a int"), "log", "run=1")
    store.write_part(spark.createDataFrame([(2, "x")], "a int, b string"), "log", "run=2")
    store.write_part(spark.createDataFrame([(1,)], "a int"), "log", "run=1")
    rows = sorted((r.a, r.b) for r in store.read_appended("log").collect())
    assert rows == [(1, None), (2, "x")]
