"""File ingestion: a bad file is reported and fails the job only after the good ones land."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.session import new_location
from emporium.sources import files
from emporium.sources.extracts import land_tables

SCHEMA = StructType([StructField("id", StringType()), StructField("qty", LongType())])


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_bad_file_is_reported_after_good_files_land(spark):
    base = new_location(spark, "csv-test").replace("file:", "")
    src = f"{base}/in"
    _write(src, "good.csv", 'id,qty\na,1\n" b ",2\n,3\n')
    # Made up for the test: a row whose quantity is not a number.
    _write(src, "bad.csv", "id,qty\nc,not-a-number\nd,4\n")
    with pytest.raises(ValueError, match="bad.csv"):
        files.ingest_csv(spark, f"{src}/*.csv", SCHEMA, f"{base}/out")
    good = spark.read.parquet(f"{base}/out").where("dataset = 'good'")
    assert sorted(((r["id"] or ""), r["qty"]) for r in good.collect()) == [("", 3), (" b ", 2), ("a", 1)]
    assert good.where("id IS NULL").count() == 1
    status = files.ingest_csv(spark, f"{src}/*.csv", SCHEMA, f"{base}/out2", fail_on_error=False)
    got = {r["source_file"]: (r["rows"], r["bad_rows"], r["status"]) for r in status.collect()}
    assert got == {"good.csv": (3, 0, "OK"), "bad.csv": (1, 1, "FAILED")}


def test_ledger_skips_same_name_and_digest(spark):
    base = new_location(spark, "ledger-test").replace("file:", "")
    _write(base, "a.csv", "x\n1\n")
    _write(base, "b.csv", "x\n2\n")
    _write(base, "c.csv", "x\n3\n")
    digests = files.file_digests(spark, f"{base}/*.csv")
    known = {r["file_name"]: r["sha256"] for r in digests.collect()}
    ledger = spark.createDataFrame([("a.csv", known["a.csv"]), ("b.csv", "0" * 64)], "file_name string, sha256 string")
    todo = {r["file_name"]: r["reason"] for r in files.changed_files(digests, ledger).collect()}
    assert todo == {"b.csv": "changed", "c.csv": "new"}
    after = {r["file_name"]: r["sha256"] for r in files.advance_ledger(ledger, files.changed_files(digests, ledger)).collect()}
    assert after == known


def test_changed_files_enter_the_ledger_once_all_are_ingested(spark):
    base = new_location(spark, "changed-test").replace("file:", "")
    _write(f"{base}/stock", "a.csv", "id,qty\na,1\n")
    _write(f"{base}/stock", "b.csv", "id,qty\nb,2\n")
    known = files.file_digests(spark, f"{base}/stock/a.csv")
    todo, ledger = files.ingest_changed(spark, {f"{base}/stock": SCHEMA}, known, f"{base}/out")
    assert [(r["file_name"], r["reason"]) for r in todo.collect()] == [("b.csv", "new")]
    assert [r["id"] for r in spark.read.parquet(f"{base}/out/stock").collect()] == ["b"]
    assert {r["file_name"] for r in ledger.collect()} == {"a.csv", "b.csv"}
    again, _ = files.ingest_changed(spark, {f"{base}/stock": SCHEMA}, ledger, f"{base}/out")
    assert again.count() == 0
    # Made up for the test: a quantity that is not a number.
    _write(f"{base}/stock", "c.csv", "id,qty\nc,some\n")
    with pytest.raises(ValueError, match="c.csv"):
        files.ingest_changed(spark, {f"{base}/stock": SCHEMA}, ledger, f"{base}/out")


def test_empty_strings_and_nulls_survive_csv(spark, tmp_path):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", ' "x", y ')], "k string, v string")
    rows.coalesce(1).write.options(**files.CSV_WRITE_OPTIONS).csv(str(tmp_path / "out"))
    back = files.read_csv_files(spark, str(tmp_path / "out"), rows.schema)
    assert {r["k"]: r["v"] for r in back.collect()} == {"a": "", "b": None, "c": ' "x", y '}


def test_a_second_extract_lands_only_newer_rows(spark):
    base = new_location(spark, "extracts")
    rows = [(1, dt.datetime(2018, 1, 1)), (2, None), (3, dt.datetime(2018, 1, 5))]
    source = spark.createDataFrame(rows, "id long, updated_at timestamp_ntz")

    def land(table):
        path = land_tables(spark, {"orders": table}, {"orders": "updated_at"}, f"{base}/landed", f"{base}/state.json")["orders"]
        return path and sorted(r["id"] for r in spark.read.parquet(path).collect())

    assert land(source) == [1, 2, 3]
    assert land(source) is None
    newer = source.unionByName(spark.createDataFrame([(1, dt.datetime(2018, 1, 9))], source.schema))
    assert land(newer) == [1]
    assert land(newer) is None
