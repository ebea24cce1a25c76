"""Round trips through the readers and writers, in fresh temporary folders."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest

from tests.helpers import lines_df, ts
from tillroll import schemas
from tillroll.sources import csv_files, json_records, sinks
from tillroll.operators import cleaning


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up invoice lines for the tests, with a null country and a null customer.
LINES = [
    ("810001", "60210", "BRASS BELL", 12, ts("2012-04-17 15:42"), 0.85, 7001, "Portugal"),
    ("C810002", "60377B", "SOAP DISH", -3, ts("2012-04-18 09:05"), 4.20, 7002, None),
    ("810003", "60415", " jeté ", 1, ts("2012-04-19 12:30"), 18.0, None, "Japan"),
]


def test_processed_parquet_keeps_nulls(spark):
    out = tempfile.mkdtemp(prefix="processed-")
    processed = cleaning.processed_lines(lines_df(spark, LINES))
    sinks.write_processed(processed, out)
    back = spark.read.parquet(out)
    assert back.schema == schemas.PROCESSED
    assert _rows(back) == _rows(processed)


def test_json_records_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "enriched")
    enriched = lines_df(spark, LINES).selectExpr("*", "CAST(NULL AS STRING) AS Continent", "'F1' AS Fournisseur")
    sinks.write_json_records(enriched, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"Country":null' in text and '"CustomerID":null' in text and '"Continent":null' in text
    back = json_records.read_json_records(spark, out, array_files=False)
    assert _rows(back) == _rows(enriched)


def test_json_array_files_with_whole_numbers_as_floats(spark):
    folder = tempfile.mkdtemp(prefix="json-array-")
    record = {
        "InvoiceNo": "810010", "StockCode": "60210", "Description": "BRASS BELL", "Quantity": 12.0,
        "InvoiceDate": 1334677320000, "UnitPrice": 0.85, "CustomerID": 7001.0, "Country": "Japan",
        "Continent": "Asia", "Fournisseur": None,
    }
    with open(os.path.join(folder, "part-1.json"), "w") as fh:
        json.dump([record, dict(record, InvoiceNo="810011", CustomerID=None)], fh, indent=2)
    back = json_records.read_json_records(spark, folder, array_files=True).orderBy("InvoiceNo").collect()
    assert back[0].Quantity == 12 and back[0].CustomerID == 7001
    assert back[0].InvoiceDate == ts("2012-04-17 15:42") and back[1].CustomerID is None


def test_supplier_csv_keeps_keys_exactly(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "suppliers.csv"), "w") as fh:
        fh.write('InvoiceNo,Fournisseur\n"810001","F9"\n"810002 ","F8 "\n"\t810003",\n"0042","F7\n(new)"\n')
    rows = [tuple(r) for r in csv_files.read_supplier_csv(spark, folder).collect()]
    assert rows == [("810001", "F9"), ("810002 ", "F8 "), ("\t810003", None), ("0042", "F7\n(new)")]


def test_supplier_csv_without_required_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(folder, "suppliers.csv"), "w") as fh:
        fh.write("InvoiceNo,Supplier\n810001,F9\n")
    with pytest.raises(Exception):
        csv_files.read_supplier_csv(spark, folder).collect()


def test_continent_csv_with_quoted_comma(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "continents.csv"), "w") as fh:
        fh.write('Country,Continent\n"Korea, Republic of",Asia\nFrance,Europe\n')
    rows = {tuple(r) for r in csv_files.read_continent_csv(spark, folder).collect()}
    assert rows == {("Korea, Republic of", "Asia"), ("France", "Europe")}


def _workbook(path, rows, header=schemas.LINE_COLUMNS):
    """A minimal one-sheet workbook with inline strings, numbers and serial dates."""

    def cell(v):
        if v is None:
            return "<c/>"
        if isinstance(v, (int, float)):
            return f"<c><v>{v!r}</v></c>"
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'

    body = "".join("<row>" + "".join(cell(v) for v in r) + "</row>" for r in [list(header), *rows])
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_store_clean_transactions_reports_counts(spark):
    from tillroll.plans.cleaning import store_clean_transactions

    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "cleaned")
    raw = lines_df(spark, LINES + [LINES[0], LINES[0]])
    stored = store_clean_transactions(raw, out)
    assert (stored.rows_loaded, stored.duplicates_removed, stored.incomplete_dropped) == (5, 2, 1)
    assert spark.read.parquet(stored.valid_path).count() == 1
    assert spark.read.parquet(stored.cancelled_path).count() == 1


def test_missing_required_column_fails_the_read(spark):
    from tillroll.schemas import MissingColumnsError
    from tillroll.sources.tables import read_parquet_table

    folder = tempfile.mkdtemp(prefix="narrow-")
    lines_df(spark, LINES).drop("Country").write.mode("overwrite").parquet(folder)
    with pytest.raises(MissingColumnsError):
        read_parquet_table(spark, folder, schemas.INVOICE_LINES, "invoice lines")


def test_batch_job_on_csv_lookups_and_bad_input(spark, tiny_folder):
    from tillroll.plans.batch import BatchJobError, headline_answers, run_batch

    root = tempfile.mkdtemp(prefix="batch-")
    lines = os.path.join(tiny_folder, "invoice_lines.parquet")
    spark.read.parquet(os.path.join(tiny_folder, "supplier_links.parquet")).write.option("header", True).option(
        "quoteAll", True
    ).option("ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False).csv(os.path.join(root, "sup"))
    spark.read.parquet(os.path.join(tiny_folder, "country_continents.parquet")).write.option("header", True).csv(
        os.path.join(root, "cont")
    )
    res = run_batch(
        spark, lines, os.path.join(root, "sup"), os.path.join(root, "cont"), os.path.join(root, "out"),
        suppliers_format="csv", continents_format="csv",
    )
    answer = headline_answers(res).first()
    assert answer.BestProduct is not None and 0 <= answer.BusiestHour <= 23
    assert spark.read.parquet(res.processed_path).count() == res.cleaned_data.count()
    with pytest.raises(BatchJobError):
        run_batch(spark, os.path.join(root, "missing"), lines, lines, os.path.join(root, "out2"))


def test_cleaning_an_empty_table(spark):
    from tillroll.plans.cleaning import clean_transactions

    folder = tempfile.mkdtemp(prefix="empty-")
    lines_df(spark, []).write.mode("overwrite").parquet(os.path.join(folder, "invoice_lines.parquet"))
    out = clean_transactions(spark, folder)
    assert out.count() == 0 and out.columns[-1] == "Side"


def test_the_stored_export_is_compressed(spark, tiny_folder):
    from tillroll.plans.cleaning import enriched_transactions

    files = enriched_transactions(spark, tiny_folder).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)
