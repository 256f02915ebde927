"""Columns found by their values, with the names of the header hidden."""

from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.operators.column_roles import ROLES, LayoutImport
from ledgerlens.plans.jobs import layout_import_flow
from ledgerlens.session import output_root
from ledgerlens.tables import StatementTables, read_tables

# Made-up statements whose headers say nothing.
PAYEES = ["BLUE OWL CAFE", "IRON FOX DELI", "SAFEWAY #12", "OWL BOOKS"]
FILES = {
    "bank.csv": ["a,b,c,d,e", *(f"Sale,{900 + i}.10,0{i + 1}/02/2025,{p},-{i}.50" for i, p in enumerate(PAYEES, 1))],
    "card.csv": ["a,b,c,d", *(f"{p},0{i}/02/25,{'' if i == 2 else f'{i}.00'},{'7.00' if i == 2 else ''}" for i, p in enumerate(PAYEES, 1))],
    "list.csv": ["a,b", "milk,2", "bread,3"],
    "empty.csv": ["a,b,c"],
}


def test_columns_of_known_files(spark, tiny_dir, odd_dir):
    for data_dir in (tiny_dir, odd_dir):
        assert LayoutImport(StatementBook(read_tables(spark, data_dir))).share_right() >= 0.95


def test_roles_have_a_known_size(spark, odd_dir):
    found = LayoutImport(StatementBook(read_tables(spark, odd_dir))).doubtful_files()
    size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)) < 1 << 30


def test_import_of_unknown_layouts(spark):
    files = spark.createDataFrame([(i, "f", n) for i, n in enumerate(FILES)], "file_id long, folder string, file_name string")
    lines = [(i, n, t) for i, rows in enumerate(FILES.values()) for n, t in enumerate(rows)]
    book = StatementBook(StatementTables(
        files.withColumn("uploaded_at", F.lit("2025-02-01").cast("timestamp")),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    ))
    out = output_root(spark, "layout-import")
    found = {r.file_name: tuple(r[c] for c in ROLES) for r in layout_import_flow(book, out).collect()}
    assert found["card.csv"] == (2, 1, None, 3, 4)
    assert found["list.csv"] == found["empty.csv"] == (None,) * 5
    assert found["bank.csv"] == (3, 4, 5, None, None)
    rows = {(r.file_name, str(r.txn_date), r.payee, float(r.amount)) for r in spark.read.parquet(f"{out}/transactions").collect()}
    assert len(rows) == 8 and ("card.csv", "2025-02-02", "IRON FOX DELI", 7.0) in rows and ("card.csv", "2025-01-02", "BLUE OWL CAFE", -1.0) in rows
    kept = {r.file_name: r.content for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == {"list.csv": "\n".join(FILES["list.csv"]), "empty.csv": "a,b,c"}
