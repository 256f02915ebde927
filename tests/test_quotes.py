"""Quote handling of the statement scan against Python's csv module.

All lines are made up for the test.
"""

import csv
import io
import random
from types import SimpleNamespace

import pytest

from ledgerlens.book import StatementBook
from ledgerlens.sources import statements
from ledgerlens.sources.statements import scan_records, with_fields

PARTS = ['"', '""', ",", "a", " ", '12" PIZZA', '"x,y"', '"two\nlines"', "\n", "\n"]


def _texts():
    rng = random.Random(3)
    fixed = [
        'Date,Payee\n1/5/2025,12" PIZZA\n1/6/2025,B\n1/7/2025,6" SUB\n',
        'Date,Payee\n"a\nb",c\nd,"never closed\ne,f',
        'Date,Payee\n"' + "long " * 40_000 + '",x\n',
        '﻿"Date","Payee"\n"x\n""y""",z\n',
    ]
    return fixed + ["Date,Payee\n" + "".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(60)]


@pytest.fixture(scope="module")
def tables(spark):
    files, lines = [], []
    for i, text in enumerate(_texts()):
        files.append((i, "f", f"{i}.csv", "2025-01-01"))
        lines += [(i, n, line) for n, line in enumerate(text.split("\n"))]
    return (
        spark.createDataFrame(files, "file_id long, folder string, file_name string, uploaded_at string"),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    )


@pytest.mark.parametrize("chunk_lines", [1, 3, 1 << 16])
def test_records_match_csv_module(tables, chunk_lines):
    csv.field_size_limit(1 << 20)
    found = {}
    for r in with_fields(scan_records(*tables, chunk_lines=chunk_lines).records).collect():
        found.setdefault(r["file_id"], {})[r["record_no"]] = list(r["fields"])
    for i, text in enumerate(_texts()):
        rows = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
        expected = [r for r in rows if r]
        assert [found[i][k] for k in sorted(found[i])] == expected, repr(text[:200])


def test_file_with_a_record_too_long_is_an_error_and_others_load(spark, monkeypatch):
    monkeypatch.setattr(statements, "RECORD_BYTES", 1000)
    head = ["Date,Description,Amount", "1/5/25,SHOP,-1.00"]
    texts = [head + ['1/6/25,"SHOP,-1.00'] + ["1/7/25,SHOP,-1.00"] * 200, head]
    files = [(i, "f", f"{i}.csv", "2025-01-01") for i in range(2)]
    lines = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate(text)]
    tables = SimpleNamespace(
        files=spark.createDataFrame(files, "file_id long, folder string, file_name string, uploaded_at string"),
        lines=spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    )
    found = {r.file_id: (r.status, r.bad_record_no, r.bad_reason) for r in StatementBook(tables, 64).audit.collect()}
    assert found[0][1:] == (2, "record_too_long") and found[1][1:] == (None, None)
    assert found[0][0] != found[1][0]
