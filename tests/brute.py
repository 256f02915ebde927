"""Plain-Python statement reader used only to check the Spark jobs.

It follows the same rules on a whole file at a time with the standard csv
module, which is fine for the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
LAYOUTS = [
    ("monthly", ["Posted Date", "Payee", "Amount"], "Posted Date", "Payee", False),
    ("prime", ["Transaction Date", "Description", "Amount"], "Transaction Date", "Description", False),
    ("chase", ["Posting Date", "Description", "Amount"], "Posting Date", "Description", True),
    ("keybank", ["Date", "Description", "Amount"], "Date", "Description", True),
]
AMOUNT_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)\Z")


def load(data_dir):
    files = pq.read_table(f"{data_dir}/statement_files.parquet").to_pylist()
    lines = pq.read_table(f"{data_dir}/statement_lines.parquet").to_pylist()
    return files, lines


def current_files(files):
    cur = {}
    for f in files:
        k = (f["folder"], f["file_name"])
        if k not in cur or (f["uploaded_at"], f["file_id"]) > (cur[k]["uploaded_at"], cur[k]["file_id"]):
            cur[k] = f
    return cur


def readable(name):
    return ("/" not in name and (name.endswith(".csv") or name.endswith(".CSV"))
            and not name.startswith("_") and not name.startswith("."))


def contents(files, lines):
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], {})[ln["line_no"]] = ln["line"]
    out = {}
    for (folder, name), f in current_files(files).items():
        if not readable(name) or f["file_id"] not in by_file:
            continue
        ls = [by_file[f["file_id"]][k] for k in sorted(by_file[f["file_id"]])]
        ls = [x[:-1] if x.endswith("\r") else x for x in ls]
        if ls and ls[0].startswith("\ufeff"):
            ls[0] = ls[0][1:]
        out[(folder, name)] = (f["file_id"], "\n".join(ls), len(ls))
    return out


def records(content):
    rows = [r for r in csv.reader(io.StringIO(content, newline=""), strict=False) if r]
    return rows


def parse_date(v, two):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})" if two else r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if not m:
        return None, True
    mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if two:
        y = 1900 + y if y >= 69 else 2000 + y
    try:
        return dt.date(y, mo, d), False
    except ValueError:
        return None, True


def parse_amount(v):
    if not AMOUNT_RE.match(v):
        return None, True
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), False


def detect(header):
    h = set(header)
    for name, req, *_ in LAYOUTS:
        if all(c in h for c in req):
            return name
    if "Date" in h and "Description" in h and ("Debit" in h or "Credit" in h):
        return "citi"
    return "unknown"


def label(name):
    stem = name.rsplit(".", 1)[0]
    return stem.split("_", 1)[0]


def normalize(header, fmt, recs):
    """(rows, first_bad) for one file; rows are (record_no, date, payee, amount)."""
    def pos(n):
        return header.index(n) if n in header else None

    def get(rec, p):
        if p is None or p >= len(rec):
            return None
        return rec[p]

    def nz(v):
        return None if v is None or v in MISSING else v

    w = len(header)
    if fmt == "citi":
        dcol, pcol, two = "Date", "Description", False
    else:
        _, _, dcol, pcol, two = next(l for l in LAYOUTS if l[0] == fmt)
    pd_, pp = pos(dcol), pos(pcol)
    out, bad = [], None
    for i, rec in enumerate(recs, start=1):
        raw_d = get(rec, pd_)
        d, bd = (None, False) if nz(raw_d) is None else parse_date(raw_d, two)
        reason = None
        if bd:
            reason = ("bad_date", raw_d)
        if fmt == "citi":
            zero = Decimal("0.00")
            amt = zero
            vals = []
            for col, sign in (("Debit", -1), ("Credit", 1)):
                raw = get(rec, pos(col))
                if nz(raw) is None:
                    continue
                a, ba = parse_amount(raw)
                if ba:
                    vals.append(raw)
                else:
                    amt += sign * a
            if vals and reason is None:
                reason = ("bad_amount", vals[0])
        else:
            raw_a = get(rec, pos("Amount"))
            amt, ba = (None, False) if nz(raw_a) is None else parse_amount(raw_a)
            if ba and reason is None:
                reason = ("bad_amount", raw_a)
        if len(rec) > w and reason is None:
            extras = rec[w:]
            if len(extras) > 1 or extras[0] != "":
                nonempty = [x for x in extras if x != ""]
                reason = ("extra_value", nonempty[0] if nonempty else extras[0])
        if reason and bad is None:
            bad = (i, *reason)
        out.append((i, d, nz(get(rec, pp)), amt))
    return out, bad


def audit(files, lines):
    """{(folder, name): dict(file_id, statement, format, status, n_rows, bad, rows, header)}"""
    res = {}
    for (folder, name), (fid, content, _) in contents(files, lines).items():
        recs = records(content)
        header = recs[0] if recs else []
        fmt = detect(header)
        entry = dict(file_id=fid, statement=label(name), format=fmt, header=header,
                     data=recs[1:], rows=[], bad=None)
        if fmt == "unknown":
            entry.update(status="unknown_format", n_rows=None)
        else:
            rows, bad = normalize(header, fmt, recs[1:])
            if bad:
                entry.update(status="error", n_rows=None, bad=bad)
            else:
                entry.update(status="loaded", n_rows=len(rows), rows=rows)
        res[(folder, name)] = entry
    return res
