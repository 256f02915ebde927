"""Text column expressions: CSV field splitting, missing values, white space.

Everything here builds native Spark column expressions, so the work stays
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a spreadsheet-style CSV reader treats as missing, besides the
# empty field. Matching is exact: case and surrounding spaces count.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Unicode white space as a general-purpose string splitter sees it:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# One CSV field after a separating comma: either a double-quoted run (with
# doubled quotes inside and any stray text after the closing quote) or a plain
# run up to the next comma. Possessive quantifiers keep long fields linear.
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
_QUOTED_BODY = r'(?s)\A"((?:[^"]++|"")*+)(?:"(.*))?\z'

# Whole fields of a line, each with its comma, then a quoted field that the
# line leaves open. A byte-order mark may precede the first field.
_OPEN_FIELD = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
_OPENS_QUOTE = r'(?s)\A\x{feff}?' + _OPEN_FIELD
_KEEPS_OPEN = r'(?s)\A(?:[^"]++|"")*+(?:\z|"[^,]*+,' + _OPEN_FIELD + ")"


def csv_fields(record: Column) -> Column:
    """Split one CSV record into an ``array<string>`` of unquoted values.

    Quoting follows the common dialect: comma separated, double-quote
    quoting, doubled quotes inside quotes, and quoted newlines kept in the
    value. Values are not trimmed and empty values stay empty strings.
    Records without a quote take the cheap ``split`` path.
    """
    plain = F.split(record, ",", -1)
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), F.lit(1)
    )

    def unquote(tok: Column) -> Column:
        inner = F.regexp_replace(
            F.regexp_extract(tok, _QUOTED_BODY, 1), F.lit('""'), F.lit('"')
        )
        tail = F.regexp_extract(tok, _QUOTED_BODY, 2)
        quoted = tok.startswith('"') & tok.rlike(_QUOTED_BODY)
        return F.when(quoted, F.concat(inner, tail)).otherwise(tok)

    return F.when(record.contains('"'), F.transform(tokens, unquote)).otherwise(plain)


def opens_quote(line: Column) -> Column:
    """Does a line that starts outside quotes end inside a quoted field?"""
    return line.contains('"') & line.rlike(_OPENS_QUOTE)


def keeps_quote_open(line: Column) -> Column:
    """Does a line that starts inside a quoted field end inside one?"""
    return ~line.contains('"') | line.rlike(_KEEPS_OPEN)


def null_if_missing(value: Column) -> Column:
    """Null for an empty value or one of the missing-value tokens."""
    return F.when(
        value.isNull() | (value == "") | value.isin(*MISSING_TOKENS), F.lit(None)
    ).otherwise(value)


def collapse_whitespace(value: Column) -> Column:
    """Trim and turn every inner run of Unicode white space into one space."""
    single = F.regexp_replace(value, WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(single, r"^ | $", "")


def strip_final_cr(line: Column) -> Column:
    """Drop one carriage return that ends a physical line."""
    return F.regexp_replace(line, r"\r\z", "")
