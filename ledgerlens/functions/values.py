"""Parsing of statement values: dates, money and statement labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Years start at 0001; \z (unlike $) does not accept a trailing newline.
_DATE_4 = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_DATE_2 = r"\A\d{1,2}/\d{1,2}/\d{2}\z"
_AMOUNT = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_MONTH_LABEL = r"\A(" + "|".join(MONTH_NAMES) + r")(\d{4})\z"


def parse_date(value: Column, two_digit_year: bool) -> Column:
    """Parse ``M/D/YYYY`` (or ``M/D/YY``) text into a date.

    Two-digit years 69-99 mean 1969-1999 and 00-68 mean 2000-2068. Returns
    null when the text does not have the expected shape or names an
    impossible day; callers tell the two apart with :func:`date_is_bad`.
    """
    shape, whole = _DATE_4, value
    if two_digit_year:
        year = F.substring_index(value, "/", -1)
        century = F.when(year >= "69", "19").otherwise("20")
        shape, whole = _DATE_2, F.concat(F.substring_index(value, "/", 2), F.lit("/"), century, year)
    return F.when(value.rlike(shape), F.try_to_date(whole, "M/d/yyyy"))


def date_is_bad(value: Column, parsed: Column) -> Column:
    """True when a present date value could not be read."""
    return value.isNotNull() & parsed.isNull()


def parse_amount(value: Column) -> Column:
    """Plain signed decimal text to cents, rounded half up.

    Thousands separators, currency signs and parenthesised negatives are not
    money here; they give null, which :func:`amount_is_bad` reports.
    """
    exact = F.when(value.rlike(_AMOUNT), value.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast(MONEY)


def amount_is_bad(value: Column, parsed: Column) -> Column:
    return value.isNotNull() & parsed.isNull()


def file_stem(file_name: Column) -> Column:
    """File name without its last dot and what follows."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def statement_label(file_name: Column) -> Column:
    """Statement label: the stem up to its first underscore."""
    return F.substring_index(file_stem(file_name), "_", 1)


def label_month_no(label: Column) -> Column:
    """1-12 for labels such as ``March2025``, else null."""
    name = F.regexp_extract(label, _MONTH_LABEL, 1)
    return F.when(
        label.rlike(_MONTH_LABEL),
        F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name).cast("int"),
    )


def label_year(label: Column) -> Column:
    """The four-digit year of a month-named label, else null."""
    return F.when(
        label.rlike(_MONTH_LABEL), F.regexp_extract(label, _MONTH_LABEL, 2).cast("int")
    )


def month_name(month_no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_no)


def month_index(year: Column, month_no: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + month_no - 1
