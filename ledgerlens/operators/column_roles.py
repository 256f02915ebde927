"""Which columns of a statement hold the date, the payee and the money, told by their values.

Each column gets a profile of sums and counts that Spark merges from parts of a file, so a
file of any size costs no task of its own. The profile makes a column a date, money or text
column, and of each kind the likeliest takes the role. Header names are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.text import null_if_missing
from ledgerlens.functions.values import parse_amount, parse_date
from ledgerlens.operators import layouts
from ledgerlens.session import store
from ledgerlens.sources.statements import attach_per_file, with_fields

ROLES = ("date_no", "payee_no", "amount_no", "debit_no", "credit_no")
LEAST_KNOWN_RECORDS = 10

# Shares of a column's values from which it counts as of a kind.
MOST = 0.9
HALF = 0.5


def column_profiles(records: DataFrame) -> DataFrame:
    """One row for each column of each file, from records with their ``fields``.

    ``same`` is equal for columns of a file that have equal values in all records.
    """
    cells = records.where("record_no >= 1").select("file_id", "record_no", F.posexplode("fields").alias("place", "cell"))
    value = null_if_missing(F.trim("cell"))
    cells = cells.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        value.alias("value"),
        F.xxhash64("record_no", "cell").alias("hash"),
        parse_date(value, two_digit_year=True).alias("short_date"),
        parse_date(value, two_digit_year=False).alias("long_date"),
        parse_amount(value).alias("money"),
    )
    day = F.unix_date(F.coalesce("short_date", "long_date"))

    def share(condition: Column) -> Column:
        return F.coalesce(F.try_divide(F.count_if(condition), F.count("value")), F.lit(0.0))

    return cells.groupBy("file_id", "column_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("filled"),
        share(day.isNotNull()).alias("dates"),
        share(F.col("short_date").isNotNull()).alias("short_dates"),
        F.avg(day).alias("mean_day"),
        share(F.col("money").isNotNull() & F.col("value").contains(".")).alias("amounts"),
        share(F.col("money") < 0).alias("negative"),
        F.avg(F.abs("money")).alias("mean_amount"),
        share(F.col("value").rlike(r"\p{L}")).alias("words"),
        share(F.col("value").rlike(r"\A\d+ ")).alias("numbered"),
        F.approx_count_distinct("value").alias("different"),
        F.bit_xor("hash").alias("same"),
    )


def find_roles(profiles: DataFrame) -> DataFrame:
    """Position of each role's column for every file with a profile, and its date style.

    * date: of the date columns the earliest, since a charge is posted after it is made;
    * payee: of the text columns the one with most different values; addresses, which
      start with a number, come last;
    * money: a column with mostly negative values is the signed amount, of several the one
      with the smallest values, since balances are larger. Without one, the columns
      with mostly positive values are money out and, filled more rarely, money in.

    All are null in a doubtful file, which lacks one of the three.
    """
    is_date = F.col("dates") >= MOST
    is_money = ~is_date & (F.col("amounts") >= MOST)
    is_text = ~is_date & ~is_money & (F.col("words") >= HALF)
    signed = is_money & (F.col("negative") >= HALF)
    kinds = profiles.select(
        "*",
        F.when(is_date & (F.col("filled") >= HALF * F.col("n")), F.lit("date"))
        .when(is_text, F.lit("text"))
        .when(signed, F.lit("signed"))
        .when(is_money, F.lit("unsigned"))
        .alias("kind"),
    )

    def first(kind: str, *order: Column) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(*(o.alias(f"by{i}") for i, o in enumerate(order)), "column_no", "short_dates")))

    found = kinds.groupBy("file_id").agg(
        first("date", F.col("mean_day")).alias("date"),
        first("text", F.col("numbered") >= HALF, -F.col("different"), F.col("same")).alias("payee"),
        first("signed", F.col("mean_amount")).alias("signed"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "unsigned", F.struct((-F.col("filled")).alias("rank"), "same", "column_no", "n", "filled")))).alias("unsigned"),
    )
    one, other = F.try_element_at("unsigned", F.lit(1)), F.try_element_at("unsigned", F.lit(2))
    # A single column of money that most records lack holds money that came in.
    only_in = other.isNull() & (one["filled"] < HALF * one["n"])
    no_sign = F.col("signed").isNull()
    roles = found.select(
        "file_id",
        F.col("date.column_no").alias("date_no"),
        F.col("payee.column_no").alias("payee_no"),
        F.col("signed.column_no").alias("amount_no"),
        F.when(no_sign & ~only_in, one["column_no"]).alias("debit_no"),
        F.when(no_sign, F.when(only_in, one["column_no"]).otherwise(other["column_no"])).alias("credit_no"),
        (F.col("date.short_dates") >= HALF).alias("two_digit_year"),
    )
    sure = F.col("date_no").isNotNull() & F.col("payee_no").isNotNull() & F.coalesce("amount_no", "debit_no", "credit_no").isNotNull()
    return roles.select("file_id", *(F.when(sure, F.col(r)).cast("int").alias(r) for r in ROLES), "two_digit_year")


class LayoutImport:
    """Roles for all files of a book, and what follows from them."""

    def __init__(self, book: StatementBook):
        self.book = book
        self.profiles = store(column_profiles(with_fields(book.scanned.records)))
        self.roles = store(find_roles(self.profiles))

    def files(self) -> DataFrame:
        """Every read file with the positions of its columns."""
        return self.book.files.join(self.roles, "file_id", "left").select("folder", "file_name", "file_id", "format", *ROLES)

    def transactions(self) -> DataFrame:
        """Transactions of the files of unknown layout whose columns were found.

        Records with an unreadable date or amount are left out.
        """
        files = self.book.files.where(F.col("format") == layouts.UNKNOWN).join(self.roles.where("date_no is not null"), "file_id")
        # The two ways to write money are those of these layouts.
        style = F.when(F.col("amount_no").isNull(), F.lit("citi")).otherwise(F.lit("monthly"))
        known = files.select(
            "file_id", "folder", "file_name", "statement", style.alias("format"), "two_digit_year",
            F.size("header").alias("width"), *(F.coalesce(r, F.lit(0)).alias(f"pos_{r[:-3]}") for r in ROLES),
        )
        records = self.book.scanned.records.where("record_no >= 1")
        rows = with_fields(attach_per_file(records, known, self.book.scanned.chunks))
        return layouts.normalize_records(rows).where("bad_reason is null").select(
            "folder", "file_name", "record_no", "statement", "txn_date", "payee", "amount"
        )

    def doubtful_files(self) -> DataFrame:
        """Files of unknown layout whose columns were not found."""
        return self.files().where((F.col("format") == layouts.UNKNOWN) & F.col("date_no").isNull())

    def share_right(self) -> float | None:
        """Share of loaded files of known layout that got the columns their layout names.

        Files with few records are left out. A column with equal values is as good, and a
        column without values doesn't count.
        """
        loaded = self.book.audit.where((F.col("status") == layouts.LOADED) & (F.col("n_rows") >= LEAST_KNOWN_RECORDS))
        known = layouts.layout_positions(self.book.files.join(loaded.select("file_id"), "file_id", "left_semi"))
        named = F.explode(F.array(*(
            F.struct(F.lit(r).alias("role"), F.nullif(F.col(f"pos_{r[:-3]}"), F.lit(0)).alias("named"), F.col(r).alias("found"))
            for r in ROLES
        )))
        both = known.join(self.roles.drop("two_digit_year"), "file_id", "left").select("file_id", named.alias("r")).select("file_id", "r.*")
        values = self.profiles.where("filled > 0").select("file_id", "column_no", "same")
        for side in ("named", "found"):
            own = values.select("file_id", F.col("column_no").alias(side), F.col("same").alias(f"{side}_values"))
            both = both.join(own, ["file_id", side], "left")
        right = F.col("named_values").eqNullSafe(F.col("found_values"))
        return both.groupBy("file_id").agg(F.every(right).alias("right")).agg(F.avg(F.col("right").cast("double"))).first()[0]
