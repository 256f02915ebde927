"""Quality rules for documents and for the hosts that they come from.

Each document is measured by built-in Spark functions. A document that breaks
a base rule (too few words, or mostly repeated three-word runs) fails. The
share of failures of every host is shrunk towards the rate that hosts have in
general: the hosts' rates give a beta distribution by their mean and variance,
less the variance that chance alone gives hosts with few documents, and that
prior counts like so many more documents of each host. A host whose shrunk rate
lies above a limit is rejected with all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.8

_SPACE = r"[ \t-\r]+"
_SYMBOLS = r"[^#*$%&|<>]+"


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times in one expression."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are compared by a 64-bit hash. Most texts repeat none, which the
    distinct hashes tell; only the others have the places of windows sorted.
    """
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def repeated(placed: Column) -> Column:
        """Places of windows that equal a neighbour in sorted order, ascending."""

        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(placed, k)["hash"] == x["hash"], F.lit(False))

        places = F.transform(placed, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["place"]))
        return F.array_sort(F.filter(places, lambda i: i.isNotNull()))

    def covered(places: Column) -> Column:
        """A window covers three words, or as many as lie before the next one."""
        return _total(
            F.transform(places, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - i, F.lit(3))))
        )

    def count(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            _let(_let(placed, repeated), covered)
        )

    return _let(windows, count)


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space. A null text counts as empty.
    Lines without a word are no duplicates.
    """
    whole = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, _SYMBOLS, "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return _let(F.filter(F.split(whole, _SPACE), lambda w: w != ""), measured)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def host_verdicts(documents: DataFrame, limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per non-null ``host``: documents, failures, shrunk rate, rejected.

    ``documents`` has ``host`` and ``failed``. The prior's strength follows from
    how far the hosts' true rates spread: the spread of the observed ones without
    the part that comes from counting few documents. Hosts whose rates differ by
    no more than chance share one very strong prior.
    """
    hosts = saved(
        documents.where("host is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")),
        "host-failures",
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        F.avg(rate).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("observed"),
        F.avg(1 / F.col("documents")).alias("chance"),
    )
    single = F.col("mean") * (1 - F.col("mean"))
    spread = (F.col("observed") - single * F.col("chance")) / F.greatest(1 - F.col("chance"), F.lit(1e-6))
    strength = F.greatest(F.lit(1.0), single / F.greatest(spread, F.lit(1e-6)) - 1)
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    # The prior is a single row.
    return (
        hosts.join(F.broadcast(prior.select("mean", strength.alias("strength"))))
        .withColumn("failure_rate", shrunk)
        .select("host", "documents", "failures", "failure_rate", (F.col("failure_rate") > limit).alias("rejected"))
    )


def judge(docs: DataFrame, host: str = "source", limit: float = MAX_HOST_FAILURES) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of measures and verdicts, and its name.

    Fields: those of :func:`measures`, ``base_failed``, ``host_failure_rate``
    and ``kept``. Documents without a host are judged by the base rules alone.
    """
    name = free_name(docs, "quality_rules")
    return judge_measured(docs.withColumn(name, measures(F.col("text"))), name, host, limit), name


def judge_measured(measured: DataFrame, name: str, host: str = "source", limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """``measured`` with the verdicts added to its column ``name`` of :func:`measures`.

    ``measured`` is read twice, so store it first if it is small without its texts.
    The table of hosts is written first, so Spark broadcasts it if it is small
    and otherwise splits hosts with very many documents over several tasks.
    """
    key = free_name(measured, "quality_host")
    failed = measured.select(F.col(host).alias("host"), base_failed(F.col(name)).alias("failed"))
    verdicts = host_verdicts(failed, limit).select(
        F.col("host").alias(key), F.struct("failure_rate", "rejected").alias(f"{key}_verdict")
    )
    joined = measured.join(verdicts, measured[host] == verdicts[key], "left")
    m, verdict = F.col(name), F.col(f"{key}_verdict")
    whole = F.struct(
        *[m[f].alias(f) for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        verdict["failure_rate"].alias("host_failure_rate"),
        (~base_failed(m) & ~F.coalesce(verdict["rejected"], F.lit(False))).alias("kept"),
    )
    return joined.withColumn(name, whole).select(*measured.columns)


def drop_failed(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    judged, name = judge(docs, host)
    return judged.where(F.col(name)["kept"]).select(*docs.columns)
