"""Each operator applied to its whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination,
    domain_scores,
    hard_negatives,
    html_text,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    subword_codec,
    token_alignment,
    toxicity,
    url_filter,
)
from ledgerlens.llm.common import held_out, saved, table


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of benchmark items.

    ``items_sha256`` is a digest of the sorted ids of the items found.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found, name = decontamination.find_passages(docs, table(spark, data_dir, "benchmark"))
    items = F.col(f"{name}.items")
    return found.select(
        "doc_id",
        F.col(f"{name}.n_words").alias("n_words"),
        decontamination.n_hit(name).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(name).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from."""
    docs = table(spark, data_dir, "documents")
    measured = saved(
        docs.select("doc_id", quality_classifier.document_statistics("text").alias("statistics")), "statistics"
    )
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    labelled = measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    score = quality_classifier.score(quality_classifier.fit(labelled), "statistics")
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learned from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored, name = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(name).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the document and host rules keep it."""
    docs = table(spark, data_dir, "documents")
    measures = quality_rules.measures(F.col("text")).alias("measures")
    measured = saved(docs.select("doc_id", "source", measures), "document-measures")
    return quality_rules.judge_measured(measured, "measures").select("doc_id", "measures.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    judged, name = url_filter.filter_urls(pages)
    return judged.select("page_id", f"{name}.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    hosted = pages.withColumn("host", url_filter.host_of(F.col("url")))
    found, name = html_text.extract_text(hosted, "host")
    return found.select(
        "page_id", "url", F.col(name).alias("text"), F.length(name).cast("long").alias("n_chars")
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, segmented with seeded merge dropout.

    ``restored`` tells whether they decode to the document's text; a null text
    counts as an empty one.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shared = subword_codec.share_pieces(spark)
    encoded = docs.select("doc_id", "text", subword_codec.encoded("text", shared).alias("pieces"))
    again = subword_codec.decoded("pieces", shared)
    return encoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        "pieces",
        (again == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of verified links of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found, name = near_duplicates.classes(docs)
    return found.select("doc_id", f"{name}.class_id", f"{name}.n_links")


def conversation_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the conversations rather than like the documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return domain_scores.domain_scores(docs, table(spark, data_dir, "conversations").select("text"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    Tokens that end at the same byte are linked; ``n_best`` and ``count_sum`` weigh a
    document's links by how often the whole table links the same two ids.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = token_alignment.share_tokenizers(spark)
    summary = token_alignment.summary(token_alignment.aligned("text", tokenizers))
    found = saved(docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*"), "token-links")
    counts = token_alignment.share_counts(token_alignment.link_counts(found.select("links")))
    return found.withColumn("weights", token_alignment.link_weights("links", counts)).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "weights.*",
        "groups_sha256",
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, by the inner product of whole-number components.

    A seventh of the rows counts under the next label, which gives every label hard cases.
    """
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))

    def scaled(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x))

    rows = vectors.select("vec_id", label.alias("label"), F.transform("embedding", scaled).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 50 == 0, row_id="vec_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere, too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found, name = repeated_passages.without_repeats(docs)
    spans = F.col(f"{name}.spans")
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(f"{name}.kept", 256).alias("kept_sha256"),
    )
