"""Named queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import flag_contaminated
from starmart.llm.embeddings import group_similar_vectors
from starmart.llm.mixing import plan_mix
from starmart.llm.near_duplicates import group_near_duplicates
from starmart.llm.perplexity.model import score_documents
from starmart.llm.perplexity.training import train_language_model
from starmart.llm.pii.detection import detect_pii
from starmart.llm.pii.patterns import KINDS
from starmart.llm.presets import (
    MIXTURE,
    is_language_model_holdout,
    is_toxicity_holdout,
    build_toxicity_classifier,
)
from starmart.llm.repeats.removal import remove_repeats
from starmart.llm.tables import read_corpus_table
from starmart.llm.warc.pages import archive_pages, restore_pages
from starmart.llm.weak.quality import train_quality_classifier
from starmart.runtime.scratch import new_scratch_path


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model trained on six-sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_language_model_holdout()))
    return score_documents(docs, model).select(
        "doc_id",
        is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on heuristics alone."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", train_quality_classifier(docs).score().alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on labelling functions and four-fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = build_toxicity_classifier(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mixture of the sources."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches only."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", detect_pii().alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans(F.col("found")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every 400-byte substring that occurs more than once."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record and payload metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return restore_pages(spark, archive_dir, **payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )
