"""Jobs that run each operator on its full input table in a data directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.llm import quality
from tailmark.llm.compression_bands import (
    fit_bands,
    apply_quality_rules,
    measure_documents,
)
from tailmark.llm.decontamination import find_contamination
from tailmark.llm.documents import KEY
from tailmark.llm.embeddings import embedding_groups
from tailmark.llm.hard_negatives import mine_hard_negatives
from tailmark.llm.inverted_index import build_index
from tailmark.llm.lexical_search import search
from tailmark.llm.main_text import extract_main_text
from tailmark.llm.mixing import plan_mix, cyclic_weights
from tailmark.llm.near_duplicates import near_duplicate_groups
from tailmark.llm.paragraphs import remove_repeated_paragraphs
from tailmark.llm.personal_data import find_personal_data, fit_span_model
from tailmark.llm.repeated_spans import remove_repeated_spans
from tailmark.llm.span_candidates import BASE_KINDS
from tailmark.llm.tables import QUALITY_SPLIT, TOXICITY_SPLIT, read_corpus_table
from tailmark.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_PASS_MARK = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "group_id", "group_size", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark passages and a hash of the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size(F.col("hit_words")).alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte count and a hash of what remains."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        _array_size(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the spans in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs, keeping first occurrences, and return each document's text and the amount removed."""
    return remove_repeated_paragraphs(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, TOXICITY_SPLIT.training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", TOXICITY_SPLIT.held_out(), "score", _predicted_label(0.5)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    labels = QUALITY_SPLIT.training_labels(spark, data_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    ranked = quality.rank_documents(
        docs, quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    )
    scored = quality.score_quality(
        ranked, quality.find_best_quantile(ranked, labels), QUALITY_PASS_MARK
    )
    return scored.select(
        "doc_id", QUALITY_SPLIT.held_out(), "score", _predicted_label(QUALITY_PASS_MARK)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def lexical_search(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(build_index(docs), benchmark, top_k)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchors: str = "vec_id % 100 = 0"
) -> DataFrame:
    """For each row matching ``anchors``, find rows with other labels that score just below its best positives."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings", "label"), F.expr(anchors)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and check it against the count rules and compression bands."""
    doc_metrics = measure_documents(read_corpus_table(spark, data_dir, "documents"))
    return apply_quality_rules(doc_metrics, fit_bands(doc_metrics)).drop(*KEY)


def _array_size(array_col: Column) -> Column:
    return F.size(array_col).cast("long")


def _predicted_label(pass_mark: float) -> Column:
    return (F.col("score") >= pass_mark).cast("int").alias("predicted")
