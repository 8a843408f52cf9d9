"""Corpus processing jobs that run each operator with its default parameters on the tables in a folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each stored as
`NAME.parquet`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    sha2,
    size,
    transform,
)

from peerloom.functions.scratch import is_small
from peerloom.llm.boilerplate import remove_boilerplate
from peerloom.llm.decontamination import find_leaks, split_items
from peerloom.llm.html_extraction import extract_main_text
from peerloom.llm.near_duplicates import near_duplicate_groups, near_duplicate_links
from peerloom.llm.packing import split_into_pieces, pack_pieces
from peerloom.llm.personal_data import PII_KINDS, find_personal_data
from peerloom.llm.quality_classifier import score_documents, train_classifier
from peerloom.llm.quality_rules import evaluate_quality
from peerloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from peerloom.llm.spelling import group_spelling_variants, extract_words
from peerloom.llm.token_counts import count_section_tokens
from peerloom.llm.tokenizing import tokenizer_path
from peerloom.llm.url_filter import Rule, evaluate_urls
from peerloom.llm.whitening import fit_whitening, whiten

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file so it is processed on all cores instead of in one task."""
    df = read_table(spark, folder, table_name)
    is_single_small_file = is_small(df) and len(df.inputFiles()) == 1
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else df
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page and compute its length."""
    pages = extract_main_text(read_texts(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, distances from the language references and quality filter result."""
    return evaluate_quality(read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return build_packing_plan(read_texts(spark, folder))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the URLs in `blocklist`."""
    return evaluate_urls(pages.select("page_id", "url"), blocklist, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "canonical_url",
        "possible_hit",
        "is_listed",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of unobfuscated matches, and all spans as kind:start:end."""
    spans = col("personal_data")
    unobfuscated_spans = F.filter(spans, lambda span: ~span.disguised)
    summary_cols = _span_summary(spans, unobfuscated_spans, PII_KINDS, "n_disguised")
    return find_personal_data(read_texts(spark, folder)).select("doc_id", *summary_cols)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of pattern matches, and all spans as kind:start:end."""
    spans = col("secrets")
    pattern_spans = F.filter(spans, lambda span: span.entropy.isNull())
    summary_cols = _span_summary(
        spans, pattern_spans, [pattern.kind for pattern in SECRET_PATTERNS], "n_random"
    )
    return find_secrets(read_texts(spark, folder)).select("doc_id", *summary_cols)


def _span_summary(
    spans: Column, base_spans: Column, kinds: Iterable[str], other_count_alias: str
) -> list[Column]:
    """Build columns for per-kind counts and a digest of `base_spans`, all `spans` as text, and the non-base count."""

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (size(spans) - size(base_spans)).cast("long").alias(other_count_alias),
    ]


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, those that appear in five or more sources, from each document."""
    cleaned = remove_boilerplate(read_texts(spark, folder))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def section_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, broken down by its first sentence and its lines."""
    ranks_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_section_tokens(read_texts(spark, folder), ranks_file)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier with a 20% holdout and predict each document's probability of being high quality."""
    docs = read_texts(spark, folder)
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    model = train_classifier(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_texts(spark, folder))


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching pairs within near-duplicate groups, with their Jaccard similarity."""
    return near_duplicate_links(read_texts(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of evidence per document and leaked benchmark item. Clean documents produce no rows."""
    items = split_items(read_table(spark, folder, "benchmark"))
    return find_leaks(read_texts(spark, folder), items).select(
        "doc_id", inline("leaks")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a much more frequent word at edit distance 1, if any."""
    return group_spelling_variants(extract_words(read_texts(spark, folder)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project embeddings onto the top 16 principal components, each scaled to unit variance."""
    embeddings = read_table(spark, folder, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings)).select("vec_id", "whitened")
