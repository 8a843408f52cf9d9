"""Remove boilerplate lines that appear on many distinct sites. Uses only built-in Spark functions.

Texts are split on line feeds, and lines are compared by a 128-bit hash after trimming whitespace.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from peerloom.functions.scratch import materialize
from peerloom.functions.skew import SaltedJoin
from peerloom.llm.batches import unique_column_name
from peerloom.llm.selection import split_by_bloom_filter

MIN_SITES = 5
_SKETCH_BITS = 12
# Estimates within this many standard errors or sites of the threshold are recounted exactly.
_RECOUNT_MARGIN_STD_ERRORS = 8
_RECOUNT_MARGIN_SITES = 2
# Minimum length ratio for two documents to count as near duplicates.
_MIN_LENGTH_RATIO = 0.8


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = _SKETCH_BITS,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove from `text` the lines that occur with at least `min_sites` distinct values of `site_col`.

    With `keep_first`, each such line is kept in the document with the lowest `doc_id`, so a widely syndicated
    article is not removed entirely. With `spare_copies`, the article's lines are kept in every copy, so
    near-duplicate detection can still match them. A line qualifies if all documents containing it have similar
    lengths and at least one consists mostly of frequent lines. All rows and columns are returned, with `n_lines`
    (before removal) and `n_removed_lines` added or replaced. A Bloom filter lets unaffected documents skip the
    shuffle.

    Blank lines and lines repeated on fewer than `min_sites` sites are kept. Null sites are not counted, but
    their documents are still cleaned. A null text stays null, and null and empty texts have zero lines. A text
    with all its lines removed becomes empty. Duplicate rows do not increase site counts and are cleaned
    identically. Texts and lines are compared without truncation. Empty input produces empty output.
    """
    occurrences_df = _build_line_occurrences(docs_df, site_col)
    salted_join = SaltedJoin(occurrences_df, ["line_hash"])
    boilerplate_df = salted_join.join(
        occurrences_df,
        _find_frequent_lines(occurrences_df, salted_join, min_sites, sketch_bits),
    )
    if spare_copies:
        boilerplate_df = materialize(boilerplate_df)
        boilerplate_df = salted_join.join(
            boilerplate_df, _find_duplicate_doc_lines(boilerplate_df), "left_anti"
        )
    if keep_first:
        boilerplate_df = boilerplate_df.where("NOT doc_id <=> first_doc_id")
    id_hash_col, text_hash_col, removed_col, lines_col = (
        unique_column_name(docs_df, prefix)
        for prefix in ["id", "text", "gone", "lines"]
    )
    by_document = boilerplate_df.groupBy(
        xxhash64("doc_id").alias(id_hash_col), col("text_hash").alias(text_hash_col)
    )
    removals_df = materialize(
        by_document.agg(collect_set("position").alias(removed_col))
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        docs_df.withColumn(id_hash_col, xxhash64("doc_id")), removals_df, id_hash_col
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), removed_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    # The removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return (
        candidates_df.withColumn(text_hash_col, xxhash64("text"))
        .join(removals_df.hint("shuffle_hash"), [id_hash_col, text_hash_col], "left")
        .unionByName(unaffected_df, allowMissingColumns=True)
        .withColumn(lines_col, _split_lines())
        .withColumns(
            {
                "text": when(col(removed_col).isNull(), col("text")).otherwise(
                    cleaned_text
                ),
                "n_lines": when(col("text") != "", size(lines_col))
                .otherwise(0)
                .cast("long"),
                "n_removed_lines": coalesce(array_size(removed_col), lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(id_hash_col, text_hash_col, removed_col, lines_col)
    )


def find_boilerplate_lines(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = _SKETCH_BITS,
) -> DataFrame:
    """Return `line_hash` (MD5), `first_doc_id` and `estimated_sites` for the lines `remove_boilerplate` removes.

    `exact_sites` is populated only where the estimate was close enough to `min_sites` to need a recount.
    """
    occurrences_df = _build_line_occurrences(docs_df, site_col)
    return _find_frequent_lines(
        occurrences_df,
        SaltedJoin(occurrences_df, ["line_hash"]),
        min_sites,
        sketch_bits,
    )


def _find_duplicate_doc_lines(boilerplate_df: DataFrame) -> DataFrame:
    boilerplate_bytes = F.sum("line_bytes").over(
        Window.partitionBy("doc_id", "text_hash")
    )
    return materialize(
        boilerplate_df.select(
            "doc_id", "text_hash", "text_bytes", "position", "line_hash", "line_bytes"
        )
        .distinct()
        .withColumn("is_copy", 2 * boilerplate_bytes > col("text_bytes"))
        .groupBy("line_hash")
        .agg(
            expr(
                f"bool_or(is_copy) AND min(text_bytes) >= {_MIN_LENGTH_RATIO} * max(text_bytes) AS spared"
            )
        )
        .where("spared")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _build_line_occurrences(docs_df: DataFrame, site_col: str) -> DataFrame:
    return materialize(
        docs_df.select(
            "doc_id",
            "text",
            col(site_col).cast("string").alias("site"),
            xxhash64("text").alias("text_hash"),
        )
        .withColumn("text_bytes", octet_length("text"))
        .select(
            "doc_id",
            "site",
            "text_hash",
            "text_bytes",
            posexplode(_split_lines()).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(" \t\x0b\x0c\r")))
        .where("line <> ''")
        .selectExpr(
            "* EXCEPT (line)",
            "unhex(md5(line)) AS line_hash",
            "octet_length(line) AS line_bytes",
        )
    )


def _find_frequent_lines(
    occurrences_df: DataFrame, salted_join: SaltedJoin, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find lines on at least `min_sites` sites using HyperLogLog, recounting borderline estimates exactly."""
    margin_factor = 1 + _RECOUNT_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = min(min_sites / margin_factor, min_sites - _RECOUNT_MARGIN_SITES)
    upper_bound = max(min_sites * margin_factor, min_sites + _RECOUNT_MARGIN_SITES)
    with_site_df = occurrences_df.where("site IS NOT NULL")
    # Hash the site first: the sketch ignores empty strings, but an empty string is a valid site.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    estimates_df = materialize(
        with_site_df.groupBy("line_hash")
        .agg(expr("min(doc_id) AS first_doc_id"), estimate.alias("estimated_sites"))
        .where(col("estimated_sites") >= lower_bound)
    )
    borderline_df = estimates_df.where(col("estimated_sites") <= upper_bound).select(
        "line_hash"
    )
    exact_counts_df = (
        salted_join.join(with_site_df, borderline_df, "left_semi")
        .groupBy("line_hash")
        .agg(expr("count(DISTINCT site) AS exact_sites"))
    )
    counts_df = estimates_df.join(exact_counts_df, "line_hash", "left")
    # Once materialized, the result has a known size and no partitioning, so downstream joins can split skewed keys.
    return materialize(
        counts_df.where(coalesce("exact_sites", "estimated_sites") >= min_sites),
        replacing=estimates_df,
    )
