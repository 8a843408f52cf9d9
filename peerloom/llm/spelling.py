"""Group rare spellings, such as typos and OCR errors, under a frequent word at edit distance 1.

Gram posting lists grow linearly with the vocabulary, and the cost of merging them quadratically, so the index
is partitioned into bounded *shards*. A shard handles the edits in one range of positions, and holds the words
of two consecutive lengths that are identical outside it. The range starts as the whole word; an oversized
shard is split by bisecting its range. Every pair is found exactly once.
"""

import math
from collections.abc import Iterator
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.llm.batches import ship_package, iter_text_slices, rebatch_by_key
from peerloom.llm.selection import split_by_key
from peerloom.llm.variable_grams import (
    LONGEST_GRAM,
    SHORTEST_GRAM,
    GramIndex,
    Spellings,
)

# A Java regex character class: the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
_SHARD_WORDS = 2_000
_FREQUENT_SHARE = 1e-4


def extract_words(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a `doc_id`, `word` row for each maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    run = explode(
        regexp_extract_all("text", lit(f"{letters}{{{min_length},}}"), 0)
    ).alias("run")
    lowercase_expr = f"IF(run RLIKE '[A-Z]', translate(run, '{ascii_uppercase}', '{ascii_lowercase}'), run)"
    return docs.select("doc_id", run).selectExpr("doc_id", f"{lowercase_expr} AS word")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    shard_words: int = _SHARD_WORDS,
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs in `n` >= `min_count` rows.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point, and `n_near`
    counts a word's neighbours. Its `form` is the most frequent neighbour, with ties going to the lowest in code point
    order, provided that its count, `form_n`, is at least `dominance` times the word's; otherwise both are null.
    `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are skipped, words of any length are compared in full, and empty input produces no rows.
    Other columns are ignored. `shard_words` bounds a task's working set and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could each be the other's form"
        )
    word_counts = materialize(
        occurrences.groupBy("word")
        .agg(expr("count(*) AS n"))
        .where(when(col("n") >= min_count, length("word")) >= max(min_length, 1))
    )
    neighbours = (
        find_one_edit_pairs(word_counts, shard_words)
        .selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        )
        .withColumn(
            "rank",
            when(
                col("other_n") >= col("n") * dominance,
                expr("(-other_n AS against, other)"),
            ),
        )
        .groupBy("word")
        .agg(*exprs("count(*) AS n_near", "min(rank) AS best"))
    )
    word_forms = materialize(
        word_counts.join(neighbours, "word", "left").selectExpr(
            "word",
            "best.other AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "-best.against AS form_n",
        ),
        replacing=word_counts,
    )
    return word_forms.join(
        _resolve_roots(word_forms, dominance), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, shard_words: int = _SHARD_WORDS) -> DataFrame:
    """Return each pair at edit distance 1 once, as `word`, `n`, `other` and `other_n`; `other` is never shorter.

    `words` must be a materialized table of distinct, non-empty `word`s with a long `n`. A word has at most two
    neighbours per position and letter of the alphabet, so the number of pairs is linear in the vocabulary size.
    """
    frequent_grams = words.sparkSession.sparkContext.broadcast(
        find_frequent_grams(words)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shard"):
            yield from _search_shards(batch, frequent_grams.value)

    sorted_shards = (
        _assign_shards(words, shard_words)
        .repartition("shard")
        .sortWithinPartitions("shard", length("word"))
    )
    return sorted_shards.mapInArrow(
        search_partition, "word string, n long, other string, other_n long"
    )


def find_frequent_grams(words: DataFrame, share: float = _FREQUENT_SHARE) -> np.ndarray:
    """Build the gram dictionary: hashes of the n-grams that start at more than `share` of all word positions.

    These are the internal nodes of a frequency-pruned trie of all n-grams, whose leaves are the indexed grams.
    Fewer than `1 / share` n-grams of each length can be that frequent, regardless of the vocabulary.
    """
    ship_package(words.sparkSession)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_text_slices(batch["word"])
        ):
            for hashes in islice(
                Spellings.of(chunk).sequences(), LONGEST_GRAM - SHORTEST_GRAM
            ):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["gram", "places"]
                )

    total_positions = words.agg(F.sum(length("word") + LONGEST_GRAM)).scalar()
    counts = (
        words.select("word")
        .mapInArrow(count_grams, "gram long, places long")
        .groupBy("gram")
        .sum("places")
    )
    return (
        counts.where(col("sum(places)") > total_positions * share)
        .toArrow()["gram"]
        .to_numpy()
    )


def _assign_shards(words: DataFrame, shard_words: int) -> DataFrame:
    """Replicate each word to every `shard` in which it could have a neighbour.

    A shard's shorter words have `size` letters, and its edit range is [`first`, `stop`). The position after the
    last letter also counts. A shard whose range is a single position is bounded only by the alphabet size.
    """
    shard_key = expr(
        "xxhash64(size, first, stop, left(word, first), right(word, size - stop))"
    )
    midpoint = "int((first + stop) DIV 2)"
    pending = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    ).selectExpr("*", "0 AS first", "size + 1 AS stop")
    assigned = []
    while True:
        sizes = (
            pending.where("stop - first > 1").groupBy(shard_key.alias("shard")).count()
        )
        oversized, bounded = split_by_key(
            pending, shard_key, sizes.where(col("count") > shard_words).select("shard")
        )
        assigned.append(bounded)
        if oversized is None:
            return union_all(assigned).withColumn("shard", shard_key)
        pending = oversized.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, first, {midpoint}, {midpoint}, stop) AS (first, stop)",
        )


def _search_shards(
    batch: pa.RecordBatch, frequent_grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs at edit distance 1 in a batch of complete shards, each sorted by ascending word length."""
    same_shard_as_next = np.diff(batch["shard"].to_numpy()) == 0
    batch = batch.filter(
        np.append(same_shard_as_next, False) | np.append(False, same_shard_as_next)
    )
    if not len(batch):
        return
    shards, sizes, first, stop = (
        batch[name].to_numpy() for name in ("shard", "size", "first", "stop")
    )
    spellings = Spellings.of(batch["word"])
    word_counts = batch.select(["word", "n"])
    grams = spellings.grams(frequent_grams)
    shorter_indices = np.flatnonzero(spellings.lengths == sizes)
    for left, right in GramIndex(grams, shards).candidates(
        shorter_indices, grams.most_affected(first, stop)
    ):
        edit_positions = spellings.edit_places(left, right)
        in_range = (first[left] <= edit_positions) & (edit_positions < stop[left])
        columns = [
            *word_counts.take(left[in_range]).columns,
            *word_counts.take(right[in_range]).columns,
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _resolve_roots(word_forms: DataFrame, dominance: float) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping. Geometric count growth bounds chain length."""
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    materialized = None
    max_count_ratio = word_forms.selectExpr(
        "coalesce(max(form_n) / min(n), 1)"
    ).first()[0]
    max_chain_length = max(round(math.log(max_count_ratio, dominance)), 1)
    for _ in range((max_chain_length - 1).bit_length()):
        next_hop = join_spread(roots, roots.toDF("root", "further"), ["root"], "left")
        roots = materialized = materialize(
            next_hop.selectExpr("word", "coalesce(further, root) AS root"),
            replacing=materialized,
        )
    return roots
