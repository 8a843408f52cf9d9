"""Build a table of reference character and word distributions for each language in a corpus.

Estimates for a language with few documents are noisy, and misleading if those documents are low quality. Each
reference is therefore *shrunk* towards the distribution pooled over all languages, which is itself shrunk towards
a default, with each prior counting as a few pseudo-documents. Vocabularies differ, so words are pooled by
frequency rank: the nth most common word is expected to have about the same share in every language.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread

# Character classes and their typical shares of prose in an alphabetic script.
DEFAULT_CLASS_SHARES = {
    "lower": 0.775,
    "upper": 0.025,
    "digit": 0.005,
    "space": 0.165,
    "punctuation": 0.028,
    "symbol": 0.002,
    "other": 0.0,
}
# Typical share of a language's most common word. By Zipf's law, other words have this share divided by their rank.
DEFAULT_TOP_WORD_SHARE = 0.07
SHARE_STEPS = 1000
# Each document's word counts are normalized to this many votes so that long documents do not dominate.
VOTES_PER_DOCUMENT = 1_000_000


def build_references(
    counts: DataFrame, min_word_share: float, prior_weight: float
) -> DataFrame:
    """Return `documents`, `class_shares`, common `words` and `word_shares` per `lang`, from materialized statistics.

    Each row of `counts` has a `lang` and a count `n`: either the votes for a `word`, or the number of documents
    whose share of a character `class` falls in histogram bin `step`. Before shrinkage, a language's class shares
    are medians over its documents plus `prior_weight` pseudo-documents with the default shares, which makes them
    robust to outliers. Words are ranked by mean share and kept while the shrunk share is at least `min_word_share`.
    """
    top_k = int(1 / min_word_share)
    lang_stats = materialize(_compute_language_stats(counts, top_k, prior_weight))
    pooled = union_all(
        [
            lang_stats.selectExpr(
                "'documents' AS figure", "0 AS pos", "documents AS col"
            ),
            lang_stats.selectExpr(
                "'steps' AS figure",
                "posexplode(transform(steps, step -> step * documents))",
            ),
            lang_stats.selectExpr("'votes' AS figure", "posexplode(votes)"),
        ]
    )
    totals = {
        tuple(row[:2]): row[2]
        for row in pooled.groupBy("figure", "pos").sum("col").collect()
    }

    def shrink(
        metric: str, sums: Column, scale: int, default_shares: np.ndarray
    ) -> Column:
        pooled_sums = (
            np.array(
                [totals.get((metric, pos), 0) for pos in range(len(default_shares))]
            )
            / scale
        )
        prior = (pooled_sums + prior_weight * default_shares) / (
            totals.get(("documents", 0), 0) + prior_weight
        )
        weighted_prior = from_json(
            lit(str((prior_weight * prior).tolist())), "array<double>"
        )
        return transform(
            sums,
            lambda n, pos: (n / scale + weighted_prior[pos])
            / (col("documents") + prior_weight),
        )

    weighted_steps = expr("transform(steps, step -> step * documents)")
    references = lang_stats.withColumns(
        {
            "class_shares": shrink(
                "steps",
                weighted_steps,
                SHARE_STEPS,
                np.array(list(DEFAULT_CLASS_SHARES.values())),
            ),
            "word_shares": F.filter(
                shrink(
                    "votes",
                    col("votes"),
                    VOTES_PER_DOCUMENT,
                    DEFAULT_TOP_WORD_SHARE / np.arange(1, top_k + 1),
                ),
                lambda share: share >= min_word_share,
            ),
        }
    )
    return references.selectExpr(
        "lang",
        "documents",
        "class_shares",
        "slice(words, 1, size(word_shares)) AS words",
        "word_shares",
    )


def _compute_language_stats(
    counts: DataFrame, top_k: int, prior_weight: float
) -> DataFrame:
    """Compute the `documents` count, median `steps` per class, and top `words` with their `votes` for each `lang`."""
    totals = materialize(
        counts.groupBy("lang", "word", "class", "step").agg(expr("sum(n) AS n"))
    )
    by_class = Window.partitionBy("lang", "class")
    default_step = lit(
        [round(SHARE_STEPS * share) for share in DEFAULT_CLASS_SHARES.values()]
    )[col("class")]
    # With the pseudo-documents included, the median is the default step clamped to these bounds from the observed data.
    lower_bound = F.max(
        when(expr("documents - 2 * (reached - n)") > prior_weight, col("step"))
    )
    upper_bound = F.min(
        when(expr("2 * reached - documents") >= prior_weight, col("step"))
    )
    medians = (
        totals.where("word IS NULL")
        .withColumns(
            {
                "documents": F.sum("n").over(by_class),
                "reached": F.sum("n").over(by_class.orderBy("step")),
            }
        )
        .groupBy("lang", "class", "documents")
        .agg(greatest(lower_bound, least(default_step, upper_bound)).alias("step"))
    )
    return (
        union_all([_top_word_candidates(totals, top_k), medians])
        .groupBy("lang")
        .agg(
            *exprs(
                "max(documents) AS documents",
                "sort_array(collect_list(struct(class, step)) FILTER (WHERE entry IS NULL)).step AS steps",
                f"slice(sort_array(collect_list(entry)), 1, {top_k}) AS ranked",
            )
        )
        .selectExpr(
            "lang",
            "documents",
            "steps",
            "ranked.word AS words",
            "transform(ranked, e -> -e.against) AS votes",
        )
    )


def _top_word_candidates(totals: DataFrame, top_k: int) -> DataFrame:
    """Return a sortable `entry` for each of the `top_k` words per `lang`, plus a few times as many extra candidates.

    Words are hashed into `top_k` buckets. The lowest-ranked of the per-bucket top words ranks no higher than the
    kth word overall, so anything below it can be pruned before a language's words are shuffled to a single task.
    """
    words = totals.where("word IS NOT NULL").selectExpr(
        "lang", "array(lang) AS key", "(-n AS against, word) AS entry"
    )
    cutoffs = materialize(
        words.groupBy("key", pmod(xxhash64("entry.word"), lit(top_k)))
        .agg(expr("min(entry) AS best"))
        .groupBy("key")
        .agg(when(count("*") == top_k, F.max("best")).alias("bar"))
    )
    return (
        join_spread(words, cutoffs, ["key"])
        .where("bar IS NULL OR entry <= bar")
        .select("lang", "entry")
    )
