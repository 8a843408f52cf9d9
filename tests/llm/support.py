"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\n\n",
    "É ß \U0001f600 漢字 İ \x00 \x1f",
    "a " * 300,
]


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are common words of `lang` and the rest are synthetic."""
    common_words, words = COMMON_WORDS[lang], []
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    for _ in range(n_words):
        synthetic_word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.3
            else synthetic_word
        )
        begins_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if begins_sentence else word)
            + rng.choices(["", ",", "."], [14, 1, 1])[0]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def in_order(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
