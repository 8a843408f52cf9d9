import pytest
from pyspark.sql.functions import col, lit

from peerloom.functions.scratch import SMALL_INPUT_BYTES
from peerloom.functions.skew import ROWS_PER_SLICE
from peerloom.llm.selection import (
    BROADCAST_KEYS,
    FILTER_BYTES,
    split_by_bloom_filter,
    split_by_key,
)


@pytest.mark.parametrize(
    ("filter_bytes", "least", "most"),
    [(1 << 20, 0, 60), (1_000, 3_000, 8_000), (999, 18_000, 18_000)],
)
def test_bloom_split_preserves_rows_and_false_positives_grow_as_filter_fills(
    filter_bytes, least, most, spark
):
    session = spark.newSession()
    session.conf.set(FILTER_BYTES, filter_bytes)
    splits = split_by_bloom_filter(
        session.range(20_000), session.range(0, 20_000, 10), "id"
    )
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(20_000)) and all(
        key % 10 for key in rejected_ids
    )
    assert least <= len(candidate_ids) - 2_000 <= most


@pytest.mark.parametrize("filter_bytes", [0, 128, 1 << 20])
def test_split_by_key_handles_false_positives_nulls_and_hot_key(filter_bytes, spark):
    session = spark.newSession()
    keys = [None, *[3] * 300, *range(600)]
    for name, value in {
        SMALL_INPUT_BYTES: 0,
        ROWS_PER_SLICE: 6,
        BROADCAST_KEYS: 0,
        FILTER_BYTES: filter_bytes,
    }.items():
        session.conf.set(name, value)
    df = session.createDataFrame(
        list(enumerate(keys)), "place int, key long"
    ).withColumn("_passes0", lit("x"))
    matched_df, unmatched_df = split_by_key(df, col("key"), session.range(0, 600, 3))
    assert matched_df.columns == unmatched_df.columns == df.columns
    for split_df, is_matched in [(matched_df, True), (unmatched_df, False)]:
        expected = [
            i for i, key in enumerate(keys) if (key in range(0, 600, 3)) == is_matched
        ]
        assert sorted(row.place for row in split_df.collect()) == expected
