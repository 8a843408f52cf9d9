"""Tests for column expressions, scratch tables, and skew-aware joins and windows."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from peerloom.functions import ordered, skew
from peerloom.functions.columns import extract_block, rounded_percent
from peerloom.functions.scratch import (
    SMALL_INPUT_BYTES,
    is_small,
    materialize,
    get_scratch_root,
    temporary_tables,
)
from peerloom.functions.skew import (
    ROWS_PER_SLICE,
    find_hot_keys,
    join_spread,
    join_spread_both,
)
from tests.support import normalize_rows, collect_rows


def make_df(session, **columns):
    return session.createDataFrame(pa.table(columns))


def generate_skewed_events() -> dict[str, list]:
    """Generate events where a third of the rows share one key, and most of those also share a timestamp."""
    choice = random.Random(3).choice
    keys = [
        choice(["hot"] * 20 + ["warm"] * 4 + [f"k{n}" for n in range(36)])
        for _ in range(900)
    ]
    return {
        "key": keys,
        "time": [choice([5] * 8 + [None, 1, 9]) for _ in keys],
        "id": random.Random(4).sample(range(-450, 450), 900),
        "value": [choice([None, None, None, -2, 1, 7, 40]) for _ in keys],
    }


EVENTS = generate_skewed_events()


def test_block_is_the_shortest_prefix_before_a_digit(spark):
    blocks = {"G10_x": "G", "GFX1": "GFX", "3D1 clay": "3D", "12": "1", "a\nb2": "a\nb"}
    blocks |= dict.fromkeys(["7", "", "Orientation", "G٣"])
    assert (
        dict(
            collect_rows(
                make_df(spark, title=list(blocks)).select(
                    "title", extract_block("title")
                )
            )
        )
        == blocks
    )


def test_percentages_round_half_up(spark):
    shares_df = make_df(spark, part=[1, 2, 1, 0, 0], whole=[8, 3, 201, 5, 0])
    assert collect_rows(shares_df.select(rounded_percent("part", "whole"))) == [
        (13,),
        (67,),
        (0,),
        (0,),
        (None,),
    ]


@pytest.mark.parametrize("school", ["odd", "crowded"])
def test_look_back_matches_sequential_aggregation_per_key(school, schools):
    session, _ = schools[school]
    result = ordered.look_back(
        make_df(session, **EVENTS),
        ["key"],
        ["time", "id"],
        total=ordered.total("value"),
        greatest=ordered.preceding_max("value"),
        latest=ordered.latest("value"),
        group_total=ordered.group_total("value"),
    )
    rows = sorted(zip(*EVENTS.values()), key=lambda row: (row[1] or 0, row[2]))
    expected = []
    for position, row in enumerate(rows):
        preceding, group_values = (
            [value for key, _, _, value in frame if key == row[0] and value is not None]
            for frame in (rows[:position], rows)
        )
        last = preceding[-1] if preceding else None
        expected.append(
            (
                *row,
                sum(preceding),
                max(preceding, default=None),
                last,
                sum(group_values),
            )
        )
    assert normalize_rows(result) == normalize_rows(expected)


def with_fixed_partitions(base_session):
    """Return a new session with the same size thresholds but no automatic broadcasts or AQE partition coalescing."""
    session = base_session.newSession()
    for setting in (SMALL_INPUT_BYTES, ROWS_PER_SLICE):
        session.conf.set(setting, base_session.conf.get(setting))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def compute_max_task_share(df, key) -> float:
    row_counts = Counter(
        row[-1]
        for row in collect_rows(df.select("*", spark_partition_id()))
        if row[0] == key
    )
    return max(row_counts.values()) / row_counts.total()


def test_hot_key_is_split_across_partitions(crowded_spark):
    session = with_fixed_partitions(crowded_spark)
    events_df = make_df(session, **EVENTS)
    lookup_df = make_df(session, key=["hot", "warm"], label=[1, 2])
    for result in (
        ordered.look_back(
            events_df, ["key"], ["time", "id"], before=ordered.total("1")
        ),
        join_spread(events_df, lookup_df, ["key"]),
        join_spread_both(lookup_df, events_df, ["key"]),
    ):
        assert compute_max_task_share(result, "hot") < 0.4
    assert (
        compute_max_task_share(
            join_spread(events_df.replace("hot", None), lookup_df, ["key"], "left"),
            None,
        )
        < 0.4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(how, crowded_spark):
    skewed_df = make_df(
        crowded_spark, key=EVENTS["key"] + [None] * 90, id=list(range(990))
    )
    lookup_df = make_df(
        crowded_spark, key=["hot", "k1", "unused", None], label=[1, 2, 3, 4]
    )
    assert normalize_rows(
        join_spread(skewed_df, lookup_df, ["key"], how)
    ) == normalize_rows(skewed_df.join(lookup_df, "key", how))


def test_two_sided_skew_join_emits_each_pair_once(crowded_spark):
    left_df = make_df(crowded_spark, key=EVENTS["key"], left=EVENTS["id"])
    right_df = make_df(crowded_spark, key=EVENTS["key"][:200], right=EVENTS["id"][:200])
    assert normalize_rows(
        join_spread_both(left_df, right_df, ["key"])
    ) == normalize_rows(left_df.join(right_df, "key"))


def test_hot_key_sample_is_downsampled_when_too_large_to_broadcast(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_DRAWS", 50)
    hot_keys_df = find_hot_keys(
        crowded_spark.range(6000).selectExpr("id % 2 AS key"),
        ["key"],
        count("*").alias("draws"),
    )
    assert 10 < sum(dict(collect_rows(hot_keys_df)).values()) <= 50


def test_uniformly_distributed_keys_are_not_hot(crowded_spark):
    assert (
        find_hot_keys(crowded_spark.range(2000), ["id"], count("*").alias("draws"))
        is None
    )


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_contiguous_across_range_partitions(size, crowded_spark):
    session = with_fixed_partitions(crowded_spark)
    numbered_df = ordered.number_rows(session.range(size), [desc("id")], "number")
    assert normalize_rows(numbered_df) == normalize_rows(
        (value, size - value) for value in range(size)
    )


def test_is_small_requires_known_size_below_threshold(spark):
    assert is_small(materialize(spark.range(10)))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_only_replaced_or_out_of_scope_scratch_tables_are_dropped(spark, tmp_path):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    retained_df = materialize(source_df, replacing=source_df)
    with temporary_tables():
        first_df = materialize(retained_df)
        second_df = materialize(first_df, replacing=first_df)
        assert (exists(first_df), exists(second_df)) == (False, True)
    assert (exists(source_df), exists(retained_df), exists(second_df)) == (
        True,
        True,
        False,
    )


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_scratch_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch/app"
    )
    assert Path(get_scratch_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))
