import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from peerloom.llm import jobs
from peerloom.llm.packing import build_sequences, split_into_pieces, pack_pieces, place
from peerloom.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_tokenizer_path,
)

WORD_BPE = "word_bpe_49k.json"


def check_bin_fills(placements, capacity):
    """Assert that (bin, offset, length) placements have no gaps or overflow, and return each bin's fill."""
    fills = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert max(fills.values()) <= capacity
    return fills


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"aSΣİÉß1.!$J\u030c\x01\x1c\x85\xa0 \n\x0b",
        "'s",
        "e\u0301",
        "\u0301",
        "漢",
        " the ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "x" * 30_000,
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(900)),
    ]
    encoder = TextEncoder(tokenizer.to_str())
    for batch in [texts, texts[::-1], [generate_prose(rng, 3000)], [""], []]:
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_pairs_large_items_then_packs_small_items_best_fit():
    assert place([7, 4, 5, 5, 6, 3, 2, 1, 12], 12) == (
        [1, 3, 2, 1, 2, 3, 3, 2, 0],
        [0, 0, 6, 7, 0, 4, 7, 11, 0],
    )
    assert place([], 12) == ([], [])
    with pytest.raises(ValueError, match="from 0 to 12"):
        place([13], 12)


def pack_brute_force(lengths, capacity):
    """Return sorted bin fills from a reference version of `place` that scans all items and bins at every step."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large:
        fills.append(large.pop())
        if candidate_lengths := [
            length for length in large if fills[-1] + length <= capacity
        ]:
            large.remove(max(candidate_lengths))
            fills[-1] += max(candidate_lengths)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidate_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def find_min_bin_count(lengths, capacity, fills=()):
    """Return the optimal bin count by exhaustively trying every bin for every item."""
    if not lengths:
        return len(fills)
    choices = [
        (*fills[:n], fill + lengths[0], *fills[n + 1 :])
        for n, fill in enumerate((*fills, 0))
    ]
    return min(
        find_min_bin_count(lengths[1:], capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def test_placement_matches_brute_force_and_is_within_one_bin_of_optimal():
    rng = random.Random(4)
    for count in [*range(1, 9), 40, 300] * 30:
        lengths = [rng.randint(0, 30) for _ in range(count)]
        fills = sorted(check_bin_fills(zip(*place(lengths, 30), lengths), 30).values())
        assert fills == pack_brute_force(lengths, 30)
        assert count > 8 or len(fills) <= find_min_bin_count(lengths, 30) + 1


def test_null_length_uses_no_capacity(spark):
    packed = pack_pieces(
        spark.createDataFrame([(None,), (5,), (3,)], "length long"), capacity=8
    )
    assert sorted(map(tuple, packed.collect()), key=lambda row: row[2]) == [
        (5, 0, 0),
        (3, 0, 5),
        (None, 0, 8),
    ]


@pytest.mark.parametrize("mean", [60, 400, 1500])
def test_bin_count_is_close_to_lower_bound(mean):
    rng = random.Random(mean)
    lengths = [1 + int(rng.expovariate(1 / mean)) % 2048 for _ in range(20_000)]
    bins, offsets = place(lengths, 2048)
    assert len(check_bin_fills(zip(bins, offsets, lengths), 2048)) <= 1.015 * math.ceil(
        sum(lengths) / 2048
    )
    assert (
        max(
            Counter(
                bin_id for bin_id, n in zip(bins, lengths) if 3 * n > 2048
            ).values(),
            default=0,
        )
        <= 2
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    packed = pack_pieces(
        split_into_pieces(documents(spark, texts), get_tokenizer_path(WORD_BPE), 64),
        64,
        pieces_per_shard=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(packed).collect()
    }
    pieces = packed.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    check_bin_fills(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )


def test_packing_plan_covers_long_null_and_duplicate_documents(spark):
    text = generate_prose(random.Random(3), 300_000)
    ids = np.array(
        [*Tokenizer.from_file(get_tokenizer_path(WORD_BPE)).encode(text).ids, 0], "<u4"
    )
    docs = spark.createDataFrame(
        [(1, text), (None, None), (2, ""), (2, "")], "doc_id long, text string"
    )
    plan = jobs.build_packing_plan(
        docs.withColumns({"length": lit(-1), "offset": lit("x")})
    ).collect()
    expected = [
        (1, zlib.crc32(ids[start : start + 2048])) for start in range(0, len(ids), 2048)
    ]
    expected += [(doc_id, zlib.crc32(bytes(4))) for doc_id in (None, 2, 2)]
    assert Counter((row.doc_id, row.ids_crc32) for row in plan) == Counter(expected)
    assert (
        len(
            check_bin_fills(
                [(row.sequence_id, row.offset, row.length) for row in plan], 2048
            )
        )
        == len(expected) - 3
    )


def test_empty_table_has_no_pieces(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []
