"""Find and group near-duplicates with an exact Jaccard similarity join on word shingles, using signature trees.

A single tree over the whole corpus would have every bit set in its upper nodes and prune nothing. Shingle
sets are therefore first assigned to *neighbourhoods*, candidate groups chosen so that any two similar sets
share at least one, and trees are built within each. No step drops a matching pair:

1. Deduplicate identical shingle sets.
2. Prune sets with too many private shingles (those found in no other set) to match any other set.
3. Apply prefix filtering: two similar sets share one of their rarest shingles. Assign all sets with such a
   shingle to the neighbourhood of their lowest set ID. Merge a neighbourhood into a larger one that mostly contains it.
4. Split each neighbourhood into blocks of bounded size and self-join each block's tree.
5. Join the trees of different blocks. Large near-duplicate groups are already connected by this point,
   so their members are not compared again.

Each traversal first runs on compact signatures as a prefilter. Full sets are shuffled only to the
tasks where their signatures indicate a possible match.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import coalesce, col, expr, first, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.graphs import connected_components
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from peerloom.llm.selection import having_key, lacking_key
from peerloom.llm.signature_tree import (
    Node,
    SignaturePrefilter,
    SignatureSearch,
    SimilarityTraversal,
    compute_signature,
)
from peerloom.llm.words import Words

# A set's weight is its shingle count plus this overhead, which bounds both the number of sets in a block and their size.
_SET_WEIGHT = 2_000
_BLOCK_WEIGHT = 250_000
# Signatures are replicated per tile pair, so tiles are larger than blocks when there are enough to keep all tasks busy.
_MOST_BLOCKS_PER_TILE = 6
_TILE_PAIR = ("hood", "low", "high")
# One in every N sets is also assigned to a second block, which connects the blocks of a dense group.
_BRIDGE_EVERY = 8
_HUBS = 4
# Length filter: the range of set sizes that can match within a group, and a predicate for whether a set can match.
_SIZE_RANGE = ("min(n_shingles) AS least", "max(largest_partner) AS most")
_FITS_RANGE = "least <= largest_partner AND n_shingles <= most"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = _BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest doc_id in its connected component.

    A document's shingle set is its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a
    shorter document uses its whole word sequence as a single shingle. Two documents match if the Jaccard
    similarity of their sets is at least `threshold`. Shingles and sets are identified by 64-bit hashes.
    `block_weight` limits the work per task and does not affect the result.

    A null or blank text has no shingles and forms its own component. Every row is returned, including
    duplicate rows and IDs. A null doc_id is matched like any other but is never chosen to identify a component.
    Long texts are not truncated, `threshold` is inclusive, and empty input produces no rows.
    Columns other than `doc_id` and `text` are ignored.
    """
    return _assign_components(docs, shingle_words, threshold, block_weight).select(
        "doc_id", "n_shingles", "component_id"
    )


def near_duplicate_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = _BLOCK_WEIGHT,
) -> DataFrame:
    """Return the edges of `near_duplicate_groups`: `doc_id`, a higher `other_id`, `n_shared` shingles and `similarity`.

    Documents with identical sets are represented by their lowest ID. Each of the others gets one row
    pairing it with its representative at similarity 1. Each match between different sets gets one row
    pairing their representatives. The number of edges can be quadratic in group size, so prefer
    `near_duplicate_groups` when group membership is enough.

    Null IDs and null or blank texts produce no edges, and duplicate rows add none. An ID with several texts
    is matched on each of them and may pair with itself. Columns other than `doc_id` and `text` are ignored.
    """
    similarity = _validate_similarity(shingle_words, threshold)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    rows = _build_row_metadata(docs, shingle_words).where("n_shingles > 0")
    sets = _find_candidate_sets(docs, rows, shingle_words, similarity)
    members = _prune_candidates(
        _assign_neighbourhoods(sets, similarity), sets, similarity
    )
    tiles = _assign_tile_pairs(members.withColumn("label", col("set_id")), block_weight)
    set_pairs = materialize(
        _find_similar_pairs(tiles, sets, similarity).distinct(), replacing=sets
    )

    min_doc_ids = materialize(rows.groupBy("set_id").agg(expr("min(doc_id) AS lowest")))
    doc_pairs = set_pairs
    for side in ("source", "target"):
        doc_pairs = join_spread(
            doc_pairs, min_doc_ids.toDF(side, f"{side}_id"), [side], gauge=set_pairs
        )
    duplicates = (
        join_spread(rows, min_doc_ids, ["set_id"])
        .where("lowest < doc_id")
        .dropDuplicates(["set_id", "doc_id"])
    )
    return doc_pairs.selectExpr(
        "least(source_id, target_id) AS doc_id",
        "greatest(source_id, target_id) AS other_id",
        "n_shared",
        "similarity",
    ).union(duplicates.selectExpr("lowest", "doc_id", "n_shingles", "1D"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest ID in each of the `near_duplicate_groups`, preserving all columns.

    If several rows in a group share that ID, only one is kept. Rows without words are always kept.
    """
    duplicate_rows = materialize(
        _assign_components(docs, shingle_words, threshold, _BLOCK_WEIGHT)
        .where("members > 1")
        .groupBy("label", "row_key", expr("doc_id <=> component_id AS is_lowest"))
        .agg(expr("count(*) AS copies"))
    )
    canonical = (
        duplicate_rows.where("is_lowest")
        .groupBy("label")
        .agg(expr("min(struct(row_key, copies)) AS first"))
    )
    unique_keys, duplicate_keys = (
        canonical.where(cond).select("first.row_key")
        for cond in ("first.copies = 1", "first.copies > 1")
    )
    deduplicated = lacking_key(
        docs, _row_key(), duplicate_rows.select("row_key").subtract(unique_keys)
    )
    if duplicate_keys.isEmpty():
        return deduplicated
    return deduplicated.union(
        having_key(docs, _row_key(), duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.run_hashes(shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        sorted_hashes = np.sort(
            hashes[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _validate_similarity(shingle_words: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _build_row_metadata(docs: DataFrame, shingle_words: int) -> DataFrame:
    shingled_docs = _with_shingle_sets(
        docs, shingle_words, lambda shingles: shingles[:0]
    )
    return materialize(
        shingled_docs.select(
            "doc_id", "set_id", "n_shingles", _row_key().alias("row_key")
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_weight: int
) -> DataFrame:
    similarity = _validate_similarity(shingle_words, threshold)
    docs = docs.select("doc_id", "text")
    rows = _build_row_metadata(docs, shingle_words)
    sets = _find_candidate_sets(docs, rows, shingle_words, similarity)
    labels = _label_components(
        sets, _assign_neighbourhoods(sets, similarity), similarity, block_weight
    )
    labelled = materialize(
        join_spread(rows, labels, ["set_id"], "left").withColumn(
            "label", coalesce("label", "set_id")
        )
    )
    components = materialize(
        labelled.where("n_shingles > 0")
        .groupBy("label")
        .agg(*exprs("min(doc_id) AS lowest", "count(*) AS members"))
        .where("members > 1")
    )
    return join_spread(labelled, components, ["label"], "left").withColumn(
        "component_id", coalesce("lowest", "doc_id")
    )


def _with_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    selector: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Add `set_id`, `n_shingles` and `shingles`, the subset of each set returned by `selector`.

    Without a selector, `shingles` contains the full set and `signature` is also populated.
    """

    def compute_columns(texts: pa.Array) -> dict:
        sets = compute_shingle_sets(texts, shingle_words)
        subsets = list(map(selector, sets)) if selector else sets
        return {
            "set_id": np.array(
                [xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
            ).view(np.int64),
            "n_shingles": [len(shingles) for shingles in sets],
            "shingles": to_list_array(
                np.concatenate(subsets),
                lengths_to_offsets([len(subset) for subset in subsets]),
            ),
            "signature": [
                None if selector else compute_signature(shingles) for shingles in sets
            ],
        }

    return with_computed_columns(
        docs,
        "text",
        compute_columns,
        "set_id long, n_shingles long, shingles array<long>, signature binary",
    )


def _max_counted_hash(similarity: Fraction) -> int:
    """Return the inclusive hash cutoff for sampling the shingles whose frequency is counted across all sets.

    The sampling rate is 1.5 times the fraction of private shingles a set can have and still match. Unsampled
    shingles are assumed to be common, which can add work but never causes a missed match.
    """
    return int(min(1, (1 - similarity) * Fraction(3, 2)) * (2**64 - 1)) - 2**63


def _count_private_shingles(sets: DataFrame) -> DataFrame:
    """Count the `shingles` unique to each `set_id` as `private`, omitting sets that have none."""
    return (
        sets.selectExpr("set_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*exprs("min(set_id) AS set_id", "max(set_id) AS last_holder"))
        .where("set_id = last_holder")
        .groupBy("set_id")
        .agg(expr("count(*) AS private"))
    )


def _max_candidate_size_sql(overlap_sql: str, similarity: Fraction) -> str:
    """Build SQL for the maximum size of a set that can match a set of size `n_shingles` with the given overlap."""
    numerator, denominator = similarity.as_integer_ratio()
    return f"({overlap_sql}) * {denominator + numerator} DIV {numerator} - n_shingles AS largest_partner"


def _find_candidate_sets(
    docs: DataFrame, rows: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the distinct sets, with their `shingles`, that overlap the rest of the corpus enough to possibly match."""
    max_hash = _max_counted_hash(similarity)
    private_counts = _count_private_shingles(
        _with_shingle_sets(
            docs, shingle_words, lambda shingles: shingles[shingles <= max_hash]
        )
    )
    candidates = (
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(*exprs("min(n_shingles) AS size", "min(row_key) AS row_key"))
        .join(private_counts, "set_id", "left")
        .where(
            f"{similarity.denominator} * (size - coalesce(private, 0)) >= {similarity.numerator} * size"
        )
    )
    texts = (
        having_key(docs, _row_key(), candidates.select("row_key"))
        .select("text")
        .distinct()
    )
    return materialize(_with_shingle_sets(texts, shingle_words).drop("text"))


def _assign_neighbourhoods(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return (`hood`, `set_id`) assignments with set size and `weight`. Any two matching sets share a neighbourhood."""
    numerator, denominator = similarity.as_integer_ratio()
    is_counted = f"shingle <= {_max_counted_hash(similarity)}"
    # Prefix filter: under any global ordering, the first shingle two matching sets share is in this prefix of both.
    prefix_len = f"int(n_shingles * {denominator - numerator} DIV {denominator} + 1)"
    postings = sets.selectExpr(
        "set_id",
        "n_shingles",
        f"explode(slice(shingles, 1, greatest({prefix_len}, size(filter(shingles, shingle -> {is_counted}))))) AS shingle",
    )
    frequencies = materialize(
        postings.groupBy("shingle")
        .agg(expr("count(*) AS holders"))
        .where("holders > 1")
    )
    rarest_first = Window.partitionBy("set_id").orderBy(
        expr(f"IF({is_counted}, coalesce(holders, 1), NULL)").asc_nulls_last(),
        "shingle",
    )
    # Positional filter: if this is the first shared shingle, the remaining shingles bound the other set's size.
    max_size_sql = _max_candidate_size_sql("n_shingles - place + 1", similarity)
    prefix_postings = materialize(
        join_spread(postings, frequencies, ["shingle"], "left")
        .select(
            "*",
            row_number().over(rarest_first).alias("place"),
            first(expr("coalesce(holders, 1)"))
            .over(rarest_first)
            .alias("fewest_holders"),
        )
        .where(f"place <= {prefix_len} AND holders IS NOT NULL")
        .selectExpr("shingle", "set_id", "n_shingles", "fewest_holders", max_size_sql)
    )
    shingle_groups = materialize(
        prefix_postings.groupBy("shingle")
        .agg(*exprs("min(set_id) AS hood", *_SIZE_RANGE, "count(*) AS n"))
        .where("n > 1 AND least <= most")
    )
    members = materialize(
        join_spread(prefix_postings, shingle_groups, ["shingle"])
        .where(_FITS_RANGE)
        .selectExpr(
            "hood",
            "set_id",
            "n_shingles",
            "fewest_holders",
            f"n_shingles + {_SET_WEIGHT} AS weight",
        )
        .distinct(),
        replacing=prefix_postings,
    )
    return _merge_overlapping(members)


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge neighbourhoods that overlap the same larger one, unless that increases the number of candidate pairs.

    Otherwise, texts generated from one template would be compared repeatedly, once per substituted word.
    """
    sizes = members.groupBy("hood").agg(expr("count(*) AS size"))
    merge_candidates = materialize(
        join_spread(members.select("hood", "set_id"), sizes, ["hood"])
        .withColumn(
            "largest",
            expr("max(struct(size, hood))").over(Window.partitionBy("set_id")),
        )
        .groupBy("hood", "size")
        .agg(expr("max(largest).hood AS home"))
    )
    merge_targets = (
        join_spread(members, merge_candidates, ["hood"])
        .groupBy("home")
        .agg(
            *exprs(
                "count(DISTINCT set_id) AS united",
                "sum(double(size)) AS pairs",
                "count(*) AS apart",
            )
        )
        .where("united < apart AND pow(united, 2) <= pairs")
    )
    merges = join_spread(merge_candidates, merge_targets, ["home"], "left_semi").select(
        "hood", "home"
    )
    reassigned = join_spread(members, merges, ["hood"], "left").withColumn(
        "hood", coalesce("home", "hood")
    )
    return materialize(reassigned.drop("home").distinct(), replacing=members)


def _label_components(
    sets: DataFrame, members: DataFrame, similarity: Fraction, block_weight: int
) -> DataFrame:
    """Assign each matched `set_id` a `label`, the ID of its connected component's representative set."""
    sizes = materialize(
        members.groupBy("hood")
        .agg(
            *exprs(
                f"least(count(*), ceil(sum(weight) / {block_weight})) AS blocks",
                "count(*) AS n",
            )
        )
        .where("n > 1")
    )
    members = materialize(join_spread(members, sizes, ["hood"]), replacing=members)
    multi_block = _prune_candidates(members.where("blocks > 1"), sets, similarity)
    blocks = _blocks(members.where("blocks = 1"), multi_block)
    labels = materialize(
        connected_components(_search(blocks, sets, similarity)).toDF("set_id", "label")
    )

    multi_block = materialize(
        multi_block.join(labels, "set_id", "left").withColumn(
            "label", coalesce("label", "set_id")
        )
    )
    tiles = _assign_tile_pairs(multi_block, block_weight)
    cross_block_edges = materialize(_search(tiles, sets, similarity), replacing=sets)
    if cross_block_edges.isEmpty():
        return labels
    merged = materialize(
        connected_components(cross_block_edges).toDF("label", "merged")
    )
    relabelled = join_spread(labels, merged, ["label"], "left").selectExpr(
        "set_id", "coalesce(merged, label) AS label"
    )
    return relabelled.union(merged).distinct()


def _lookup_shingle_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    return having_key(
        sets.select("set_id", "shingles"),
        col("set_id"),
        members.select("set_id").distinct(),
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep the members that can still match after counting all their `private` shingles instead of a sample.

    This removes the many documents that share one long passage but too little else.
    """
    with_bounds = materialize(
        members.join(
            _count_private_shingles(_lookup_shingle_sets(members, sets)),
            "set_id",
            "left",
        )
        .fillna({"private": 0})
        .selectExpr("*", _max_candidate_size_sql("n_shingles - private", similarity))
    )
    size_ranges = materialize(with_bounds.groupBy("hood").agg(*exprs(*_SIZE_RANGE)))
    return materialize(
        join_spread(with_bounds, size_ranges, ["hood"]).where(_FITS_RANGE),
        replacing=with_bounds,
    )


def _blocks(whole: DataFrame, multi_block: DataFrame) -> DataFrame:
    """Assign sets to blocks, representing each block as a `tile` paired with itself.

    `whole` holds the members of single-block neighbourhoods. In a multi-block neighbourhood, the *hubs* (the sets
    with the fewest private shingles) are replicated to every block, so that edited copies that match their
    original but not each other are compared with it.
    """
    primary_block = "pmod(xxhash64(hood, set_id), blocks)"
    bridge_block = f"IF(pmod(set_id, {_BRIDGE_EVERY}) = 0, pmod(xxhash64(set_id, hood), blocks), {primary_block})"
    hubs = multi_block.groupBy(
        "hood", "blocks", expr(f"pmod(set_id, {_HUBS}) AS share")
    ).agg(expr("min_by(set_id, struct(private, -fewest_holders, set_id)) AS set_id"))
    assignments = [
        whole.selectExpr("hood", "set_id", "0L AS tile"),
        multi_block.selectExpr(
            "hood", "set_id", f"explode(array({primary_block}, {bridge_block})) AS tile"
        ),
        hubs.selectExpr("hood", "set_id", "explode(sequence(0, blocks - 1)) AS tile"),
    ]
    return (
        union_all(assignments)
        .distinct()
        .selectExpr("*", "set_id AS label", "tile AS low", "tile AS high")
    )


def _assign_tile_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Partition neighbourhoods into tiles and replicate each set to every pair (`low`, `high`) containing its `tile`.

    A neighbourhood's largest component gets dedicated tiles, which are numbered last and are not
    paired with each other.
    """
    neighbourhoods = materialize(
        members.groupBy("hood", "label")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("hood")
        .agg(*exprs("max(struct(weight, label)) AS main", "sum(weight) AS total"))
        .where("total > main.weight")
    )
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_partition = (
        neighbourhoods.selectExpr("coalesce(sum(total), 0)").first()[0] // n_partitions
    )
    tile_weight = min(
        max(weight_per_partition, block_weight), _MOST_BLOCKS_PER_TILE * block_weight
    )
    layouts = neighbourhoods.selectExpr(
        "hood",
        "main.label AS main_label",
        f"ceil(main.weight / {tile_weight}) AS main_tiles",
        f"ceil((total - main.weight) / {tile_weight}) AS other_tiles",
    )
    tile_sql = "IF(label = main_label, other_tiles + pmod(set_id, main_tiles), pmod(set_id, other_tiles)) AS tile"
    paired_tile_sql = "explode(sequence(0, other_tiles - 1 + IF(label = main_label, 0, main_tiles))) AS opposite"
    return (
        join_spread(members, layouts, ["hood"])
        .selectExpr("hood", "set_id", "label", tile_sql, paired_tile_sql)
        .selectExpr(
            "* EXCEPT (opposite)",
            "least(tile, opposite) AS low",
            "greatest(tile, opposite) AS high",
        )
    )


def _search(placed: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return edges connecting the labels of matching sets. Each tile pair emits fewer edges than it has sets."""

    def find_edges(tiles: pa.Table) -> pa.Table:
        search = _build_exact_search(tiles, similarity)
        search.connect(*_build_tile_trees(tiles, search))
        labels = tiles["label"].to_numpy()
        sources, first_indices = np.unique(labels, return_index=True)
        targets = labels[[search.group_of(index) for index in first_indices.tolist()]]
        return pa.table(
            {
                "source": sources[sources != targets],
                "target": targets[sources != targets],
            }
        )

    return _filter_by_signature(placed, sets, similarity).applyInArrow(
        find_edges, "source long, target long"
    )


def _find_similar_pairs(
    placed: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return every matching pair of sets, lower set ID first, once per neighbourhood they share."""
    schema = StructType.fromDDL(
        "source long, target long, n_shared long, similarity double"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def find_pairs(tiles: pa.Table) -> pa.Table:
        search = _build_exact_search(tiles, similarity)
        set_ids = tiles["set_id"].to_pylist()
        sizes = pc.list_value_length(tiles["shingles"]).to_pylist()
        pairs = (
            (
                *sorted([set_ids[left], set_ids[right]]),
                overlap,
                overlap / (sizes[left] + sizes[right] - overlap),
            )
            for left, right, overlap in search.links(*_build_tile_trees(tiles, search))
        )
        return pa.table(pa.RecordBatch.from_struct_array(pa.array(pairs, row_type)))

    return _filter_by_signature(placed, sets, similarity).applyInArrow(
        find_pairs, schema
    )


def _filter_by_signature(
    placed: DataFrame, sets: DataFrame, similarity: Fraction
) -> GroupedData:
    """For each tile pair, keep the sets whose signatures indicate a possible match with a differently labelled set."""
    placed = placed.select(*_TILE_PAIR, "tile", "set_id", "label")
    columns = placed.columns

    def apply_prefilter(tiles: pa.Table) -> pa.Table:
        signatures, sizes, labels = (
            tiles[name].to_pylist() for name in ("signature", "n_shingles", "label")
        )
        prefilter = SignaturePrefilter(signatures, sizes, labels, similarity)
        prefilter.connect(*_build_tile_trees(tiles, prefilter))
        groups = np.array([prefilter.group_of(index) for index in range(len(tiles))])
        labels = np.array(labels)
        return tiles.select(columns).filter(
            np.isin(groups, groups[labels != labels[groups]])
        )

    placed = materialize(placed)
    signatures = sets.select("set_id", "n_shingles", "signature")
    candidates = _by_tile_pair(placed, signatures).applyInArrow(
        apply_prefilter, placed.schema
    )
    candidates = materialize(candidates, replacing=placed)
    return _by_tile_pair(candidates, _lookup_shingle_sets(candidates, sets))


def _by_tile_pair(placed: DataFrame, sets: DataFrame) -> GroupedData:
    """Join tile assignments to `sets` and group by tile pair.

    Range partitioning balances rows across tasks, whereas hash partitioning would give some several large tiles.
    """
    return (
        join_spread(placed, sets, ["set_id"])
        .repartitionByRange(*_TILE_PAIR)
        .groupBy(*_TILE_PAIR)
    )


def _build_exact_search(tiles: pa.Table, similarity: Fraction) -> SignatureSearch:
    shingles = tiles["shingles"].combine_chunks()
    return SignatureSearch(
        shingles.flatten().to_numpy(),
        shingles.value_lengths().to_numpy(),
        tiles["label"].to_pylist(),
        similarity,
    )


def _build_tile_trees(
    tiles: pa.Table, traversal: SimilarityTraversal
) -> tuple[Node | None, Node | None]:
    """Build the signature tree for each tile in a pair."""
    low = tiles["low"][0].as_py()
    high = tiles["high"][0].as_py()
    trees = {
        tile: traversal.tree(np.flatnonzero(tiles["tile"].to_numpy() == tile).tolist())
        for tile in {low, high}
    }
    return trees[low], trees[high]
