"""Feature extraction for `Forest` nodes, covering each node's subtree, attributes, depth and siblings.

Nodes are in document order, so each subtree is a contiguous range, and sums over subtrees or
ancestors can be computed as differences of prefix sums.
"""

import numpy as np

from peerloom.llm.batches import lengths_to_offsets
from peerloom.llm.dom import (
    COMMENTS_HINT,
    CONTENT_HINT,
    HEADER_HINT,
    HINTS,
    NODE_KINDS,
    RUN,
    Forest,
)

_LONG_RUN_LENGTH = 80
_MAX_PROSE_LINK_DENSITY = 0.45


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node. Each page's features are independent of the other pages."""
    tree = _Tree(forest)
    parent = tree.parent
    root = tree.root
    kind = forest.kind
    is_kind = {name: kind == index for index, name in enumerate(NODE_KINDS)}
    chars = tree.below(forest.chars)
    runs = tree.below(kind == RUN)
    titles = tree.below(is_kind["title"])
    link_density = _safe_ratio(tree.below(forest.link_chars), chars)

    # Treat an ambiguous id on prose as a link anchor if the text repeats it, or the node is a single block
    # or inside an article.
    is_container = kind >= list(NODE_KINDS).index("cell")
    has_ambiguous_id = forest.doubts > 0
    is_anchor = (
        (forest.echoes > 0) | ~is_container | (tree.above(is_kind["article"]) > 0)
    )
    is_anchor &= has_ambiguous_id & (link_density < _MAX_PROSE_LINK_DENSITY)
    hints = forest.hints | forest.doubts * ~is_anchor
    is_content = hints & CONTENT_HINT > 0
    is_noise = hints > CONTENT_HINT

    node_prose = np.maximum(forest.chars - forest.link_chars, 0)
    prose = tree.below(node_prose)
    prose_share = _safe_ratio(prose, prose[root])
    subtree = [
        kind,
        chars,
        runs,
        titles,
        link_density,
        prose_share,
        prose[root],
        titles[root],
        _safe_ratio(chars, forest.end - tree.nodes),
        _safe_ratio(chars, runs),
        _safe_ratio(
            tree.below(forest.chars * (forest.chars >= _LONG_RUN_LENGTH)), chars
        ),
        _safe_ratio(tree.below(forest.stops), chars),
        _safe_ratio(tree.below(is_kind["paragraph"]), runs),
        _safe_ratio(tree.below(forest.controls), runs),
        _safe_ratio(tree.below(forest.stock), runs),
    ]

    # A wrapper such as "content-sidebar-wrap" has a boilerplate hint even though it also contains the article.
    wraps_content = (
        (prose_share > 0.6)
        & (tree.below(is_content & ~is_noise) > 0)
        & (hints & COMMENTS_HINT == 0)
    )
    contains_article = wraps_content | (
        tree.below(is_kind["title"] | is_kind["main"]) > 0
    )
    nearest_noise = tree.nearest(is_noise)
    nearest_content = tree.nearest(is_content & ~is_noise)
    noise_depth = tree.above(is_noise & ~contains_article)
    clean_prose = tree.below(node_prose * (noise_depth == 0))
    content_mask = is_content & (noise_depth == 0)
    unhinted_prose = tree.below(node_prose * (tree.above(is_noise) == 0))
    content_prose = tree.below(
        node_prose * (noise_depth == 0) * (tree.above(content_mask) > 0)
    )
    body_prose = tree.below(
        node_prose * (noise_depth == 0) * (tree.above(is_kind["title"]) == 0)
    )
    # Sidebars and page headers count as noise even if they contain a title, but an article's own header does not.
    is_article_header = (hints & ~CONTENT_HINT == HEADER_HINT) & (
        tree.above(is_kind["article"] | is_kind["main"]) > 0
    )
    strict_noise_depth = tree.above(is_noise & ~wraps_content & ~is_article_header)
    strict_prose = tree.below(node_prose * (strict_noise_depth == 0))
    attributes = [
        strict_noise_depth,
        _safe_ratio(strict_prose, prose),
        np.where(strict_prose[root] > 0, _safe_ratio(strict_prose, prose), 2),
        *(
            tree.above((hints >> bit & 1) * ~contains_article)
            for bit in range(1, len(HINTS))
        ),
        is_content,
        is_noise,
        noise_depth,
        contains_article,
        clean_prose[root],
        tree.above(is_noise),
        tree.above(content_mask),
        tree.below(content_mask),
        tree.below(content_mask)[root],
        tree.above(is_kind["article"]),
        tree.below(is_kind["article"] & (noise_depth == 0))[root],
        tree.above(is_kind["main"]),
        tree.below(is_kind["main"])[root],
        runs[nearest_noise],
        np.sign(nearest_noise - nearest_content),
        prose_share[nearest_noise],
        prose_share[nearest_content],
        titles[nearest_content],
        _safe_ratio(clean_prose, prose),
        _safe_ratio(clean_prose, clean_prose[root]),
        unhinted_prose[root] + content_prose[root],
        body_prose[root],
    ]

    nearest_ambiguous = tree.nearest(has_ambiguous_id)
    nearest_inline = tree.nearest(is_kind["inline"])
    first_run = np.minimum.accumulate(
        np.where(kind == RUN, tree.nodes, len(kind) - 1)[::-1]
    )[::-1]
    non_inline_chars = np.bincount(
        forest.block, forest.chars * ~is_kind["inline"][parent], len(kind)
    )
    ambiguity = [
        tree.above(forest.hints > CONTENT_HINT),
        tree.above(is_anchor),
        tree.above(is_kind["inline"]),
        *(
            np.where(has_ambiguous_id[nearest_ambiguous], values[nearest_ambiguous], -1)
            for values in (
                forest.echoes,
                link_density,
                tree.below(is_container),
                tree.above(content_mask),
            )
        ),
        np.where(
            is_kind["inline"][nearest_inline],
            non_inline_chars[forest.block[first_run]],
            -1,
        ),
    ]

    # The core is the container with the most prose in its own paragraphs.
    container = tree.nearest(is_container & (runs > 1))
    direct_prose = np.bincount(container, node_prose * (noise_depth == 0), len(kind))
    is_core = (
        direct_prose == np.maximum.reduceat(direct_prose, tree.roots)[tree.page]
    ) & (direct_prose > 0)
    cores = tree.below(is_core)
    depth = tree.above(np.ones_like(kind))
    title_scope = tree.nearest(titles > 0)
    position = [
        depth,
        cores,
        tree.above(is_core),
        depth - depth[tree.nearest(cores > 0)],
        depth - depth[title_scope],
        cores[title_scope],
        link_density[title_scope],
        tree.above(np.bincount(container, is_kind["title"], len(kind)) > 0),
        tree.before(is_kind["title"]),
        tree.before(is_core),
        _safe_ratio(tree.before(node_prose), prose[root]),
        _safe_ratio(prose[root] - prose - tree.before(node_prose), prose[root]),
        link_density[container],
        prose_share[container],
        _safe_ratio(chars, runs)[container],
        _safe_ratio(tree.below(forest.stock), runs)[container],
    ]

    sibling_count = np.bincount(parent, minlength=len(kind))[parent]
    group_key = (parent * len(NODE_KINDS) + kind) * 4 + np.minimum(runs, 3)
    next_sibling = np.where(forest.end < forest.end[parent], forest.end, tree.nodes)
    prev_sibling = tree.nodes.copy()
    prev_sibling[next_sibling[next_sibling != tree.nodes]] = tree.nodes[
        next_sibling != tree.nodes
    ]
    siblings = [
        sibling_count,
        _safe_ratio(np.bincount(group_key)[group_key], sibling_count),
        _safe_ratio(chars * sibling_count, chars[parent]),
        kind[parent],
        link_density[parent],
        prose_share[parent],
        *(
            np.where(prev_sibling == tree.nodes, -1, values[prev_sibling])
            for values in (kind, chars)
        ),
        *(
            np.where(next_sibling == tree.nodes, -1, values[next_sibling])
            for values in (kind, chars)
        ),
    ]

    box = tree.nearest(kind >= list(NODE_KINDS).index("box"))
    first_block_kind = kind[parent[first_run]]
    last_title = np.maximum.accumulate(np.where(is_kind["title"], tree.nodes, root))
    layout = [
        np.where(
            tree.above(is_kind["cell"]) > 0,
            prose_share[tree.nearest(is_kind["table"] & ~is_kind["table"][parent])],
            -1,
        ),
        first_block_kind,
        tree.above(is_kind["section"]),
        tree.nodes < forest.end[parent[last_title]],
        tree.above(is_kind["box"]) - tree.above(is_kind["box"])[title_scope],
        tree.below(is_kind["box"])[box],
        *(
            values[box]
            for values in (
                first_block_kind,
                runs,
                sibling_count,
                titles,
                cores,
                link_density[first_run],
            )
        ),
        *(
            values[box[parent[box]]]
            for values in (first_block_kind, runs, link_density)
        ),
    ]
    return _to_feature_matrix(
        [*subtree, *attributes, *ambiguity, *position, *siblings, *layout]
    )


def context_features(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Derive features from first-stage logits that describe each node's neighbourhood and the article's location."""
    tree, is_run = _Tree(forest), forest.kind == RUN
    score_pct = np.rint(50 + 50 * np.tanh(logits / 2)).astype(np.int64) * is_run
    confidence = tree.below(score_pct**3)
    runs = tree.below(is_run)
    mean = _safe_ratio(tree.below(score_pct), runs)
    share = _safe_ratio(confidence, confidence[tree.root])
    is_box = forest.kind >= list(NODE_KINDS).index("box")
    box = tree.nearest(is_box)
    box_depth = tree.above(is_box)
    group = tree.nearest(runs > 1)
    outer_group = tree.nearest(runs > 1)[
        tree.parent[tree.nearest(runs < runs[tree.parent])[group]]
    ]
    run_scores = np.pad(score_pct[is_run], 1)
    run_offsets = lengths_to_offsets(is_run)
    columns = [
        logits,
        _safe_ratio(tree.before(score_pct**3), confidence[tree.root]),
        confidence[tree.root],
        np.where(tree.before(is_run) > 0, run_scores[run_offsets[:-1]], -1),
        np.where(
            tree.before(is_run) + runs < runs[tree.root],
            run_scores[run_offsets[forest.end] + 1],
            -1,
        ),
        *(
            values[indices]
            for values in (mean, share)
            for indices in (tree.nodes, box, group, outer_group)
        ),
        *(logits[indices] for indices in (tree.parent, box, group, outer_group)),
        *(
            box_depth - box_depth[tree.nearest(share > threshold)]
            for threshold in (0.55, 0.8, 0.95)
        ),
        *(
            tree.below(share > threshold)[tree.nearest(share > threshold)]
            for threshold in (0.55, 0.8, 0.95)
        ),
    ]
    return _to_feature_matrix(columns)


def _to_feature_matrix(columns: list[np.ndarray]) -> np.ndarray:
    return np.ascontiguousarray(np.array(columns, np.float32).T)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _Tree:
    """Vectorised tree traversals over all pages. Each root is treated as its own parent."""

    def __init__(self, forest: Forest):
        self._end = forest.end
        self._is_root = forest.parent < 0
        self.nodes = np.arange(len(forest.parent))
        self.parent = np.where(self._is_root, self.nodes, forest.parent)
        self.roots, self.page = (
            np.flatnonzero(self._is_root),
            np.cumsum(self._is_root) - 1,
        )
        self.root = self.roots[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(
            values - np.bincount(self._end, values, len(values) + 1)[:-1]
        ).astype(np.int64)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes that precede each node on the same page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
