"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

A first-stage model predicts the log odds that each node's subtree contains main text, and a second-stage
model refines them using the node's context. Decoding then finds the most likely consistent labelling:
nothing is kept inside a dropped element, and every kept element has at least one kept child.
"""

import threading
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from peerloom.llm.batches import lengths_to_offsets, with_computed_columns
from peerloom.llm.boosting import BoostedTrees
from peerloom.llm.dom import RUN, Forest
from peerloom.llm.dom_features import context_features, extract_node_features
from peerloom.llm.page_layouts import made_up_page
from peerloom.llm.selection import bounded_sample

_BLOCK_SEPARATOR = "\n\n"
_MADE_UP_PAGES, _PAGES_AT_ONCE = 4000, 100
_FIRST_STAGE_PARAMS = {
    "trees": 45,
    "depth": 6,
    "learning_rate": 0.3,
    "rows_per_tree": 6_000,
}
_SECOND_STAGE_PARAMS = {
    "trees": 130,
    "depth": 7,
    "learning_rate": 0.15,
    "rows_per_tree": 6_000,
}
_fit_lock = threading.Lock()


@dataclass(frozen=True)
class Extractor:
    first: BoostedTrees
    second: BoostedTrees

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, str]]) -> "Extractor":
        """Fit both stages on (HTML, main text) pairs."""
        if not (
            batches := [
                _label_nodes(pages) for pages in batched(examples, _PAGES_AT_ONCE)
            ]
        ):
            raise ValueError("There is no page to learn from")
        forests = [forest for forest, _ in batches]
        labels = np.concatenate([y for _, y in batches])
        features = np.vstack([extract_node_features(forest) for forest in forests])
        first_stage = BoostedTrees.fit(features, labels, **_FIRST_STAGE_PARAMS)
        logits = np.split(
            first_stage.logits(features),
            np.cumsum([len(forest.kind) for forest in forests]),
        )
        features = np.hstack(
            [features, np.vstack(list(map(context_features, forests, logits)))]
        )
        return cls(
            first_stage, BoostedTrees.fit(features, labels, **_SECOND_STAGE_PARAMS)
        )

    def logits(self, forest: Forest) -> np.ndarray:
        features = extract_node_features(forest)
        return self.second.logits(
            np.hstack([features, context_features(forest, self.first.logits(features))])
        )


def extract_main_text(
    pages_df: DataFrame, extractor: Extractor | None = None
) -> DataFrame:
    """Add a `text` column with the article in `html`, without boilerplate such as menus, adverts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order by two newlines. A single `<br>` becomes a space and two in a row end a block. Scripts, styles,
    controls and hidden elements are always excluded. Inline adverts are removed without dropping their paragraph.

    Null HTML and pages without main text produce an empty string. Malformed markup is parsed on a best-effort
    basis, with no length or depth limit. Rows are processed independently, without a shuffle, and an empty
    DataFrame stays empty. An existing `text` column is overwritten.
    """
    extractor = extractor or get_default_extractor()

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": extract_page_texts(html_batch.to_pylist(), extractor)}

    return with_computed_columns(pages_df, "html", extract_batch, "text string")


def train_extractor(examples_df: DataFrame, max_pages: int = 2_000) -> Extractor:
    """Train an extractor on labelled pages, where `text` holds the blocks to extract from `html`.

    Training uses a hash-based sample of at most `max_pages` distinct pages, collected to the driver.
    """
    distinct_df = examples_df.select("html", "text").dropna().distinct()
    return Extractor.fit(
        bounded_sample(distinct_df, xxhash64("html", "text"), max_pages).collect()
    )


def get_default_extractor() -> Extractor:
    """Return the model trained on synthetic pages, for use without labelled data. Training is deterministic."""
    with _fit_lock:
        return _fit_on_synthetic_pages()


@cache
def _fit_on_synthetic_pages() -> Extractor:
    return Extractor.fit(map(made_up_page, range(_MADE_UP_PAGES)))


def extract_page_texts(pages: Iterable[str], extractor: Extractor) -> list[str]:
    forest = Forest.parse(pages)
    logits = extractor.logits(forest)
    keep_mask = decode(
        forest.parent.tolist(), (forest.kind == RUN).tolist(), logits.tolist()
    )

    def build_page_text(root: int, end: int) -> str:
        runs = (
            node
            for node in range(root, end)
            if keep_mask[node] and node in forest.texts
        )
        return _BLOCK_SEPARATOR.join(map(forest.joined, forest.by_block(runs)))

    return list(
        map(
            build_page_text,
            np.flatnonzero(forest.parent < 0),
            forest.end[forest.parent < 0],
        )
    )


def decode(parents: list[int], is_text: list[bool], logits: list[float]) -> list[bool]:
    """Return the mask of nodes to keep that maximises their total log odds. Parents must precede their children.

    A node can only be kept if its parent is kept, and a non-text node also needs at least one kept child.
    """
    gains = list(logits)
    positive_child_gains = [0.0] * len(parents)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node]:
            gains[node] += positive_child_gains[node] or (
                gains[best_child[node]] if best_child[node] >= 0 else -np.inf
            )
        if (parent := parents[node]) >= 0:
            positive_child_gains[parent] += max(gains[node], 0.0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    keep_mask = []
    for node, (parent, gain) in enumerate(zip(parents, gains)):
        keep_mask.append(
            gain > 0
            if parent < 0
            else keep_mask[parent] and (gain > 0 or best_child[parent] == node)
        )
    return keep_mask


def _label_nodes(examples: Sequence[tuple[str, str]]) -> tuple[Forest, np.ndarray]:
    """Parse the example pages and label each node by whether its subtree contains any of the page's main text."""
    forest = Forest.parse(html for html, _ in examples)
    target_blocks = [set(text.split(_BLOCK_SEPARATOR)) for _, text in examples]
    page_indices = np.cumsum(forest.parent < 0) - 1
    is_target = np.zeros(len(page_indices), bool)
    for runs in forest.by_block(forest.texts):
        is_target[
            _match_target_runs(forest, runs, target_blocks[page_indices[runs[0]]])
        ] = True
    prefix_sums = lengths_to_offsets(is_target)
    return forest, prefix_sums[forest.end] > prefix_sums[:-1]


def _match_target_runs(
    forest: Forest, runs: list[int], target_blocks: set[str]
) -> list[int]:
    """Return the subset of a block's runs whose joined text matches one of `target_blocks`, or an empty list."""
    candidates = [runs]
    if len(runs) > 1:
        candidates += [
            [run for run in runs if forest.texts[run] in block]
            for block in sorted(target_blocks)
        ]
    return next(
        (
            candidate
            for candidate in candidates
            if candidate and forest.joined(candidate) in target_blocks
        ),
        [],
    )
