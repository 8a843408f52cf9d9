"""Detection rules, score lower bounds and verification for benchmark leaks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

LEAK_KINDS = ("question_and_answer", "question", "excerpt")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a text.

    A *term* is an n-gram of `term_words` words. A *window* is a span of text that starts with one of the item's terms
    and has `stretch` times as many words as the item. An item word is *matched* if it belongs to a term that also
    occurs in the window, and *overlap* is the fraction of words matched. There are three kinds of leak:

    - `question_and_answer`: both overlaps reach `min_overlap`. A missing question or answer counts as matched.
    - `question`: the question overlap reaches `min_overlap`, with at least `question_words` matched words, in a
      window sized for the question alone.
    - `excerpt`: the window contains every term of `excerpt_words` consecutive words, or at least that many words
      are matched and they make up at least half of the item.

    For scripts without spaces, each word in these thresholds corresponds to `characters_per_word` characters.
    """

    term_words: int = 3
    min_overlap: float = 0.7
    question_words: int = 10
    excerpt_words: int = 13
    stretch: int = 2
    characters_per_word: int = 2

    def for_characters(self) -> "LeakRules":
        scale = self.characters_per_word
        return replace(
            self,
            question_words=self.question_words * scale,
            excerpt_words=self.excerpt_words * scale,
        )

    def needed(self, words: int) -> int:
        """Return the number of matched words, out of `words`, required to reach `min_overlap`."""
        return math.ceil(round(self.min_overlap * words, 9))

    def window(self, words: int) -> int:
        """Return the window size, in terms, for the given word count."""
        return max(self.stretch * words - self.term_words + 1, 1)


class LeakEvidence(NamedTuple):
    """Evidence from a window that contains a leak. Stronger evidence sorts first."""

    kind: int
    missing_terms: int
    first_word: int
    score: float
    question_overlap: float | None
    answer_overlap: float | None

    def as_leak(self, item_id: int | None) -> dict:
        return self._asdict() | {"item_id": item_id, "kind": LEAK_KINDS[self.kind]}


class BenchmarkItem:
    """A benchmark item's `terms` in text order, with the BM25 `weights` of its distinct terms in ascending term order.

    `words` is the total word count, and the first `asked` words form the question.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        words: int,
        asked: int,
        rules: LeakRules,
    ):
        self._distinct, self._slots, self._repeats = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._weights = weights
        self._words = words
        self._asked = asked
        self._rules = rules
        self.window = rules.window(words)
        self._for_both = rules.needed(asked), rules.needed(words - asked)
        self._for_question = max(rules.question_words, rules.needed(asked))
        self._for_excerpt = max(rules.excerpt_words, math.ceil(words / 2))
        self._run_of_terms = max(rules.excerpt_words - rules.term_words + 1, 1)

    def least_score(self) -> float:
        """Return a lower bound on a leak's score, assuming the fewest matching term positions and lowest weights."""
        min_words = min(sum(self._for_both), self._for_excerpt)
        if self._for_question <= self._asked:
            min_words = min(min_words, self._for_question)
        min_terms = max(
            min(math.ceil(min_words / self._rules.term_words), self._run_of_terms), 1
        )
        return float(
            np.sort((self._weights / self._repeats)[self._slots])[:min_terms].sum()
        )

    def verify(
        self, text_terms: np.ndarray, start: int, stop: int
    ) -> LeakEvidence | None:
        """Return the strongest evidence among windows starting in [`start`, `stop`), or None if there is no leak."""
        passage = text_terms[start : stop + self.window - 1]
        term_indices = np.minimum(
            np.searchsorted(self._distinct, passage), len(self._distinct) - 1
        )
        hits = np.flatnonzero(self._distinct[term_indices] == passage)
        positions = start + hits
        term_indices = term_indices[hits]
        if not len(positions) or positions[0] >= stop:
            return None
        # A window can only contain a kind of leak that the whole passage also contains.
        for candidate in self._leaks(term_indices, start):
            window_size = (
                self._rules.window(self._asked)
                if LEAK_KINDS[candidate.kind] == "question"
                else self.window
            )
            window_ends = np.searchsorted(
                positions, positions[positions < stop] + window_size
            )
            best = None
            # Skip windows that end at the same hit as the previous window, since they add no new matches.
            for first_hit in np.flatnonzero(np.diff(window_ends, prepend=0)).tolist():
                for evidence in self._leaks(
                    term_indices[first_hit : window_ends[first_hit]],
                    positions.item(first_hit),
                ):
                    if evidence.kind == candidate.kind:
                        best = min(evidence, best or evidence)
                if best and best.missing_terms == candidate.missing_terms:
                    break
            if best:
                return best
        return None

    def _leaks(
        self, term_indices: np.ndarray, first_word: int
    ) -> Iterator[LeakEvidence]:
        """Yield evidence for each rule satisfied by the distinct terms at `term_indices`, in `LEAK_KINDS` order."""
        is_present = np.bincount(term_indices, minlength=len(self._distinct)) > 0
        term_mask = is_present[self._slots]
        word_mask = (
            np.convolve(term_mask, np.ones(self._rules.term_words))[: self._words] > 0
        )
        question_matches = int(word_mask[: self._asked].sum())
        answer_matches = int(word_mask[self._asked :].sum())
        gaps = np.flatnonzero(~term_mask)
        longest_run = np.diff(gaps, prepend=-1, append=len(term_mask)).max() - 1
        rules_satisfied = (
            question_matches >= self._for_both[0]
            and answer_matches >= self._for_both[1],
            question_matches >= self._for_question,
            longest_run >= self._run_of_terms
            or question_matches + answer_matches >= self._for_excerpt,
        )
        part_counts = [
            (question_matches, self._asked),
            (answer_matches, self._words - self._asked),
        ]
        overlaps = [
            n_matched / n_words if n_words else None
            for n_matched, n_words in part_counts
        ]
        for kind in np.flatnonzero(rules_satisfied).tolist():
            yield LeakEvidence(
                kind,
                len(gaps),
                first_word,
                round(math.fsum(self._weights[is_present]), 9),
                *overlaps
            )
