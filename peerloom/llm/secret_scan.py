"""Detect and redact passwords, keys and tokens in text using only built-in Spark functions.

Secrets with a known format are matched by regex. Others are detected by entropy: a window slides over every
long run of one character class, and the run is reported if the window's Shannon entropy reaches the class's
threshold and the allow-list does not cover it. Rows are scanned without a shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Sums of `count * log2(count)` use fixed-point arithmetic, so the sliding window accumulates no rounding error.
_FIXED_POINT_SCALE = 1 << 40
_CONTEXT_CHARS = 40
_ASCII_SIZE = 128
# Rare in mixed-case identifiers: the start of an acronym, or a capitalised word without a vowel.
_IRREGULAR_CAPITAL = (
    "(?<=[a-z])[A-Z](?=[A-Z])|[B-DF-HJ-NP-TV-XZ][b-df-hj-np-tv-xz]++(?![a-z])"
)


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex for one kind of secret. Capture group `value` holds the secret and must end the match."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A Java regex class of ASCII `characters`, with an entropy threshold in `bits` and a sliding `window` size."""

    kind: str
    characters: str
    bits: float
    window: int = 20

    def __post_init__(self):
        if not 1 < self.window < _ASCII_SIZE:
            raise ValueError(f"A window takes 2 to {_ASCII_SIZE - 1} characters")


@dataclass(frozen=True)
class AllowList:
    """Rules for high-entropy strings that are not secrets.

    A string and all its substrings are allowed if it is in `values`, if a Java regex in `patterns` fully matches
    it, or if one of the `contexts` immediately precedes its run. If a pattern matches only part of the string,
    its runs of a narrower class are still checked, so a harmless path segment cannot mask a token.
    """

    values: Sequence[str] = ()
    patterns: Sequence[str] = (
        # Words, numbers, names and paths: no digit is followed by a letter, unless that begins a capitalised word,
        # and no run of letters has four irregular capitals.
        r"\A(?!.*[0-9](?![A-Z][a-z]{3})[A-Za-z])"
        + rf"(?!.*(?<![A-Za-z])(?>[A-Za-z]*?(?:{_IRREGULAR_CAPITAL})){{4}})",
        # UUIDs.
        r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
        # Placeholders and sequential characters.
        r"(?i)example|sample|placeholder|changeme|xxxxxx|abcdefg|1234567",
    )
    contexts: Sequence[str] = (
        # Embedded files, and labelled checksums and revisions.
        r";base64,",
        r"(?i)\b(md5|sha-?[0-9]+|checksum|digest|etag|integrity|commit|revision)[\"']?\x20*[:=]?\x20*[\"']?",
    )


# A value assigned to a credential-like name, a cloud access key, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, value=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# About 95% of random windows reach their class's entropy threshold.
ENTROPY_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 3.0),
    CharacterClass("entropy_base32", "[0-9A-Z]", 3.5),
    CharacterClass("entropy_base64", "[0-9A-Za-z+/_-]", 3.8),
    CharacterClass("entropy_base62", "[0-9A-Za-z]", 3.8),
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = ENTROPY_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add a `secrets` array of the spans in each full `text`: `kind`, `start`, `end`, `value_start` and `entropy`.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by kind in the order
    given. Each pattern's matches are leftmost and non-overlapping. A match is dropped if its value is too short,
    but is never otherwise suppressed. Pattern matches have null entropy.

    A high-entropy span covers its run from the first window that meets the threshold to the last, and extends to
    either end of the run that is less than a window away. Its `entropy` is the maximum over its windows, in bits
    per character. It is suppressed if it is `allowed` or contained in another span.

    Null and empty texts have no secrets, and runtime is roughly linear in text length. Rows are scanned
    independently, so duplicates are preserved and empty input stays empty. An existing `secrets` column is replaced.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    candidates = concat(
        *[
            _find_pattern_spans(text, pattern, rank)
            for rank, pattern in enumerate(patterns)
        ],
        *[
            _find_high_entropy_spans(text, char_class, allowed, rank)
            for rank, char_class in enumerate(classes, start=len(patterns))
        ],
    )
    kinds = lit([detector.kind for detector in (*patterns, *classes)])

    def should_report(span: Column, max_end: Column) -> Column:
        return span.entropy.isNull() | (
            span.value_start.isNotNull() & (span.end > max_end)
        )

    def format_span(span: Column) -> Column:
        names = ("start", "end", "value_start", "entropy")
        return _struct(kind=kinds[span.rank], **{name: span[name] for name in names})

    sorted_spans = _sort_by(
        candidates, lambda span: struct(span.start, -span.end, span.rank)
    )
    reported = _map_with_preceding_max_end(
        sorted_spans, lambda span, max_end: when(should_report(span, max_end), span)
    )
    return docs.withColumn(
        "secrets", transform(sort_array(array_compact(reported)), format_span)
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]", **options) -> DataFrame:
    """Replace each secret value in `text` with `marker`, and add the `secrets` found in the original text.

    Overlapping values share one marker, and the name in an assignment is preserved. Texts without secrets,
    including nulls, are unchanged. See `find_secrets` for `options` and other edge cases.
    """
    sorted_spans = _sort_by(col("secrets"), lambda span: span.value_start)

    def redact(chars: Column) -> Column:
        # Index into a character array, because substring would rescan the text from the start for every secret.
        def build_segment(span: Column, max_end: Column) -> Column:
            start = greatest(max_end, lit(0))
            indices = when(
                start < span.value_start, sequence(start, span.value_start - 1)
            )
            prefix = transform(indices, lambda i: chars[i])
            return when(span.value_start >= max_end, concat_ws("", prefix, lit(marker)))

        suffix = substr("text", array_max("secrets.end") + 1)
        return concat_ws(
            "", _map_with_preceding_max_end(sorted_spans, build_segment), suffix
        )

    text = when(size("secrets") > 0, _let(split("text", ""), redact)).otherwise(
        col("text")
    )
    return find_secrets(docs, **options).withColumn("text", text)


def _find_pattern_spans(text: Column, detector: SecretPattern, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        length = F.length(regexp_extract(match.text, detector.pattern, detector.value))
        start = match.start
        end = start + F.length(match.text)
        return when(
            length >= detector.min_length,
            _make_span(start, rank, end, end - length, lit(None)),
        )

    return array_compact(transform(_find_matches(text, detector.pattern), to_span))


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: AllowList, rank: int
) -> Column:
    """Find one class's high-entropy spans. Allowed spans have a null `value_start` and suppress nested ones."""
    window = char_class.window
    anchored_patterns = [rf"\A(?:{pattern})\z" for pattern in allowed.patterns]

    def make_allowed_span(start: Column, end: Column) -> Column:
        return _make_span(start, rank, end, lit(None).cast("int"), lit(0))

    def to_span(run: Column) -> Column:
        def classify(scan: Column) -> Column:
            length = F.length(run.text)
            start = when(scan.start < window, 0).otherwise(scan.start)
            end = when(scan.end > length - window, length).otherwise(scan.end)
            candidate = substr(run.text, start + 1, end - start)
            is_allowed = candidate.isin(list(allowed.values)) | _matches_any(
                candidate, anchored_patterns
            )
            entropy = math.log2(window) - scan.least_order / (
                window * _FIXED_POINT_SCALE
            )
            secret_span = _make_span(
                run.start + start, rank, run.start + end, run.start + start, entropy
            )
            return (
                when(scan.start.isNull(), None)
                .when(is_allowed, make_allowed_span(run.start + start, run.start + end))
                .when(~_matches_any(candidate, allowed.patterns), secret_span)
            )

        has_allowed_context = _matches_any(
            run.before, [rf"(?:{context})\z" for context in allowed.contexts]
        )
        allowed_span = make_allowed_span(run.start, run.start + F.length(run.text))
        return when(has_allowed_context, allowed_span).otherwise(
            _let(_scan_entropy_windows(run.text, char_class), classify)
        )

    run_pattern = f"(?<!{char_class.characters}){char_class.characters}{{{window},}}"
    return array_compact(transform(_find_matches(text, run_pattern), to_span))


def _scan_entropy_windows(run: Column, char_class: CharacterClass) -> Column:
    """Return the first `start` and last `end` of the windows meeting the threshold, and the overall `least_order`.

    A window's `order` is the sum of `count * log2(count)` over its characters, and its entropy is
    `log2(window) - order / window`. Each step updates the counts of the outgoing and incoming characters and
    adjusts `order` by their two terms. Counts are stored as character codes in a string with one position per
    ASCII character, because a string is the only type that Spark can partially update cheaply.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    deltas = expr(
        f"array({', '.join(f'{after - before}L' for before, after in zip(terms, terms[1:]))})"
    )
    threshold = (
        math.floor((math.log2(window) - char_class.bits) * window * _FIXED_POINT_SCALE)
        + window
    )

    def update_histogram(histogram: Column, code: Column, increment: int) -> Column:
        def apply_increment(count: Column) -> Column:
            order = (
                histogram.order + deltas[count]
                if increment > 0
                else histogram.order - deltas[count - 1]
            )
            return _struct(
                counts=overlay(histogram.counts, F.char(count + increment), code),
                order=order,
            )

        return _let(F.ascii(substr(histogram.counts, code, lit(1))), apply_increment)

    def scan_codes(codes: Column) -> Column:
        def slide_window(state: Column, end: Column) -> Column:
            def update_state(histogram: Column) -> Column:
                order = when(end >= window, histogram.order)
                return _struct(
                    tally=histogram,
                    start=coalesce(state.start, when(order <= threshold, end - window)),
                    end=when(order <= threshold, end).otherwise(state.end),
                    least_order=least(state.least_order, order),
                )

            after_eviction = when(
                end > window, update_histogram(state.tally, codes[end - window - 1], -1)
            ).otherwise(state.tally)
            return _let(
                _let(
                    after_eviction,
                    lambda histogram: update_histogram(histogram, codes[end - 1], 1),
                ),
                update_state,
            )

        initial_state = expr(
            f"""struct(struct(repeat(char(0), {_ASCII_SIZE}) AS counts, 0L AS order) AS tally,
                       int(NULL) AS start, int(NULL) AS end, bigint(NULL) AS least_order)"""
        )
        return aggregate(sequence(lit(1), size(codes)), initial_state, slide_window)

    return _let(transform(split(run, ""), lambda char: F.ascii(char) + 1), scan_codes)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text`, `start` and preceding context (`before`), which excludes earlier matches."""

    def add_offsets(matches: Column, gaps: Column) -> Column:
        strides = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            _prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, i: _struct(
                text=matches[i],
                start=end - F.length(matches[i]),
                before=right(gaps[i], lit(_CONTEXT_CHARS)),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        located = _let(split(text, pattern), lambda gaps: add_offsets(matches, gaps))
        return when(size(matches) > 0, located).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride avoids growing an array one element at a time."""
    passes = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def apply_pass(totals: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    return aggregate(passes, values, apply_pass)


def _map_with_preceding_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each span and the maximum end of all preceding spans (-1 for the first span)."""

    def map_spans(spans: Column) -> Column:
        max_ends = array_prepend(_prefix_scan(spans.end, greatest), -1)
        return zip_with(spans, F.slice(max_ends, 1, size(spans)), func)

    return _let(spans, map_spans)


def _sort_by(spans: Column, key: Callable[[Column], Column]) -> Column:
    return sort_array(
        transform(spans, lambda span: _struct(key=key(span), span=span))
    ).span


def _make_span(
    start: Column, rank: int, end: Column, value_start: Column, entropy: Column
) -> Column:
    return _struct(
        start=start,
        rank=lit(rank),
        end=end,
        value_start=value_start,
        entropy=entropy.cast("double"),
    )


def _matches_any(text: Column, patterns: Sequence[str]) -> Column:
    return (
        text.rlike("|".join(f"(?:{pattern})" for pattern in patterns))
        if patterns
        else lit(False)
    )


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
