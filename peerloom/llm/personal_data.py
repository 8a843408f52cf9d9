"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from peerloom.llm.batches import unique_column_name, with_computed_columns
from peerloom.llm.deobfuscation import TRANSDUCERS, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Text that does not match this pattern contains no identifiers, before or after normalisation.
_PREFILTER_PATTERN = "|".join(
    ["[0-9@]", *(transducer.cue for transducer in TRANSDUCERS)]
)


class Span(NamedTuple):
    """A PII match over code points [`start`, `end`); `disguised` is true if it matches only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` column with the `Span`s found in `text`, ordered by `PII_KINDS` and then by position.

    Plain identifiers are the leftmost matches of each kind's pattern that pass validation: IP address
    octets are at most 255, a card has 13 to 19 digits and a valid Luhn checksum, and a phone number has
    a plus sign and 9 to 15 digits. The search is repeated after normalising homoglyphs, invisible
    characters, spelled-out digits and at/dot obfuscation, and new matches are mapped back to source
    offsets. Spans of different kinds may overlap, and an obfuscated span may extend a plain one.

    Null or empty text yields no spans. Rows are scanned independently, in time linear in their length.
    Empty input yields empty output. An existing `personal_data` column is overwritten.
    """
    schema = "personal_data array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return with_computed_columns(
        docs, "text", lambda texts: {"personal_data": _find_spans_batch(texts)}, schema
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the PII that `find_personal_data` detects in `text` with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Overlapping spans are merged into one placeholder for the first span's kind. Null text stays null.
    """
    masked_col = unique_column_name(docs, "masked")

    def mask_batch(texts: pa.Array) -> dict:
        return {
            masked_col: list(
                map(_mask_spans, texts.to_pylist(), _find_spans_batch(texts))
            )
        }

    masked_docs = with_computed_columns(
        docs, "text", mask_batch, f"{masked_col} string"
    )
    return masked_docs.withColumn(
        "text", when(col("text").isNotNull(), col(masked_col))
    ).drop(masked_col)


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in `text`."""
    spans_by_key = {span[:3]: span for span in _find_plain_spans(text)}
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end, _ in _find_plain_spans(normalised.text):
            span = Span(kind, *normalised.source_span(start, end), disguised=True)
            spans_by_key.setdefault(span[:3], span)
    return sorted(
        spans_by_key.values(),
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_plain_spans(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in [
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain; a forward search is quadratic in word length."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])
