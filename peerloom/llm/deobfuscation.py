"""Normalise obfuscated identifiers while tracking character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

# Map Cyrillic letters, Greek letters and punctuation marks to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅ" "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。·",
        "abekmhopctyxijsdABEKMHOPCTYXIJS" "aeikvoptuxABEZHIKMNOPTYX" "-----..",
        strict=True,
    )
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_REPEATS = {"double": 2, "triple": 3}
_DIGIT_NAME = rf"\b(?:{'|'.join(_DIGIT_BY_NAME)})\b"
_NUMBER_PART = re.compile(rf"{_DIGIT_NAME}|(?<![0-9])[0-9]++", re.IGNORECASE)

_NON_LATIN_CHAR = "[^\x00-\x7f\xc0-\u024f]"
_INVISIBLE_CHAR = "[\xad\u200b-\u200f\u2060\ufeff]"
# German, French and Spanish words for the at sign and the dot.
_AT_NAMES = "ät|arobase|arroba"
_DOT_NAMES = "punkt|point|punto"
_OPENING = r" {0,3}[\[({<] {0,3}"
_CLOSING = r" {0,3}[\])}>] {0,3}"
_MARKED_AT = rf"{_OPENING}(?:at|@|{_AT_NAMES}){_CLOSING}|_at_|&#0*64;|&commat;|%40| (?:@|-at-|{_AT_NAMES}) "
_MARKED_DOT = (
    rf"{_OPENING}(?:dot|\.|{_DOT_NAMES}){_CLOSING}|_dot_|&#0*46;|&period;| -dot- "
)
# These also occur in ordinary text, so they only count as dots in a domain with no plain dot.
_SPACED_DOT = rf" (?:\.|{_DOT_NAMES}) "
_OBFUSCATED_DOT = rf"{_MARKED_DOT}|(?<=\w) dot (?=\w)"
_PLAIN_DOMAIN = r"[a-z0-9-]++\.[a-z]"
_PLAIN_AT = rf"(?<=\w) at (?!(?:the|an?) )(?=([a-z0-9.-]++)(?:{_OBFUSCATED_DOT})|{_PLAIN_DOMAIN})"
_MAX_LOCAL_PART_LENGTH = 64
# Tokens that precede "at" in ordinary sentences: pronouns, verbs, adverbs, numbers and file names.
_UNLIKELY_LOCAL_PART = re.compile(
    r"""(?<![\w.])(?:me|you|him|her|it|us|them|am|is|are|was|were|be|been|meets?|met|looks?|works?|shop|buy|bought|sold
        |found|read|seen?|lives?|jobs?|here|there|now|today|online|available|more|out|up|over|back|only|[a-z]{3,}ing
        |[a-z]{3,}ed|v?[0-9.]+|\S+\.(?:html?|pdf|txt|js|py|zip|png|jpg|com|org|net))\Z""",
    re.IGNORECASE | re.VERBOSE,
)
# A token that contains a digit or separator, or follows a contact phrase such as "write to".
_LIKELY_LOCAL_PART = re.compile(
    rf"(?:[0-9]|\w(?:[._+]|{_OBFUSCATED_DOT})\w|\b(?:e-?mail|mail|contact|write to|reach):? \w)[\w-]*+\Z",
    re.IGNORECASE,
)
_MAIL_HOST = re.compile(
    r"(?:gmail|googlemail|yahoo|hotmail|outlook|icloud|aol|gmx|proton|protonmail|yandex)\."
)

# A text replacement: (start, end, replacement).
Edit = tuple[int, int, str]


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule for matches of `pattern`. Text with no match for the RE2 pattern `cue` is left unchanged."""

    pattern: re.Pattern
    edits: Callable[[re.Match], Iterable[Edit]]
    cue: str

    @classmethod
    def replacing(
        cls, pattern: str, replacement: Callable[[re.Match], str], cue: str
    ) -> "Transducer":
        return cls(
            re.compile(pattern, re.IGNORECASE),
            lambda match: [(*match.span(), replacement(match))],
            cue,
        )

    @classmethod
    def within(
        cls, pattern: str, subpattern: str, replacement: str, cue: str
    ) -> "Transducer":
        """Build a rule that replaces `subpattern` within matches of `pattern` that contain `cue`."""
        subpattern_re = re.compile(subpattern, re.IGNORECASE)

        def get_edits(match: re.Match) -> list[Edit]:
            submatches = (
                subpattern_re.finditer(match.string, *match.span())
                if re.search(cue, match[0])
                else []
            )
            return [(*submatch.span(), replacement) for submatch in submatches]

        return cls(re.compile(pattern, re.IGNORECASE), get_edits, cue)


@cache
def _normalise_character(character: str) -> str:
    normalised = unicodedata.normalize("NFKC", character)
    if len(normalised) == 1 and normalised.isascii():
        return normalised
    return _HOMOGLYPHS.get(character) or str(unicodedata.decimal(character, character))


def _plain_at_edits(word: re.Match) -> Iterator[Edit]:
    """Yield an edit replacing "at" before a domain with "@" if other evidence also suggests an email address."""
    prefix = word.string[max(word.start() - _MAX_LOCAL_PART_LENGTH, 0) : word.start()]
    obfuscated_host = word[1]
    is_likely_email = (
        (word[0].isupper() and prefix[-1].islower())
        or (obfuscated_host and not obfuscated_host.istitle())
        or _MAIL_HOST.match(word.string, word.end())
        or _LIKELY_LOCAL_PART.search(prefix)
    )
    if is_likely_email and not _UNLIKELY_LOCAL_PART.search(prefix):
        yield *word.span(), "@"


def _spelled_digit_edits(number: re.Match) -> Iterator[Edit]:
    """Yield edits that convert digit words to digits and remove the separators between them.

    A single digit word next to a numeral is treated as ordinary text.
    """
    text = number.string
    parts = list(_NUMBER_PART.finditer(text, *number.span()))
    if parts[1][0].isdigit() and " " in text[parts[0].end() : parts[1].start()]:
        parts = parts[1:]
    if (
        len(parts) > 1
        and parts[-2][0].isdigit()
        and " " in text[parts[-2].end() : parts[-1].start()]
    ):
        parts = parts[:-1]
    for part, next_part in zip(parts, [*parts[1:], None]):
        if digit := _DIGIT_BY_NAME.get(part[0].lower()):
            yield *part.span(), digit
            if (
                next_part
                and not next_part[0].isdigit()
                and not text[part.end() : next_part.start()].strip(" ,-")
            ):
                yield part.end(), next_part.start(), ""


TRANSDUCERS = (
    Transducer.replacing(f"{_INVISIBLE_CHAR}+", lambda _: "", _INVISIBLE_CHAR),
    Transducer.replacing(
        f"(?-i:{_NON_LATIN_CHAR}+)",
        lambda match: "".join(map(_normalise_character, match[0])),
        _NON_LATIN_CHAR,
    ),
    Transducer.within(r"\b\w(?: \S(?!\w)){7,}+", " ", "", "@"),
    Transducer(
        re.compile(_PLAIN_AT, re.IGNORECASE),
        _plain_at_edits,
        f"(?i: at [a-z0-9-]+[.][a-z]|{_MARKED_DOT}| dot )",
    ),
    Transducer.replacing(
        rf"(?=[ \[({{<_&%])(?:({_MARKED_AT})|{_OBFUSCATED_DOT})",
        lambda match: "@" if match[1] else ".",
        f"(?i:{_MARKED_AT}|{_MARKED_DOT}| dot )",
    ),
    Transducer.within(
        rf"@[a-z0-9-]++(?:{_SPACED_DOT}[a-z0-9-]++)++", _SPACED_DOT, ".", "@"
    ),
    Transducer.replacing(
        rf"\b(?-i:({'|'.join(_REPEATS)})) ({_DIGIT_NAME})",
        lambda match: " ".join([match[2]] * _REPEATS[match[1]]),
        f"(?i:(?:{'|'.join(_REPEATS)}) {_DIGIT_NAME})",
    ),
    Transducer(
        re.compile(
            rf"(?:{_NUMBER_PART.pattern})(?:[ ,.()-]{{1,3}}(?:{_NUMBER_PART.pattern}))++",
            re.IGNORECASE,
        ),
        _spelled_digit_edits,
        f"(?i:{_DIGIT_NAME}[ ,.()-]+{_DIGIT_NAME})|[0-9]",
    ),
    Transducer.replacing(r"\bplus ?(?=[0-9])", lambda _: "+", "[0-9]"),
    Transducer.replacing(
        r"(?-i:(?<=[0-9])[OoIl]++(?=[0-9]))",
        lambda match: match[0].translate(str.maketrans("OoIl", "0011")),
        "[0-9]",
    ),
)


class NormalisedText:
    """Text with all `TRANSDUCERS` applied, whose spans can be mapped back to the source."""

    def __init__(self, source: str):
        self.text = source
        # Length-changing edits for each transducer, as (new_start, new_end, old_start, old_end).
        self._shifts: list[list[tuple[int, int, int, int]]] = []
        for transducer in TRANSDUCERS:
            self._apply(
                edit
                for match in transducer.pattern.finditer(self.text)
                for edit in transducer.edits(match)
            )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced `text[start:end]`."""
        for shifts in reversed(self._shifts):
            start = self._origin(shifts, start)[0]
            end = self._origin(shifts, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        pieces = []
        shifts = [(0, 0, 0, 0)]
        read_offset = 0
        write_offset = 0
        for start, end, replacement in edits:
            pieces += [self.text[read_offset:start], replacement]
            read_offset, write_offset = end, write_offset + start - read_offset + len(
                replacement
            )
            if len(replacement) != end - start:
                shifts.append(
                    (write_offset - len(replacement), write_offset, start, end)
                )
        self.text = "".join([*pieces, self.text[read_offset:]])
        self._shifts.append(shifts)

    @staticmethod
    def _origin(
        shifts: list[tuple[int, int, int, int]], offset: int
    ) -> tuple[int, int]:
        _, new_end, old_start, old_end = shifts[
            bisect_right(shifts, offset, key=lambda shift: shift[0]) - 1
        ]
        if offset < new_end:
            return old_start, old_end
        return old_end + offset - new_end, old_end + offset - new_end + 1
