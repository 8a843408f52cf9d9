"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from peerloom.llm import jobs
from peerloom.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, generate_prose

OBFUSCATED_IDENTIFIERS = [
    ("email", "jane [at] example [dot] org"),
    ("email", "jane.doe(AT)mail(.)example(DOT)org"),
    ("email", "jane dot doe at example dot org"),
    ("email", "jane AT example.org"),
    ("email", "jane.78 at example.org"),
    ("email", "jane.doe at example.org"),
    ("email", "jane_doe at mail.example dot org"),
    ("email", "j\u0430ne\uff20ex\u200bample.\u043erg"),
    ("email", "jane&#64;example.org"),
    ("email", "jane  [ at ]  example  [ dot ]  org"),
    ("email", "jane -at- example -dot- org"),
    ("email", "jane @ mail . example . org"),
    ("email", "j a n e @ e x a m p l e . o r g"),
    ("email", "jana (ät) example (Punkt) org"),
    ("email", "juana arroba example punto org"),
    ("email", "jeanne arobase example point org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four " + " ".join(["one"] * 15)),
    ("card", "\uff14111 1111 1111 111\u0661"),
    ("card", "4l11-1111-1111-1111"),
    ("phone", "plus one five five five, five five five, zero one two three"),
    ("phone", "plus one triple five, double five five, oh one double two"),
    ("phone", "+49 fünf fünf fünf null eins 2345"),
    ("phone", "+1 (555) five-five-five 0123"),
]


def passes_luhn(digits):
    return (
        sum(
            int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d))))
            for n, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_IDENTIFIERS)
def test_obfuscated_identifier_maps_to_original_offsets(kind, written):
    text = f"\U0001f600 so\u200bme two three [dot] words: {written}; and more"
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ] == [(kind, written)]


def test_ordinary_text_has_no_obfuscated_identifiers():
    texts = [
        "look at example.org",
        "at the dot com fair",
        "call +1 555 555 0123 one day",
        generate_prose(random.Random(1), 5000),
        "we are at this point done",
        "ask jane@example.org . Then wait",
        "1 . 2 . 3 . 4 . 5",
        "oh, a double one",
        "We met at Example dot com",
        "an engineer at Example dot com",
        "see index.html at example.org",
    ]
    assert not any(span.disguised for text in texts for span in find_spans(text))


def generate_obfuscated_identifier(rng):
    """Return a (kind, identifier) pair, with a random mix of obfuscations applied to the identifier."""
    digit_names = "zero one two three four five six seven eight nine".split()
    dot = rng.choice([" dot ", " [dot] ", "(dot)", "[.]", " DOT ", " {dot} "])
    kind = rng.choice(["email", "email", "ip", "card", "phone"])
    if kind == "email":
        user = rng.choice(
            [
                "ana",
                "li.wei",
                "tom_k",
                "sam84",
                "mildred",
                "j.doe2",
                "kai+news",
                "noor-b",
            ]
        )
        at = rng.choice(
            [" at ", " at ", " AT ", " [at] ", "(at)", " @ ", "\uff20", "&#64;"]
        )
        domain = rng.choice(["example.org", "mail.example.net"]).replace(
            ".", rng.choice([dot, dot, "."])
        )
        return kind, user + at + (
            domain.replace("e", "\u0435") if rng.random() < 0.2 else domain
        )
    if kind == "ip":
        return kind, dot.join(["198", "51", "100", str(rng.randrange(256))])
    digits = "".join(rng.choices("0123456789", k=15))
    card = next(
        digits + check_digit
        for check_digit in "0123456789"
        if passes_luhn(digits + check_digit)
    )
    number = card if kind == "card" else digits[:11]
    variants = [
        rng.choice([" ", "-", ", "]).join(digit_names[int(digit)] for digit in number),
        "".join(chr(0xFF10 + int(digit)) for digit in number),
        "\u200b".join(number),
    ]
    return kind, rng.choice(["plus ", "+"]) * (kind == "phone") + rng.choice(variants)


def test_recall_on_obfuscated_identifiers_and_precision_on_site_mentions(spark):
    rng = random.Random(3)
    positives = [generate_obfuscated_identifier(rng) for _ in range(1000)]
    prefixes = [
        "We met",
        "She works",
        "It is hosted",
        "Read more",
        "The team",
        "Version 2.1",
        "Buy tickets",
        "Jobs",
    ]
    negatives = [
        f"{prefix} at {site}."
        for prefix in prefixes
        for site in ("example.org", "Example dot com", "noon")
    ]
    texts = [
        f"Here it is: {identifier}; thanks" for _, identifier in positives
    ] + negatives
    actual = [
        [span[:3] for span in row.personal_data]
        for row in in_order(find_personal_data(documents(spark, texts)))
    ]
    true_positives = sum(
        (kind, 12, 12 + len(identifier)) in spans
        for (kind, identifier), spans in zip(positives, actual)
    )
    assert (
        true_positives >= 0.95 * len(positives)
        and true_positives >= 0.98 * sum(map(len, actual))
        and not any(actual[len(positives) :])
    )


def test_spans_match_reference_regexes_and_prefilter_has_no_false_negatives(spark):
    rng = random.Random(2)
    fragments = [*"a@@..+- (0149", "255", "256", "0007", "b.c", "4111 1111", "1.2.3"]
    fragments += [" dot ", " at ", "one ", "ı", "ſix ", "\u0430"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(identifier for _, identifier in OBFUSCATED_IDENTIFIERS),
    ]
    texts += ["".join(rng.choices(fragments, k=n % 40)) for n in range(6000)]
    actual = [
        row.personal_data
        for row in in_order(find_personal_data(documents(spark, texts)))
    ]
    assert [
        [span[:3] for span in spans if not span.disguised] for spans in actual
    ] == list(map(plain_spans, texts))
    assert [list(map(tuple, spans)) for spans in actual] == [
        find_spans(text or "") for text in texts
    ]


def test_very_long_runs_take_linear_time():
    for filler in [
        "a",
        "1",
        "1.",
        " ",
        "a@",
        "one ",
        "at ",
        "\u0430",
        "a ",
        "@a . ",
        "double ",
    ]:
        text = filler * 200_000 + "; x@example.org"
        assert ("email", len(text) - 13, len(text), False) in find_spans(text)


def test_masking_preserves_nulls_duplicate_rows_and_other_columns(spark):
    docs = documents(
        spark, ["to j\u0430ne@example.org or 192.0.2.7.", None, ""]
    ).withColumn("personal_data", lit(1))
    masked = [tuple(row[1:]) for row in in_order(mask_personal_data(docs.union(docs)))]
    assert (
        masked[::2] == masked[1::2] == [("to [EMAIL] or [IP].", 1), (None, 1), ("", 1)]
    )
    assert [len(row.personal_data) for row in in_order(find_personal_data(docs))] == [
        3,
        0,
        0,
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = in_order(jobs.read_table(spark, input_dir, "documents"))
    for doc, row in zip(
        docs, in_order(jobs.personal_data_spans(spark, input_dir)), strict=True
    ):
        spans = plain_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ["email", "ip", "card", "phone"]
        ]
        assert list(row) == [
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        ]
