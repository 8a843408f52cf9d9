"""All passwords, keys and tokens in this module are fake test data."""

import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pytest

from peerloom.llm.secret_scan import (
    ENTROPY_CLASSES,
    AllowList,
    CharacterClass,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    get_physical_plan,
    generate_prose,
)

EMPTY_ALLOW_LIST = AllowList((), (), ())
ALPHABETS = [
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_letters + digits,
    ascii_letters + digits + "+/",
]
TOKEN = "q7Zr2LxV9bKd4TnW8sGh3YpM"
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_secrets_brute_force(text: str, classes) -> list[tuple]:
    """Find secret spans by recomputing the entropy of every window and comparing all pairs of spans."""
    spans = [
        ("assign", *m.span(), m.start(2), None)
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        spans += [
            (kind, *m.span(), m.start(), None)
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    for char_class in classes:
        for run in re.finditer(char_class.characters + "+", text):
            width = char_class.window
            entropies = {
                pos: entropy(text[pos : pos + width])
                for pos in range(run.start(), run.end() - width + 1)
            }
            if hits := [
                pos
                for pos, bits in entropies.items()
                if bits >= char_class.bits - 1e-11
            ]:
                start = run.start() if hits[0] - run.start() < width else hits[0]
                end = (
                    run.end() if run.end() - hits[-1] < 2 * width else hits[-1] + width
                )
                spans.append(
                    (
                        char_class.kind,
                        start,
                        end,
                        start,
                        pytest.approx(max(entropies.values())),
                    )
                )

    def is_within_another(index: int, start: int, end: int) -> bool:
        enclosing = [
            i for i, span in enumerate(spans) if span[1] <= start and end <= span[2]
        ]
        return any(i < index or spans[i][1:3] != (start, end) for i in enclosing)

    deduplicated = [
        span
        for i, span in enumerate(spans)
        if span[4] is None or not is_within_another(i, *span[1:3])
    ]
    return sorted(deduplicated, key=lambda span: span[1])


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    return [
        [tuple(span) for span in row.secrets]
        for row in in_order(find_secrets(documents(spark, texts), **options))
    ]


@pytest.mark.parametrize(
    "classes", [ENTROPY_CLASSES, [CharacterClass("digits", "[0-9]", 2.0, window=4)]]
)
def test_spans_match_brute_force(classes, spark):
    rng = random.Random(1)
    literals = [
        *" \n=:\"'.é",
        "\U0001f600",
        "token",
        "PassWord=",
        "api_key: '",
        "apikey",
        "ſecret=",
        "AKIA",
        "a" * 45,
    ]

    def random_fragment() -> str:
        alphabet = rng.choice([*ALPHABETS, digits + "abcdef"])
        return (
            rng.choice(literals)
            if rng.random() < 0.7
            else "".join(rng.choices(alphabet, k=rng.randint(3, 45)))
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randrange(40))) for _ in range(300)
    ]
    texts.append("_" * 30 + "a" * 19 + TOKEN)
    actual = scan_texts(spark, texts, classes=classes, allowed=EMPTY_ALLOW_LIST)
    assert actual == [find_secrets_brute_force(text, classes) for text in texts]
    assert len({span[0] for spans in actual for span in spans}) == 3 + len(classes)


def test_known_patterns_match_hand_computed_spans(spark):
    texts = [
        '\U0001f600 "Token" : "abc.def" x',
        "token=short",
        "token=token: abcdefgh",
        "secret=" + "ab" * 12,
    ]
    assert scan_texts(spark, [*texts, "AKIA" + "A" * 15, "xAKIA" + "A" * 16]) == [
        [("assign", 3, 20, 13, None)],
        [],
        [],
        [("assign", 0, 31, 7, None), ("hex", 7, 31, 7, None)],
        [],
        [("access", 1, 21, 1, None)],
    ]


def test_sliding_window_detects_token_in_low_entropy_run(spark):
    text = "_" * 200 + TOKEN + "_" * 200
    ((kind, start, end, _, bits),) = scan_texts(spark, [text])[0]
    assert (
        entropy(text) < 1
        and kind == "entropy_base64"
        and bits == pytest.approx(math.log2(20))
    )
    assert 190 < start <= 200 and 224 <= end < 234


def test_detects_random_tokens_and_ignores_prose(spark):
    rng = random.Random(2)
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in ALPHABETS
        for _ in range(100)
    ]
    actual = scan_texts(
        spark,
        [f"use {token} here" for token in tokens]
        + [generate_prose(rng, 300) for _ in range(50)],
    )
    detected = [
        any(span[1:3] == (4, 4 + len(token)) for span in spans)
        for token, spans in zip(tokens, actual)
    ]
    assert all(sum(detected[start : start + 100]) >= 95 for start in range(0, 400, 100))
    assert not any(actual[400:])


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    harmless = [
        "org/python3/library/subprocess-management",
        "parseXMLDocumentFromBase64String",
        "id 3f2b8c1e-9d47-4a65-b0e2-7c5a91d8f364",
        "KEYQ7ZR2LXV9BKD4EXAMPLE",
        ascii_letters + digits + "z",
        f"data:image/png;base64,{TOKEN}",
        "SHA-1: 9F2B8C1E9D474A65B0E27C5A91D8F364",
    ]
    assert all(scan_texts(spark, harmless, allowed=EMPTY_ALLOW_LIST)) and not any(
        scan_texts(spark, harmless)
    )
    actual = scan_texts(
        spark, [TOKEN, TOKEN[::-1], f"token={TOKEN}"], allowed=AllowList(values=[TOKEN])
    )
    assert [[span[0] for span in spans] for spans in actual] == [
        [],
        ["entropy_base64"],
        ["assign"],
    ]


def test_allowed_path_segment_does_not_suppress_adjacent_token(spark):
    paths = [
        "tenants/3f2b8c1e-9d47-4a65-b0e2-7c5a91d8f364/keys/{}",
        "api/samples/{}/rows",
        "{}_for_example_hosts",
    ]
    docs = documents(spark, [path.format(TOKEN) for path in paths])
    assert [row.text for row in in_order(redact_secrets(docs, marker="{}"))] == paths


def test_ignores_substrings_of_fully_allowed_string(spark):
    texts = [f"public_{TOKEN}", f"shared_{TOKEN}", f"private_{TOKEN}"]
    actual = scan_texts(
        spark, texts, allowed=AllowList(values=texts[:1], patterns=[r"shared_\w+"])
    )
    assert [[span[1:3] for span in spans] for spans in actual] == [
        [],
        [],
        [(0, len(texts[2]))],
    ]


def test_ignores_data_uri_payload_but_redacts_trailing_secret(spark):
    blob = "".join(random.Random(4).choices(ALPHABETS[3], k=2_000))
    image = f"data:image/png;base64,{blob}+Q7ZR2LXV9BKD4TNW8SGH3YPM/"
    docs = documents(spark, [image, f"{image} {TOKEN}", f"{image}AKIA{'A' * 16}"])
    assert [row.text for row in in_order(redact_secrets(docs, marker="#"))] == [
        image,
        f"{image} #",
        f"{image}#",
    ]


def test_distinguishes_alphabetic_tokens_from_camel_case_identifiers(spark):
    rng = random.Random(5)
    tokens = [
        "".join(rng.choices(ascii_letters, k=rng.randint(24, 64))) for _ in range(400)
    ]
    names = [
        "findByIdOrUpToMaxIfQuickView",
        "convertXMLDumpIntoJSONByWalkingHTTPLinks",
        "lib/parseXML/quickJSON/fromHTTP/withURL/DbCfg",
        "AbstractSingletonProxyFactoryBeanWithJdbcQuirks",
        "QuickBrownFoxJumpsOverLazyDog" * 1_000,
    ]
    actual = scan_texts(spark, tokens + names)
    assert (
        sum(
            [span[1:3] for span in spans] == [(0, len(token))]
            for token, spans in zip(tokens, actual)
        )
        >= 380
    )
    assert all(
        find_secrets_brute_force(name, ENTROPY_CLASSES) for name in names
    ) and not any(actual[400:])


def test_redaction_replaces_only_secret_values(spark):
    texts = [
        f"{TOKEN} é\U0001f600 password = 'hunter22' and {TOKEN}",
        f"token: {'ab' * 15}.tail!",
        *EDGE_CASE_TEXTS,
    ]
    actual = [
        row.text
        for row in in_order(redact_secrets(documents(spark, texts), marker="#"))
    ]
    assert actual == [
        "# é\U0001f600 password = '#' and #",
        "token: #!",
        *EDGE_CASE_TEXTS,
    ]


def test_very_long_texts_are_fully_scanned(spark):
    assignments = "é passwd=abcdef " * 30_000
    blob = "".join(random.Random(3).choices(ALPHABETS[2], k=100_000))
    rows = in_order(
        redact_secrets(
            documents(spark, [assignments, "word " * 200_000 + blob]), marker="#"
        )
    )
    assert [span.start for span in rows[0].secrets] == list(
        range(2, len(assignments), 16)
    )
    assert [row.text for row in rows] == [
        "é passwd=# " * 30_000,
        "word " * 200_000 + "#",
    ]


def test_handles_edge_cases_and_column_collisions_without_udf_or_shuffle(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, TOKEN, TOKEN]).selectExpr(
        "bigint(NULL) AS doc_id",
        "text",
        "1 AS secrets",
        "2 AS start",
        "3 AS tally",
        "4 AS x",
    )
    result = find_secrets(docs)
    assert result.columns == docs.columns and not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result)
    )
    assert [(len(row.secrets), row.start) for row in result.collect()] == [
        (0, 2)
    ] * len(EDGE_CASE_TEXTS) + [(1, 2)] * 2
    assert redact_secrets(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        CharacterClass("wide", "[a-z]", 4.0, window=128)
