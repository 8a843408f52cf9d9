"""HTML extraction tests. The pages here are synthetic and, unlike the model's training pages, handwritten."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from peerloom.llm import jobs
from peerloom.llm.boosting import BoostedTrees
from peerloom.llm.dom import Forest
from peerloom.llm.html_extraction import (
    decode,
    get_default_extractor,
    extract_main_text,
    extract_page_texts,
    train_extractor,
)
from peerloom.llm.page_layouts import made_up_page
from tests.llm.support import in_order, get_physical_plan, generate_prose

_rng = random.Random(1)
TITLE, FIRST, SECOND, THIRD, OTHER = (
    generate_prose(_rng, length) for length in (5, 60, 3, 45, 40)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
LAYOUTS = {
    "bare": ARTICLE,
    "elements": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<div id="top-menu">{MENU}</div><div class="cookieBar">{OTHER}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}</div><div class="sidebar">{OTHER}</div></div><div id=footer>Imprint</div>""",
    "unnamed": f"<div class=a1>{MENU}</div><div class=b2>{ARTICLE}</div><div>{MENU}<p>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td colspan=2>Copyright 2020, <a href=/>Daily</a></table>",
    "long comments": f"""<article>{ARTICLE}</article>
        <section id=comments>{f"<div><b>Ann</b><p>{OTHER}</p></div>" * 30}</section>""",
    "inserts": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad-slot"><p>{OTHER}</div><p>{SECOND}
        <form><p>Sign up today<input></form><p>{THIRD}<div class=comments><p>{OTHER}</div></article>""",
    "line breaks": f"<div class=nav>{MENU}</div><div><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br> <br>{THIRD}</div>",
    "flat": f"{MENU}{ARTICLE}<div>&copy; 2020 Daily</div>",
    "misleading classes": f"""<header><h1>Daily</h1></header><div class=content-sidebar-wrap>
        <article class="post category-social comments-open">{ARTICLE.replace("h1", "h2")}</article></div>""",
    "custom elements": f"""<app-nav>{MENU}</app-nav><app-story>{ARTICLE}</app-story>
        <app-comments><p>{OTHER}</p></app-comments>""",
    "titled sidebar": f"<aside><h1>Popular</h1><p>{OTHER}</p></aside><article>{ARTICLE}</article>",
    "linked paragraph": f"<nav>{MENU}</nav><article>{ARTICLE.replace(THIRD, f'<a href=/>{THIRD}</a>')}</article>",
    "form around all": f"<form><nav>{MENU}</nav><div id=content>{ARTICLE}</div><footer>{OTHER}</footer></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_any_layout(layout):
    assert extract_page_texts([LAYOUTS[layout]], get_default_extractor()) == [
        "\n\n".join([TITLE, FIRST, SECOND, THIRD])
    ]


@pytest.mark.parametrize(
    "heading",
    [
        *(
            "Discussion",
            "Related work",
            "Social impact",
            "Legal challenges",
            "Privacy",
            "Baking cookies",
            "Reviews",
        ),
        *(
            "History of advertising",
            "Navigation at sea",
            "Search and rescue",
            "Comments on the method",
            "Feedback",
        ),
    ],
)
def test_keeps_section_with_id_derived_from_heading(heading):
    anchor = f'id="{heading.lower().replace(" ", "-")}"'
    sections = [
        f"<section {anchor}><h2>{heading}</h2><p>{THIRD}</p><p>{OTHER}</p></section>",
        f"<div {anchor}><h3>{heading}</h3><p>{THIRD}</p></div><p>{OTHER}</p>",
        f"<h2 {anchor}>{heading}</h2><p>{THIRD}</p><p>{OTHER}</p>",
        f"<h2><span {anchor}>{heading}</span></h2><p {anchor}>{THIRD}</p><p>{OTHER}</p>",
    ]
    templates = [
        "{}",
        f"<nav>{MENU}</nav><main>{{}}</main><div id=comments><h2>Comments</h2><p>{FIRST}</p></div>",
    ]
    articles = [
        f"<article><h1>{TITLE}</h1><p>{FIRST}</p>{section}</article>"
        for section in sections
    ]
    pages = [template.format(article) for article in articles for template in templates]
    assert extract_page_texts(pages, get_default_extractor()) == [
        "\n\n".join([TITLE, FIRST, heading, THIRD, OTHER])
    ] * len(pages)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ('<ins class="adsbygoogle">Cheap flights, book today</ins>', []),
        (
            '<p>It rained <span class="advert">Buy an umbrella now!</span> all day.</p>',
            ["It rained all day."],
        ),
        (
            '<p>It rained all day.<a class="sponsored" href=/>Umbrellas</a></p>',
            ["It rained all day."],
        ),
        (
            '<p>She said so on <a class="social" href=/>the radio</a>, twice.</p>',
            ["She said so on the radio, twice."],
        ),
        (
            '<pre>total = 0 <span class="comment"># start here</span></pre>',
            ["total = 0 # start here"],
        ),
        (f'<section id="comments"><h2>Comments</h2><p>{OTHER}</p></section>', []),
        (f'<div id="related-posts"><h3>Related posts</h3>{MENU}</div>', []),
    ],
)
def test_removes_embedded_boilerplate_and_keeps_inline_content(html, blocks):
    page = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p>{html}<p>{THIRD}</p></article>"
    assert extract_page_texts([page], get_default_extractor()) == [
        "\n\n".join([TITLE, FIRST, *blocks, THIRD])
    ]


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<p> a&amp;b\n&lt;p&gt;&nbsp;<b>c</b>d<br>e<P>f &#233;&#x41; 1 < 2",
            ["a&b <p> cd e", "f éA 1 < 2"],
        ),
        (
            '<script>x="</p>"</script >a<!-- <p>no --><style>p{}</style><a title="x>y" href=/>b</a>',
            ["ab"],
        ),
        ("<div>a<p>b</div>c</span></p><hr>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>no<p>a<span style="display: none">no<div>no</div></span><svg/>b<button>no</button>',
            ["ab"],
        ),
        ("<title>no</title><b><p>a</b>b</p><p>c<script>never closed", ["ab", "c"]),
        ("a<p class='never closed", ["a"]),
    ],
)
def test_parses_visible_text_runs(html, runs):
    assert list(Forest.parse([html]).texts.values()) == runs


def test_decode_finds_highest_scoring_consistent_labels():
    rng = random.Random(2)
    for _ in range(150):
        parents = [-1, *(rng.randrange(node) for node in range(1, 8))]
        is_text = [node not in parents and rng.random() < 0.8 for node in range(8)]
        logits = [rng.gauss(0.3, 1) for _ in parents]

        def is_consistent(mask):
            selected_parents = {parents[node] for node in range(8) if mask[node]} - {-1}
            return selected_parents == {
                node for node in range(8) if mask[node] and not is_text[node]
            }

        best_mask = max(
            filter(is_consistent, product([False, True], repeat=8)),
            key=lambda mask: np.dot(mask, logits),
        )
        assert decode(parents, is_text, logits) == list(best_mask)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > features[:, 2])
    model = BoostedTrees.fit(features[:5000], labels[:5000])
    assert np.mean((model.logits(features[5000:]) > 0) == labels[5000:]) > 0.95


def test_empty_article_does_not_fall_back_to_boilerplate():
    html = f"<header><h1>Daily</h1></header><article></article><div class=comments><p>{OTHER}</p></div>"
    assert extract_page_texts([html], get_default_extractor()) == [""]


def test_most_held_out_layouts_are_extracted_exactly():
    htmls, texts = zip(*map(made_up_page, range(10**6, 10**6 + 1000)))
    assert (
        np.mean(
            [
                actual == text
                for actual, text in zip(
                    extract_page_texts(htmls, get_default_extractor()), texts
                )
            ]
        )
        >= 0.9
    )


def test_handles_edge_case_pages_duplicate_rows_and_column_name_collisions(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (
            "<div>" * 20_000 + f"<article><p>{FIRST}&#{'9' * 5000};",
            FIRST + "\N{REPLACEMENT CHARACTER}",
        ),
        *[
            (
                f"<nav>{MENU}</nav><article>{f'<p>{FIRST}' * 8000}</article>",
                "\n\n".join([FIRST] * 8000),
            )
        ]
        * 2,
    ]
    pages_df = spark.createDataFrame(
        [(min(n, 4), html) for n, (html, _) in enumerate(cases)],
        "page_id long, html string",
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", lit(1)))
    assert [
        row.text == text
        for row, (_, text) in zip(in_order(extracted_df, "page_id"), cases)
    ] == [True] * len(cases)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extractor_learns_site_layout_from_labelled_pages(spark):
    rng = random.Random(3)
    expected = [generate_prose(rng, rng.randint(3, 30)) for _ in range(60)]
    pages = [
        (
            f"<article><p>{generate_prose(rng, 20)}</article><aside><p>{text}</aside>",
            text,
        )
        for text in expected
    ]
    extractor = train_extractor(
        spark.createDataFrame([*pages[:50], (None, None)], "html string, text string")
    )
    assert (
        extract_page_texts([html for html, _ in pages[50:]], extractor) == expected[50:]
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    pages, actual = (
        in_order(df, "page_id")
        for df in (
            jobs.read_table(spark, input_dir, "pages"),
            jobs.page_texts(spark, input_dir),
        )
    )
    for page, row in zip(pages, actual, strict=True):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(row) == (page.page_id, page.url, text, len(text))
