"""Generate synthetic web pages with known main text as training data for the default extractor.

Each page is assembled at random from common components, marked up with HTML5 elements, class names,
ids or no hints at all, so the model must learn from structure as well as names. Some hints are
misleading: article sections get ids derived from their headings, and inline phrases get classes.
"""

import random
from collections.abc import Callable
from functools import cache
from itertools import batched

from peerloom.llm.dom import DESIGN_TERMS, HINTS, BOILERPLATE_PHRASES

_TAG_BY_ROLE = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_CLASSES = [
    "wrap",
    "container",
    "row",
    "site-content",
    "main",
    "content-sidebar-wrap",
    "layout-ads",
    "menu-push",
]
_BOILERPLATE_HINT_WORDS = [
    word for role, words in HINTS.items() if role != "content" for word in words.split()
]
_WORDS = [
    "lo",
    "ren",
    "ipsu",
    "dolor",
    "sitame",
    "consect",
    "adipisci",
    "a",
    "elitsedtem",
]
_FILLER_WORD_COUNT = 10_000


def made_up_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text, with blocks separated by two newlines."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_blocks)


@cache
def _generate_filler(stop_share: float) -> list[str]:
    rng = random.Random(0)
    return [
        rng.choice(_WORDS) + "." * (rng.random() < stop_share)
        for _ in range(_FILLER_WORD_COUNT)
    ]


class _PageGenerator:
    def __init__(self, seed: int):
        self._rng = rng = random.Random(seed)
        self._elements, self._classes = rng.choice(
            [(1, 1), (1, 1), (0, 1), (0, 1), (0.6, 0.7), (1, 0), (0, 0), (0, 0)]
        )
        self._paragraph_words = rng.choice([3, 10, 25, 40, 60, 120])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        self._heading_tag = rng.choice(
            ["h1", "h2", "h2", "h3", "h3", "h3", "h4"]
            if self._elements
            else ["h2", "h3"]
        )
        self._stop_share = rng.choice([0, 0.05, 0.1, 0.1, 0.2])
        self._ids, self._anchors, self._inlines = (
            rng.choice([0, 0, probability]) for probability in (0.6, 0.7, 0.3)
        )
        self._blocks_written, self._in_article = 0, True
        self.main_blocks: list[str] = []

    def page(self) -> str:
        article = (
            self._article()
            if self._chance(0.94)
            else self._some((0.5, lambda: self._part("content", "")))
        )
        self._in_article = False
        if self._chance(0.06):
            return article
        column = self._some((0.2, self._menu), (0.25, self._advert)) + article
        column = self._wrapped(
            column
            + self._some(
                (0.2, self._advert), (0.2, self._sidebar), (0.4, self._comments)
            )
        )
        columns = [
            self._some((0.25, self._sidebar)),
            column,
            self._some((0.35, self._sidebar)),
        ]
        top = self._some(
            (0.25, self._notice),
            (0.6, self._header),
            (0.6, self._menu),
            (0.3, self._advert),
        )
        bottom = self._some(
            (0.1, self._comments),
            (0.2, self._form),
            (0.85, self._footer),
            (0.2, self._notice),
        )
        if self._chance(0.08):
            last_row = self._some((0.5, lambda: f"<tr><td>{self._blurb(12)}</td></tr>"))
            columns = [
                "<table><tr>",
                *(f"<td>{part}</td>" for part in columns if part),
                f"</tr>{last_row}</table>",
            ]
        return f"<html><body>{self._wrapped(top + self._wrapped(''.join(columns)) + bottom)}</body></html>"

    def _article(self) -> str:
        title_tag = self._rng.choice(["h1"] * 6 + ["h2", "", "", ""])
        title = title_tag and self._main(title_tag, self._rng.randint(1, 12))
        has_role_hint = self._chance(max(self._elements, self._classes) * 0.85)
        if title and has_role_hint and self._chance(0.2):
            title = self._part("header", title + self._some((0.3, self._paragraph)))
        blocks = [self._paragraph()]
        blocks += [
            self._article_block()
            for _ in range(self._rng.choice([0, 0, 1, 2, 3, 5, 8, 12, 20]))
        ]
        if has_role_hint and self._chance(0.12):
            blocks += [self._linked_paragraph(), self._some((0.7, self._paragraph))]
        if self._chance(0.2):
            tag = self._rng.choice(["section", "div"])
            blocks = [
                f"<{tag}>{''.join(group)}</{tag}>"
                for group in batched(blocks, self._rng.randint(1, 5))
            ]
        if has_role_hint and self._chance(self._anchors):
            blocks += [self._section() for _ in range(self._rng.randint(1, 3))] + [
                self._some((0.4, self._paragraph))
            ]
        if self._chance(self._inlines):
            blocks.insert(
                self._rng.randint(0, len(blocks)),
                self._inline(_BOILERPLATE_HINT_WORDS, self._text(2, 25)),
            )
        boilerplate_builders = [self._menu, self._form]
        boilerplate_builders += [
            self._advert,
            self._notice,
            self._sidebar,
            self._comments,
        ] * (self._classes == 1)
        for _ in range(self._rng.choice([0, 0, 0, 1, 2])):
            blocks.insert(
                self._rng.randint(0, len(blocks)),
                self._rng.choice(boilerplate_builders)(),
            )
        body = (
            self._part("content", "".join(blocks), "div")
            if self._chance(0.3)
            else "".join(blocks)
        )
        html = (
            title
            + body
            + (
                self._some((0.15, self._footer), (0.2, self._comments))
                if self._classes == 1
                else ""
            )
        )
        if has_role_hint:
            return self._part(
                "content", html, self._rng.choice(["article", "article", "main"])
            )
        return f"<div>{html}</div>" if self._chance(0.65) else html

    def _article_block(self) -> str:
        rng = self._rng
        match rng.choices(
            ["paragraph", "heading", "list", "quotation", "table", "other"],
            [24, 4, 2, 1, 1, 2],
        )[0]:
            case "heading":
                return (
                    self._main(rng.choice(["h2", "h3"]), rng.randint(1, 8))
                    + self._paragraph()
                )
            case "list":
                return f"<ul>{self._several(2, 6, lambda: self._main('li', rng.randint(1, 18)))}</ul>"
            case "quotation":
                return (
                    f"<blockquote>{self._several(1, 2, self._paragraph)}</blockquote>"
                )
            case "table":
                rows = self._several(
                    1,
                    4,
                    lambda: f"<tr>{self._main('td', 2)}{self._main('td', rng.randint(1, 9))}</tr>",
                )
                return f"<table>{rows}</table>"
            case "other":
                return (
                    self._main(
                        rng.choice(["pre", "blockquote", "figcaption", "span"]),
                        rng.randint(3, 40),
                    )
                    + "<hr>"
                )
        return self._paragraph()

    def _section(self) -> str:
        """Generate an article section whose id is derived from its topic."""
        rng = self._rng
        topic = [rng.choice(_BOILERPLATE_HINT_WORDS)]
        topic += rng.choices(_WORDS, k=rng.randint(topic[0] in DESIGN_TERMS, 2))
        anchor = f' id="{"-".join(topic)}"'
        heading_tag = rng.choice(["h2", "h3"])
        heading = ""
        id_on_heading = self._chance(0.3)
        tag = rng.choice(["section", "div"])
        if id_on_heading or self._chance(0.85):
            self.main_blocks.append(
                " ".join([self._text(1, 1), *topic])
                if self._chance(0.75)
                else self._text(1, 5)
            )
            heading = f"<{heading_tag}{anchor * id_on_heading}>{self.main_blocks[-1]}</{heading_tag}>"
        html = heading + self._paragraph() + self._several(0, 3, self._article_block)
        return html if id_on_heading else f"<{tag}{anchor}>{html}</{tag}>"

    def _inline(self, class_names: list[str], text: str) -> str:
        tag = self._rng.choice(["span", "span", "ins", "a href=/"])
        return f"<{tag} class={self._rng.choice(class_names)}>{text}</{tag.split()[0]}>"

    def _paragraph(self) -> str:
        return self._main(
            self._paragraph_tag,
            1 + int(self._rng.expovariate(1 / self._paragraph_words)),
        )

    def _linked_paragraph(self) -> str:
        self.main_blocks.append(self._text(3, 30))
        return f"<p><a href=/>{self.main_blocks[-1]}</a></p>"

    def _main(self, tag: str, num_words: int) -> str:
        self.main_blocks.append(self._text(num_words, num_words) + self._stock(0.02))
        words = self.main_blocks[-1].split()
        if num_words > 4 and self._chance(0.2):
            link_length = self._rng.randint(1, min(num_words // 2, 12))
            words[1 : 1 + link_length] = [
                f"<a href=/>{' '.join(words[1 : 1 + link_length])}</a>"
            ]
        elif num_words > 2 and self._chance(self._inlines):
            position = self._rng.randrange(num_words)
            ad_classes = HINTS["advert"].split()
            if self._chance(0.5):
                words.insert(
                    position + self._chance(0.5),
                    self._inline(ad_classes, self._text(1, 20)),
                )
            else:
                phrase = slice(
                    position, position + self._rng.randint(1, min(num_words - 1, 8))
                )
                words[phrase] = [
                    self._inline(
                        sorted({*_BOILERPLATE_HINT_WORDS} - {*ad_classes}),
                        " ".join(words[phrase]),
                    )
                ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "h1", "h2", "div", "p", "span"])
        site_name = f"<{tag}>{self._link(1, 3) if self._chance(0.5) else self._text(1, 4)}</{tag}>"
        extras = self._some(
            (0.4, lambda: self._blurb(12)), (0.6, self._menu), (0.2, self._form)
        )
        return self._part("header", site_name + extras)

    def _menu(self) -> str:
        return self._part("navigation", self._links(3))

    def _advert(self) -> str:
        return self._part(
            "advert",
            (
                self._link(2, 12)
                if self._chance(0.3)
                else self._several(1, 2, self._blurb)
            ),
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(50) + "<button>OK</button>" * self._chance(0.5)
        )

    def _form(self) -> str:
        controls = f"<label>{self._text(1, 4)}</label><input><button>Send</button>"
        return f"<form>{self._some((0.3, self._heading), (0.5, self._blurb))}{controls}</form>"

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "content", f"<h3>{self._link(3, 9)}</h3><p>{self._text(8, 35)}</p>"
            )

        def build_widget() -> str:
            body_builders = [
                lambda: self._links(9),
                lambda: self._blurb(70),
                lambda: self._several(1, 3, build_teaser),
            ]
            return (
                self._some((0.7, self._heading))
                + self._rng.choices(body_builders, [3, 2, 1])[0]()
            )

        return self._part("sidebar", self._several(1, 3, build_widget))

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "li", "article"])
        max_words = self._rng.choice([15, 50, 150])
        class_attr = " class=comment" * self._chance(self._classes * 0.7)
        has_author = self._chance(1 - self._classes * 0.3)

        def build_comment() -> str:
            author = (
                f"<div>{self._link(1, 2) if self._chance(0.5) else self._blurb(4)}</div>"
                if has_author
                else ""
            )
            return f"<{tag}{class_attr}>{author}{self._several(1, 2, lambda: f'<p>{self._text(2, max_words)}</p>')}</{tag}>"

        thread = (
            self._several(1, 7, build_comment)
            if has_author or self._chance(0.6)
            else f"<p>{self._text(2, max_words)}</p>"
        )
        return self._part(
            "comments",
            self._some((0.7, self._heading)) + thread + self._some((0.3, self._form)),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some((0.5, lambda: self._links(3)))
            + self._several(1, 2, self._blurb),
        )

    def _part(self, role: str, inner_html: str, element: str | None = None) -> str:
        """Wrap `inner_html` in an element for `role`, following this page's markup conventions."""
        element = element or _TAG_BY_ROLE.get(role)
        if element and element != "div" and self._chance(self._elements):
            return f"<{element}>{inner_html}</{element}>"
        name = (
            self._rng.choice(HINTS[role].split())
            if self._chance(self._classes)
            else "x"
        )
        suffix = "-content" if name != "x" and self._chance(0.1) else ""
        tag = "section" if self._chance(self._elements / 3) else "div"
        attribute = "class"
        # Inside an article, a common word as the id would make the component indistinguishable from a section.
        if (
            (name in DESIGN_TERMS or not self._in_article)
            and name != "x"
            and self._chance(self._ids)
        ):
            has_heading = role in ("sidebar", "comments") and self._chance(0.4)
            attribute = "id"
            inner_html = (
                f"<h2>{self._text(1, 1)} {name}</h2>" * has_heading + inner_html
            )
        return f"<{tag} {attribute}={name}{suffix}>{inner_html}</{tag}>"

    def _wrapped(self, html: str) -> str:
        for _ in range(self._rng.choice([0, 0, 1, 1, 2])):
            class_name = (
                self._rng.choices(_WRAPPER_CLASSES, [6, 6, 6, 4, 4, 2, 1, 1])[0]
                if self._chance(self._classes)
                else "x"
            )
            html = f'<div class="{class_name}">{html}</div>'
        return html

    def _links(self, max_words: int) -> str:
        if self._chance(0.35):
            return self._rng.choice([" ", " | "]).join(
                self._link(1, max_words) for _ in range(self._rng.randint(1, 7))
            )
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._text(min_words, max_words)}</a>"

    def _heading(self) -> str:
        return f"<{self._heading_tag}>{self._text(1, 4)}{self._stock(0.4)}</{self._heading_tag}>"

    def _blurb(self, max_words: int = 30) -> str:
        text = (
            self._text(2, max_words)
            + self._stock(0.4)
            + self._some((0.3, lambda: f" {self._link(1, 3)}"))
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate filler text, prefixed with a sequence number so that every block on a page is unique."""
        self._blocks_written += 1
        start = self._rng.randrange(_FILLER_WORD_COUNT // 2)
        num_words = self._rng.randint(min_words, max_words)
        return str(self._blocks_written) + " ".join(
            _generate_filler(self._stop_share)[start : start + num_words]
        )

    def _stock(self, probability: float) -> str:
        return (
            f" {self._rng.choice(BOILERPLATE_PHRASES)}"
            if self._chance(probability)
            else ""
        )

    def _some(self, *optional_parts: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            build()
            for probability, build in optional_parts
            if self._chance(probability)
        )

    def _several(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self._rng.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
