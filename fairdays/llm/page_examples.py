"""Synthetic labelled pages in common site layouts, used to train the content model.

The model uses only structure and text length, never the words themselves, so filler text is enough.
Layouts range from semantic HTML through descriptive class names to plain ``div`` and table markup.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from typing import NamedTuple

_FILLER_WORDS = "river stone morning window harbour cloud garden market bridge lantern of a in".split()
_NEUTRAL_CLASS_NAMES = [
    "",
    "",
    "row",
    "col",
    "box",
    "wrap",
    "container",
    "inner",
    "block",
    "grid",
    "x1",
]

# Maps each page section to its semantic tag and the class names that identify it.
_PAGE_SECTIONS = {
    "article": ("article", ["post", "article", "story", "entry-content", "content"]),
    "body": ("section", ["article-body", "post-text", "prose"]),
    "main": ("main", ["main", "content", "page-body", "layout has-sidebar"]),
    "headline": ("header", ["entry-header", "post-heading"]),
    "masthead": ("header", ["header", "site-header", "masthead", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "pagination"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "recommended"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "legal"]),
    "notice": (
        "div",
        ["ad", "advert", "cookie-notice", "promo", "sponsored", "newsletter"],
    ),
    "share": ("div", ["share", "social-links", "tags"]),
    "comments": ("section", ["comments", "discussion", "replies"]),
    "comment": ("article", ["comment", "reply", "item"]),
}


class LabelledPage(NamedTuple):
    """A page's HTML and its main text blocks joined by spaces."""

    html: str
    main_text: str


def generate_pages(count: int, seed: int = 0) -> Iterator[LabelledPage]:
    """Generate ``count`` pages in varied layouts, deterministically for a given seed."""
    for index in range(count):
        yield _LayoutGenerator(f"{seed}/{index}").page()


class _LayoutGenerator(random.Random):
    def __init__(self, seed: str) -> None:
        super().__init__(seed)
        self._style = self.choices(
            ["semantic", "named", "mixed", "bare"], [3, 3, 3, 2]
        )[0]
        self._main_blocks: list[str] = []

    def page(self) -> LabelledPage:
        main_column = self._article() + self._maybe(0.45, self._comments)
        if self.random() < 0.5:
            main_column = self._part(
                "main", main_column + self._maybe(0.3, self._sidebar)
            )
        columns = [
            self._maybe(0.2, self._sidebar),
            main_column,
            self._maybe(0.5, self._sidebar),
        ]
        if self.random() < 0.15:
            columns = [
                "<table><tr>",
                *(f"<td>{c}</td>" for c in columns if c),
                "</tr></table>",
            ]
        top_sections = [
            self._maybe(0.6, generator)
            for generator in (self._masthead, self._menu, self._notice)
        ]
        bottom_sections = [self._maybe(0.3, self._notice), self._maybe(0.2, self._form)]
        body = "".join(
            [
                *self.sample(top_sections, 3),
                *columns,
                *bottom_sections,
                self._maybe(0.8, self._footer),
            ]
        )
        if self.random() < 0.08:
            body = main_column
        for _ in range(self.choice([0, 0, 1, 2])):
            body = self._plain(body) if self.random() < 0.9 else f"<form>{body}</form>"
        return LabelledPage(
            f"<html><body>{body}</body></html>", " ".join(self._main_blocks)
        )

    def _article(self) -> str:
        heading_tag = self.choice(["h1", "h1", "h1", "h1", "h2", None])
        headline = (
            f"<{heading_tag}>{self._main(1, 12)}</{heading_tag}>" if heading_tag else ""
        )
        if headline and self.random() < 0.2:
            headline = self._part("headline", headline)
        body = f"<p>{self._main(1, self.choice([4, 60, 150]))}</p>"
        for _ in range(self.choice([0, 0, 1, 2, 4, 6, 10, 16])):
            is_boilerplate = self.random() < 0.12 and self._style != "bare"
            body += self._intruder() if is_boilerplate else self._passage()
        if self.random() < 0.3:
            body = self._part("body", body)
        elif self.random() < 0.1:
            body = body.replace("<p>", "<div>").replace("</p>", "</div>")
        return (
            self._part("article", headline + body)
            if self.random() < 0.88
            else headline + body
        )

    def _passage(self) -> str:
        def repeat_element(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{self._main(1, max_words)}</{tag}>" for _ in range(3)
            )

        generators = [
            lambda: f"<p>{self._main(1, self.choice([3, 30, 120]))}</p>",
            lambda: f"<p>{self._main(1, 20)} <a href=/x>{self._main(1, 8)}</a></p>",
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["h2", "h3", "h4"]), self._main(1, 8)
            ),
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["ul", "ol"]), repeat_element("li", 20)
            ),
            lambda: f"<table><tr>{repeat_element('th', 2)}</tr><tr>{repeat_element('td', 4)}</tr></table>",
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["blockquote", "pre"]), self._main(2, 50)
            ),
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["section", "div"]), repeat_element("p", 60)
            ),
            lambda: f"<figure><figcaption>{self._main(2, 15)}</figcaption></figure>",
            lambda: f"<hr>{self._main(1, 60)}<hr>",
        ]
        return self.choices(generators, [12, 3, 3, 2, 1, 2, 1, 1, 1])[0]()

    def _intruder(self) -> str:
        generators = [
            lambda: self._part("notice", self._words(2, 25), telling=True),
            lambda: self._part("share", self._links(), telling=True),
            lambda: self._part("sidebar", f"<p>{self._words(4, 40)}</p>", telling=True),
            lambda: self._part("footer", self._words(3, 12), telling=True),
            lambda: f"<span class=ad>{self._words(1, 9)}</span>",
            lambda: f"<p class=notice>{self._words(4, 30)}</p>",
            lambda: f"<div hidden>{self._words(1, 40)}</div>",
            lambda: f"<button>{self._words(1, 3)}</button>",
            lambda: self._comments(telling=True),
            self._menu,
            self._form,
        ]
        return self.choice(generators)()

    def _masthead(self) -> str:
        title_template = self.choice(
            ["<h1>{}</h1>", "<a href=/>{}</a>", "<div>{}</div>", "{}"]
        )
        tagline = self.choice(["", "", f"<p>{self._words(3, 12)}</p>"])
        content = (
            title_template.format(self._words(1, 3))
            + tagline
            + self._maybe(0.5, self._menu)
        )
        return self._part("masthead", content)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sidebar(self) -> str:
        teaser = (
            f"<h3><a href=/y>{self._words(3, 8)}</a></h3><p>{self._words(5, 25)}</p>"
        )
        paragraph = f"<p>{self._words(5, 25 if self._style == 'bare' else 90)}</p>"
        items = [
            self._links(6),
            self._links(),
            paragraph,
            self._part("article", teaser) * 2,
        ]
        title = self.choice(["", f"<h3>{self._words(1, 3)}</h3>"])
        return self._part(
            "sidebar", title + "".join(self.sample(items, self.randint(1, 2)))
        )

    def _notice(self) -> str:
        template = self.choice(
            ["{}", "<p>{}</p>", "{} <a href=/z>more</a>", "{}<button>ok</button>"]
        )
        return self._part("notice", template.format(self._words(2, 30)))

    def _comments(self, telling: bool = False) -> str:
        author_template = self.choice(
            ["<b>{}</b>", "<div><a href=/u>{}</a></div>", "<h4>{}</h4>", ""]
        )
        max_words = self.choice([15, 40, 120])
        posts = (
            self._part(
                "comment",
                f"{author_template.format(self._words(1, 2))}<p>{self._words(2, max_words)}",
            )
            for _ in range(self.randint(1, 6))
        )
        title = self.choice(["", f"<h3>{self._words(1, 2)}</h3>"])
        content = title + "".join(posts) + self._maybe(0.3, self._form)
        return self._part("comments", content, telling)

    def _form(self) -> str:
        intro = self.choice(["", f"<p>{self._words(3, 20)}</p>"])
        return f"<form>{intro}<label>{self._words(1, 4)}</label><input><button>go</button></form>"

    def _footer(self) -> str:
        text = self.choice(["{}", "<p>{}</p>"]).format(self._words(3, 30))
        return self._part("footer", self._maybe(0.5, self._links) + text)

    def _links(self, max_words: int = 2) -> str:
        links = [
            f"<a href=/{n}>{self._words(1, max_words)}</a>"
            for n in range(self.randint(1, 6))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.choice([list_html, list_html, " | ".join(links), " ".join(links)])

    def _part(self, section: str, content: str, telling: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        style = self._style
        if style == "mixed":
            style = self.choice(["semantic", "named", "named" if telling else "bare"])
        if style == "bare":
            return self._plain(content)
        has_descriptive_tag = style == "semantic" and section not in (
            "notice",
            "share",
            "comments",
        )
        class_name = (
            ""
            if has_descriptive_tag and self.random() < 0.7
            else self.choice(class_names)
        )
        tag = tag if style == "semantic" else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _plain(self, content: str) -> str:
        return f'<div class="{self.choice(_NEUTRAL_CLASS_NAMES)}">{content}</div>'

    def _maybe(self, probability: float, generator: Callable[[], str]) -> str:
        return generator() if self.random() < probability else ""

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_blocks.append(self._words(min_words, max_words).upper())
        return self._main_blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(_FILLER_WORDS, k=self.randint(min_words, max_words))
        )
