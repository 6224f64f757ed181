"""Generate labelled training pages without annotation by rendering a page's words in a random, known layout.

Layouts vary the way real sites do: semantic tags, descriptive or meaningless class names, tables, wrappers with
misleading names, and boilerplate both around and inside the article. Article and boilerplate text are sampled from
the same words, so only structure distinguishes them and the trained model is language-independent.
"""

import random
from collections.abc import Callable
from html import escape
from itertools import batched

from tickloom.llm.pages.dom import HINT_KEYWORDS, LABEL_ATTRIBUTE

FALLBACK_WORDS = [
    "lorem",
    "ipsum",
    "dolor",
    "sit",
    "amet,",
    "consectetur",
    "adipiscing",
    "elit.",
]
NEUTRAL_CLASS_NAMES = (
    "wrap",
    "container",
    "row",
    "col",
    "inner",
    "block",
    "box",
    "x7f3",
    "css-1q2w",
)
MISLEADING_CLASS_NAMES = (
    "has-sidebar",
    "nav-closed",
    "with-ads",
    "comments-open",
    "header-fixed",
    "page",
    "content",
)
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

MAIN_CONTENT_ATTRIBUTE = f' {LABEL_ATTRIBUTE}="1"'
OTHER = f' {LABEL_ATTRIBUTE}="0"'

PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 6,
    "<p>{}",
    *["<div>{}</div>"] * 3,
    "{}<br><br>",
)


class SyntheticLayout:
    """Generator for a random HTML page built from the given words."""

    def __init__(self, words: list[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._words = words or FALLBACK_WORDS
        self._semantic = self._random.choice((0, 0, 0.6, 1, 1))
        self._descriptive = self._random.choice((0, 0.7, 1, 1))
        self._wordiness = self._random.choice((4, 15, 40, 40, 80, 150))
        self._clutter = self._random.choice((0, 0.5, 1, 1, 1, 1, 1, 1))
        self._site = self._text(1, 4)

    def html(self) -> str:
        """Render the page, setting the label attribute on the article and on any boilerplate nested in it."""
        headline = self._text(2, 12)
        title = self._random.choice(
            (
                headline,
                headline,
                f"{headline} | {self._site}",
                self._site,
                self._text(2, 8),
            )
        )
        column = self._article(headline) + self._some(
            0.3, self._social, self._sidebar, self._advert, self._form
        )
        column = self._wrapped(
            self._some(0.15, self._menu, self._advert)
            + column
            + self._some(0.45, self._comments)
        )
        if self._chance(self._semantic / 2):
            column = f"<main>{column}</main>"
        columns = self._random.sample([column, self._some(0.5, self._sidebar)], 2)
        columns_template = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.08)
            else "{}{}"
        )
        top = self._some(0.65, self._header, self._menu) + self._some(
            0.3, self._advert, self._notice
        )
        bottom = self._some(0.15, self._advert, self._form) + self._some(
            0.9, self._footer
        )
        body = (
            self._some(0.15, self._notice)
            + top
            + self._wrapped(columns_template.format(*columns))
            + bottom
        )
        if self._chance(0.06):
            body = "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>".format(
                top, *columns, bottom
            )
        body = self._wrapped(body) + self._some(0.15, self._notice, self._hidden)
        if self._chance(0.04):
            body = f"<form>{body}</form>"
        return f"<html><head><title>{title}</title></head><body{self._wrapper_name()}>{body}</body></html>"

    def _article(self, headline: str) -> str:
        if self._chance(0.03):
            return ""
        level = self._random.choice("11112")
        heading = (
            f"<h{level}{MAIN_CONTENT_ATTRIBUTE}>{headline}</h{level}>"
            if self._chance(0.92)
            else ""
        )
        if self._chance(0.15):
            return heading + self._sections(
                self._blocks(f"<p{MAIN_CONTENT_ATTRIBUTE}>{{}}</p>")
            )
        tag = (
            self._random.choice(("article", "article", "main"))
            if self._chance(self._semantic)
            else "div"
        )
        if heading and self._chance(0.15):
            heading = (
                f"<header>{heading}</header>"
                if tag != "div"
                else f'<div class="entry-header">{heading}</div>'
            )
        body = self._sections(self._blocks(self._random.choice(PARAGRAPH_TEMPLATES)))
        if self._chance(0.3):
            body = f"<div{self._name('article') if self._chance(0.7) else self._wrapper_name()}>{body}</div>"
        body += self._recognisable(
            lambda: self._some(0.1, self._social, self._footer, self._comments)
        )
        if heading and self._chance(0.06):
            return f"<div{MAIN_CONTENT_ATTRIBUTE}>{heading}<{tag}{self._name('article')}>{body}</{tag}></div>"
        return f"<{tag}{self._name('article')}{MAIN_CONTENT_ATTRIBUTE}>{heading}{body}</{tag}>"

    def _blocks(self, paragraph_template: str) -> list[str]:
        extra_rate = self._random.choice((0, 0.15, 0.4))
        boilerplate_rate = self._random.choice((0, 0.1, 0.3))
        boilerplate = (
            self._advert,
            self._social,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
            self._hidden,
        )
        blocks = []
        for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 12, 25))):
            template = (
                paragraph_template.replace("<p", f"<p{self._wrapper_name(0)}")
                if self._chance(0.08)
                else paragraph_template
            )
            blocks.append(template.format(self._prose()))
            if self._chance(extra_rate):
                blocks.append(
                    self._article_extra().replace(">", f"{MAIN_CONTENT_ATTRIBUTE}>", 1)
                )
            if self._chance(boilerplate_rate):
                blocks.append(
                    self._recognisable(
                        self._random.choice((self._advert, *boilerplate))
                    )
                )
        return blocks

    def _sections(self, blocks: list[str]) -> str:
        if self._chance(0.8):
            return "".join(blocks)
        return "".join(
            f"<section>{''.join(batch)}</section>"
            for batch in batched(blocks, self._random.randint(1, 4))
        )

    def _recognisable(self, render: Callable[[], str]) -> str:
        """Render with descriptive class names, since unmarked text inside an article must count as main content."""
        previous, self._descriptive = self._descriptive, 1
        markup, self._descriptive = render(), previous
        return markup

    def _article_extra(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: f'<td>{self._text(1, 5)}</td>')}</tr>"

        renderers = (
            lambda: f"<h2>{self._text(1, 8)}</h2>",
            lambda: f"<h3>{self._text(1, 8)}</h3>",
            lambda: f"<ul>{self._several(1, 4, lambda: f'<li>{self._prose(10)}</li>')}</ul>",
            lambda: f"<p><a href=x>{self._text(1, 8)}</a></p>",
            lambda: f"<blockquote>{self._prose()}</blockquote>",
            lambda: f"<blockquote><p>{self._prose()}</p></blockquote>",
            lambda: f"<pre><code>{self._text(3, 40)}</code></pre>",
            lambda: f"<figure><img src=x><figcaption>{self._text(2, 14)}</figcaption></figure>",
            lambda: f"<table>{self._several(1, 3, render_row)}</table>",
        )
        return self._random.choice(renderers)()

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 7, 2))

    def _header(self) -> str:
        tag = self._random.choice(("div", "span", "p", "h1", "h1", "h2"))
        brand = f"<a href=/>{self._site}</a>" if self._chance(0.4) else self._site
        extras = self._some(
            0.4, self._menu, lambda: f"<p>{self._text(3, 20)}</p>"
        ) + self._some(0.15, self._form)
        return self._box(
            "header",
            f"<{tag}>{brand}</{tag}>{extras}",
            always_named="<a" not in brand + extras,
        )

    def _footer(self) -> str:
        legal_text = self._random.choice(
            ("&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>", "{}")
        ).format(self._prose(12))
        return self._box(
            "footer",
            self._some(0.35, lambda: self._links(2, 5, 2), self._blurb) + legal_text,
        )

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return f"<article><h3><a href=x>{self._text(3, 9)}</a></h3><p>{self._prose(15)}</p></article>"

        def render_widget() -> str:
            content = self._random.choice(
                (lambda: self._links(2, 5, 9), self._blurb, render_teaser)
            )()
            return self._wrapped(self._some(0.6, self._caption) + content)

        return self._box("sidebar", self._several(1, 2, render_widget))

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        class_attr = self._name("comment")
        author_template = self._random.choice(
            ("", "<b>{}</b>", "<div><a href=x>{}</a></div>", "<h4>{}</h4>")
        )
        body_template = self._random.choice(("<p>{}</p>", "<p>{}</p>", " {}"))
        mean_words = self._random.choice((10, 30, 90))

        def render_comment() -> str:
            return f"<{tag}{class_attr}>{author_template.format(self._text(1, 3))}{body_template.format(self._prose(mean_words))}</{tag}>"

        heading = self._some(0.6, self._caption)
        return self._box(
            "comment",
            heading + self._several(1, 6, render_comment) + self._some(0.3, self._form),
        )

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 4)}</label><input name=x><button>{self._text(1, 2)}</button>"
        return self._box("form", self._some(0.5, self._blurb) + fields)

    def _notice(self) -> str:
        return self._box(
            "notice",
            self._blurb()
            + self._some(0.5, lambda: f"<button>{self._text(1, 2)}</button>"),
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._blurb() if self._chance(0.7) else self._links(1, 1, 12),
            self._chance(0.7),
        )

    def _social(self) -> str:
        return self._box(
            "social", self._some(0.3, lambda: self._text(1, 2)) + self._links(2, 4, 1)
        )

    def _hidden(self) -> str:
        """Render a hidden element, first closing any paragraph that was left open."""
        tag = self._random.choice(("div", "span", "p"))
        return f"</p><{tag} hidden{OTHER}>{self._blurb() if tag == 'div' else self._prose(15)}</{tag}>"

    def _box(self, hint: str, content: str, always_named: bool = False) -> str:
        if hint in SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{SEMANTIC_TAGS[hint]}{OTHER}>{content}</{SEMANTIC_TAGS[hint]}>"
        is_named = always_named or self._chance(self._descriptive)
        tags = ["div"] * 4 + (
            ["section"] if "<" in content else ["section", "p", "span"]
        ) * is_named
        tag = self._random.choice(tags)
        return f"<{tag}{self._name(hint, always=True) if is_named else self._wrapper_name(0)}{OTHER}>{content}</{tag}>"

    def _name(self, hint: str, always: bool = False) -> str:
        class_names = (
            HINT_KEYWORDS[hint][1].split()
            if always or self._chance(self._descriptive)
            else NEUTRAL_CLASS_NAMES
        )
        return f' class="{self._random.choice(class_names)}{"-content" if self._chance(0.1) else ""}"'

    def _wrapper_name(self, misleading_rate: float = 0.2) -> str:
        return f' class="{self._random.choice(MISLEADING_CLASS_NAMES if self._chance(misleading_rate) else NEUTRAL_CLASS_NAMES)}"'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = f"<div{self._wrapper_name()}>{content}</div>"
        return content

    def _links(self, min_links: int, max_links: int, max_words: int) -> str:
        item_template, list_template = self._random.choice(
            (("<li>{}</li>", "<ul>{}</ul>"), ("{} ", "{}"), ("<div>{}</div>", "{}"))
        )
        return list_template.format(
            self._several(
                min_links,
                max_links,
                lambda: item_template.format(
                    f"<a href=x>{self._text(1, max_words)}</a>"
                ),
            )
        )

    def _caption(self) -> str:
        level = self._random.choice("234")
        return f"<h{level}>{self._text(1, 3)}</h{level}>"

    def _blurb(self) -> str:
        return self._random.choice(("<p>{}</p>", "{}")).format(
            self._prose(self._random.choice((8, 15, 40)))
        )

    def _prose(self, mean_words: int | None = None) -> str:
        num_words = 1 + int(
            self._random.expovariate(1 / (mean_words or self._wordiness))
        )
        text = self._text(num_words, num_words)
        if num_words > 3 and self._chance(0.3):
            inline = self._random.choice(
                ("<a href=x>{}</a>", "<b>{}</b>", "<em>{}</em>")
            ).format(self._text(1, 5))
            text = f"{text} {inline} {self._text(1, 5)}"
        return text + ("." if self._chance(0.8) else "")

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            )
        )

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(
            render()
            for render in renderers
            if self._chance(probability * self._clutter)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
