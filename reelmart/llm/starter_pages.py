"""Synthetic labelled pages for bootstrapping a content model when no hand-labelled data is available.

Each page has an article surrounded by typical boilerplate, in one of three markup styles: semantic HTML5 elements,
``div`` elements with descriptive classes, or generic elements. The model uses only text lengths, not the words.
"""

import random

# The element and the class that mark each region of a page.
_REGIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "sidebar": ("aside", "sidebar"),
    "related": ("aside", "related"),
    "form": ("form", "newsletter"),
    "comments": ("section id=comments", "comments"),
    "footer": ("footer", "footer"),
    "article": ("article", "post"),
    "main": ("main", "content"),
}

# Page layouts with placeholders for the top section, two columns and the footer.
_LAYOUT_TEMPLATES = (
    "{}{}{}{}",
    "{}<div>{}{}</div>{}",
    "<div>{}<div><div>{}</div><div>{}</div></div>{}</div>",
    "{}<table><tr><td>{}<td>{}</table>{}",
    "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>",
)


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = ("elements", "names", "bare")[seed % 3]
        self.main_text: list[str] = []

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(str(self._random.randrange(100_000)) for _ in range(count))

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _region(self, name: str, content: str) -> str:
        element, class_name = _REGIONS[name]
        if self._style == "bare" or self._random.random() < 0.1:
            return (
                f"<table><tr><td>{content}</table>"
                if self._random.random() < 0.2
                else f"<div>{content}</div>"
            )
        if self._style == "elements":
            return f"<{element}>{content}</{element.split()[0]}>"
        return f'<div class="{class_name}">{content}</div>'

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._random.random() < 0.3:
            return self._several(2, 7, lambda: self._link(max_words))
        return (
            "<ul>"
            + self._several(2, 7, lambda: f"<li>{self._link(max_words)}</li>")
            + "</ul>"
        )

    def _blurb(self, max_words: int) -> str:
        text = self._text(3, max_words) + self._maybe(0.3, " " + self._link(3))
        tag = self._random.choice(
            ("p", "p", "p", "span", "span", "div", "td", "li", "h2", "h4", "blockquote")
        )
        return f"<{tag}>{text}</{tag}>"

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        anchor = self._maybe(0.2 * (tag in ("p", "li")), " " + self._text(1, 8))
        self.main_text.append(text + anchor)
        return f'<{tag}>{text}<a href="/">{anchor}</a></{tag}>'

    def _article_block(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            ("text", "heading", "list", "quote", "table", "other"), (12, 2, 1, 1, 1, 1)
        )[0]
        if kind == "heading":
            return self._content(self._random.choice(("h2", "h3", "h4")), 1, 8)
        if kind == "list":
            tag = self._random.choice(("ul", "ol"))
            return (
                f"<{tag}>"
                + self._several(2, 5, lambda: self._content("li", 1, 25))
                + f"</{tag}>"
            )
        if kind == "quote":
            return f"<blockquote>{self._content('p', 4, 50)}</blockquote>"
        if kind == "table":
            rows = self._several(
                1,
                3,
                lambda: f"<tr>{self._content('th', 1, 3)}{self._content('td', 1, 8)}</tr>",
            )
            return f"<table>{rows}</table>"
        if kind == "other":
            return self._content(
                self._random.choice(("pre", "blockquote", "figcaption", "dd")), 2, 40
            )
        return self._content(
            paragraph_tag, self._random.choice((1, 20, 20)), 120
        ) + "<br>" * (paragraph_tag == "span")

    def _article(self) -> str:
        title = self._content(self._random.choice(("h1", "h1", "h1", "h2")), 1, 12)
        paragraph_tag = self._random.choice(("p", "p", "p", "p", "div", "span"))

        def generate_block() -> str:
            use_ad_class = self._style != "bare" and self._random.random() < 0.6
            boilerplate = (
                f'<div class="ad">{self._blurb(40)}</div>'
                if use_ad_class
                else f"<div>{self._links(5)}</div>"
            )
            return self._article_block(paragraph_tag) + self._maybe(0.08, boilerplate)

        body = self._several(1, 9, generate_block)
        if self._random.random() < 0.3:
            title = f"<div>{title}</div>"
            body = f"<div>{body}</div>"
        return self._region(
            "article",
            title + body + self._maybe(0.2 * (self._style != "bare"), self._comments()),
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            return f"<div>{self._maybe(0.7, f'<b>{self._text(1, 4)}</b>')}<p>{self._text(4, 90)}</p></div>"

        return self._region(
            "comments",
            self._maybe(0.7, f"<h3>{self._text(1, 3)}</h3>")
            + self._several(1, 6, generate_comment),
        )

    def page(self) -> str:
        name_tag = self._random.choice(("h1", "div", "div", "p"))
        site_header = f"<{name_tag}>{self._link(3)}</{name_tag}>{self._maybe(0.5, self._blurb(10))}"
        sidebar = self._region(
            "sidebar", f"<h3>{self._text(1, 3)}</h3>{self._blurb(60)}{self._links(7)}"
        )
        top_section = self._maybe(0.4, self._region("notice", self._blurb(45)))
        top_section += self._maybe(0.7, self._region("header", site_header))
        top_section += self._region("menu", self._links(2)) + self._maybe(
            0.5, self._region("advert", self._blurb(30))
        )
        main_column = self._article() + self._maybe(
            0.4, self._region("related", self._links(9))
        )
        main_column += self._maybe(0.5, self._comments()) + self._maybe(
            0.3, self._region("form", self._blurb(20))
        )
        if self._random.random() < 0.5:
            main_column = self._region("main", main_column)
        columns = self._random.sample([main_column, self._maybe(0.6, sidebar)], 2)
        footer = self._region(
            "footer", self._maybe(0.5, self._links(2)) + self._blurb(40)
        )
        return self._random.choice(_LAYOUT_TEMPLATES).format(
            top_section, *columns, footer
        )


def generate_synthetic_pages(
    count: int = 450, first_seed: int = 0
) -> list[tuple[str, str]]:
    """Generate deterministic (HTML, main text) pairs."""
    generators = map(_PageGenerator, range(first_seed, first_seed + count))
    return [
        (generator.page(), "\n".join(generator.main_text)) for generator in generators
    ]
