"""A lenient HTML parser that builds a tree of a page's block elements and their text nodes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Tags grouped by their role in the HTML standard.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tag names, roles, ids and classes that indicate an element's purpose.
_HINT_WORDS = {
    "aside": """
        ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
        commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot
        footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
        recommended related replies reply respond responses search share sharing side sidebar signup skip social
        sponsor sponsored subscribe toolbar topbar widget widgets
    """,
    "header": "head header",
    "article": "article articlebody entry post story",
    "main": "content main",
}
_HINTS = {hint: frozenset(words.split()) for hint, words in _HINT_WORDS.items()}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Tree:
    """Nodes in document order, so parents precede their children. Node 0 is the root; text nodes are leaves."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    hints: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self, parent: int, tag: str, hint: str = "", text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.hints.append(hint)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


def _infer_hint(tag: str, attributes: dict[str, str | None]) -> str:
    tokens = {tag}
    if names := " ".join(filter(None, map(attributes.get, _HINT_ATTRIBUTES))):
        tokens.update(
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", names)
            )
        )
    return next(
        (hint for hint, keywords in _HINTS.items() if not keywords.isdisjoint(tokens)),
        "",
    )


class _OpenElement(NamedTuple):
    """An open element, the block node its text belongs to, and whether that text is hidden or counts as link text."""

    tag: str
    block: int
    unseen: bool
    link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree = Tree()
        self._stack = [_OpenElement("", self.tree.add(-1, "body"), False, False)]
        self._open = Counter()
        self._run = []
        self._link_chars = 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.tree.add(
                self._stack[-1].block,
                TEXT_TAG,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
        self._run, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].block != self._stack[-2].block:
                self.end_run()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self.end_run()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            while (
                open_tag := self.tree.tags[self._stack[-1].block]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == self._stack[-1].tag and tag in ("a", "p", "li"):
            self._close(tag)

        parent, attributes = self._stack[-1], dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(hidden)
        block = parent.block
        hint = _infer_hint(tag, attributes)
        if tag in _BLOCK_TAGS and not is_ignored:
            self.end_run()
            block = self.tree.add(parent.block, tag, hint)
        is_link = (
            parent.link
            or "href" in attributes
            or (tag not in _BLOCK_TAGS and hint == "aside")
        )
        self._stack.append(_OpenElement(tag, block, is_ignored, is_link))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # A misnested inline end tag, as in <b><p></b>, must not close the open block.
        if self._open[tag] and (
            tag in _BLOCK_TAGS
            or self._stack[-1].unseen
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            self._close(tag)
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._run.append(data)
            self._link_chars += len(data) * self._stack[-1].link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class would raise on an unknown keyword."""
        return self.parse_bogus_comment(start)


def parse_html(html: str | None) -> Tree:
    """Parse HTML into a tree, decoding character references and collapsing whitespace. ``<br>`` ends a text node."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    # Flush the remaining input only if it is text rather than a truncated tag or comment.
    if not re.match("<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_run()
    return builder.tree
