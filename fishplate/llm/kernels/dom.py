"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

# Block-level tags, grouped into the kinds that the classifier distinguishes. All other tags are inline.
TAGS_BY_KIND = {
    "page": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article main",
    "control": "button label select option legend",
    "box": "div section nav header footer aside form fieldset address center details summary dialog hgroup",
}
# Keywords that hint at an element's purpose, matched against its tag name and the words in its class, id or role.
KEYWORDS_BY_HINT = {
    "content": "article main content post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags links",
    "header": "header masthead topbar logo byline meta",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail widget complementary related popular recommended teaser share social",
    "notice": "notice cookie cookies consent gdpr banner alert dialog modal popup overlay disclaimer",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion",
    "form": "form button label select fieldset search login newsletter subscribe signup",
    "comment": "comment comments reply replies respond discussion disqus",
    "hidden": "hidden",
}
KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
HINT_BIT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(KEYWORDS_BY_HINT.values())
    for word in words.split()
}
BREAK_TAGS = {"br", "hr"}
TRACKED_INLINE_TAGS = {"span", "a", "small", "ins"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
HINT_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
ATTRIBUTE_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_ATTRIBUTE_RE = re.compile(
    r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE
)


class DomForest:
    """DOM trees for a batch of pages, stored as parallel lists with one entry per node in document order.

    The subtree of node ``i`` is the index range ``[i, ends[i])``. Only leaves have text. Scripts, styles, comments
    and similar markup are skipped, unmatched end tags are ignored, and missing end tags are inferred.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.roots = []
        self.parents = []
        self.ends = []
        self.kinds = []
        self.hints = []
        self.texts = []
        self.link_chars = []
        self.n_tags = []
        self._known_hints: dict[tuple[str, str], int] = {}
        for html in pages:
            self._read(html or "")

    def _read(self, html: str) -> None:
        self.roots.append(len(self.parents))
        self._open, self._n_open = [("", self._add(len(self.parents), 0, 0))], Counter()
        self._pieces, self._inlines, self._tags_in_block, self._in_link = (
            [],
            [],
            0,
            False,
        )
        parts = MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}")) + [
            None,
            "br",
            "",
        ]
        for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
            if text:
                self._pieces.append(
                    (
                        unescape(text),
                        self._in_link,
                        self._inlines[-1] if self._inlines else 0,
                    )
                )
            if tag:
                self._follow(tag.lower(), attributes)
        while self._open:
            self._close()

    def _follow(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name not in KIND_BY_TAG and name not in BREAK_TAGS:
            self._follow_inline(tag, name, attributes)
            return
        if self._pieces:
            self._end_block()
        if name != tag:
            self._in_link, self._inlines = False, []
            while self._n_open[name] and self._close() != name:
                pass
        elif name not in BREAK_TAGS:
            while (
                (open_tag := self._open[-1][0]) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLICITLY_CLOSED_TAGS.get(name, ())
            ):
                self._close()
            self._open.append(
                (
                    name,
                    self._add(
                        self._open[-1][1],
                        KIND_BY_TAG[name],
                        self._hints_of(name, attributes),
                    ),
                )
            )
            self._n_open[name] += 1

    def _follow_inline(self, tag: str, name: str, attributes: str) -> None:
        self._tags_in_block += 1
        if name == "a":
            self._in_link = tag == name
        if tag in TRACKED_INLINE_TAGS:
            self._inlines.append(
                self._hints_of(name, attributes)
                | (self._inlines[-1] if self._inlines else 0)
            )
        elif name in TRACKED_INLINE_TAGS and self._inlines:
            self._inlines.pop()

    def _end_block(self) -> None:
        """Flush the buffered text as a leaf node, keeping only the inline hints that apply to all of the text."""
        if text := " ".join(
            "".join(fragment for fragment, _, _ in self._pieces).split()
        ):
            hints, link_chars = -1, 0
            for fragment, in_link, inline_hints in self._pieces:
                if fragment := fragment.strip():
                    hints = hints & inline_hints
                    link_chars = link_chars + in_link * len(fragment)
            parent = self._open[-1][1]
            self._add(
                parent,
                self.kinds[parent],
                hints,
                text,
                min(link_chars, len(text)),
                self._tags_in_block,
            )
        self._pieces, self._tags_in_block = [], 0

    def _add(
        self,
        parent: int,
        kind: int,
        hints: int,
        text: str = "",
        link_chars: int = 0,
        n_tags: int = 2,
    ) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.kinds.append(kind)
        self.hints.append(hints)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.n_tags.append(n_tags)
        return len(self.parents) - 1

    def _close(self) -> str:
        name, node = self._open.pop()
        self._n_open[name] -= 1
        self.ends[node] = len(self.parents)
        return name

    def _hints_of(self, name: str, attributes: str) -> int:
        if (hints := self._known_hints.get((name, attributes))) is None:
            words = {
                name,
                *map(
                    str.lower,
                    ATTRIBUTE_WORD_RE.findall(
                        " ".join(HINT_ATTRIBUTE_RE.findall(attributes))
                    ),
                ),
            }
            words |= {"hidden"} if HIDDEN_ATTRIBUTE_RE.search(attributes) else set()
            hints = self._known_hints[name, attributes] = sum(
                {HINT_BIT_BY_KEYWORD.get(word, 0) for word in words}
            )
        return hints
