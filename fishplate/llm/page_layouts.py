"""Synthetic labelled pages for training the content extractor when a crawl has no labels.

Each page is filler text in a randomly chosen common layout: semantic tags, containers with descriptive class names,
containers without them, or a mix with some class names missing. The extractor uses only lengths, punctuation and
structure, so the filler does not need to be meaningful.
"""

import random
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fishplate.llm.kernels.dom import KEYWORDS_BY_HINT

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Deterministically generate ``n_pages`` rows of ``html`` and ``main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [_PageGenerator(seed) for seed in batch["id"].to_pylist()]
            main_texts = ["\n".join(page.main_blocks) for page in pages]
            yield pa.record_batch(
                {"html": [page.html for page in pages], "main_text": main_texts}
            )

    return spark.range(first_seed, first_seed + n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self.main_blocks: list[str] = []
        self.paragraph_tag = self.random.choices(["p", "div", "span"], [6, 1, 1])[0]
        self.unnamed_share = self.random.choice([0, 0, 0.5])
        body = (
            self._article(fewest_parts=1, boxed_share=0.3)
            if self._chance(0.08)
            else self._site_page()
        )
        self.html = f"<html><head><title>{self._words(5)}</title></head><body>{self._wrapped(body)}</body></html>"

    def _site_page(self) -> str:
        article = self._article(
            fewest_parts=3 if self.style == "bare" else 1, boxed_share=0.9
        )
        before = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        after = self._some(
            0.45, self._comments, self._sidebar, self._form, self._advert
        )
        column = article + (after if (is_nested := self._chance(0.4)) else "")
        if self._chance(0.5):
            column = (
                f"<main>{column}</main>"
                if self.style == "semantic"
                else self._box("content", column)
            )
        columns = [self._some(0.25, self._sidebar), column, "" if is_nested else after]
        content = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.12)
            else "".join(columns)
        )
        return (
            before
            + self._wrapped(content)
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )

    def _article(self, fewest_parts: int, boxed_share: float) -> str:
        if self.style != "bare" and self._chance(0.03):
            return ""
        headline = self._main("h1", self._prose(1, 14)) if self._chance(0.75) else ""
        is_headline_outside = self.style != "semantic" and self._chance(0.2)
        if headline and self.style == "semantic" and self._chance(0.2):
            headline = f"<header>{headline}{self._some(0.5, lambda: self._box('header', self._words(4)))}</header>"
        # Boilerplate inside an article needs a class name or semantic tag to be distinguishable from the main content.
        saved_unnamed_share, self.unnamed_share = self.unnamed_share, 0
        parts = [self._article_part() for _ in range(self._amount(fewest_parts, 40))]
        self.unnamed_share = saved_unnamed_share
        if self._chance(0.2):
            parts = [
                f"<section>{''.join(group)}</section>"
                for group in batched(parts, self._amount(2, 6))
            ]
        body = "".join(parts)
        body = self._box("content", body) if self._chance(0.25) else body
        if not self._chance(boxed_share):
            return headline + body
        inner_html = body if is_headline_outside else headline + body
        use_article_tag = self.style == "semantic" and self._chance(0.8)
        container = (
            f"<article>{inner_html}</article>"
            if use_article_tag
            else self._box("content", inner_html)
        )
        return headline + container if is_headline_outside else container

    def _article_part(self) -> str:
        draw = self.random.random()
        if draw < 0.06:
            return self._main(
                self.random.choice(["h2", "h3"]), self._words(self._amount(1, 9))
            )
        if draw < 0.10:
            return f"<ul>{''.join(self._main('li', self._prose(1, 25)) for _ in range(self._amount(2, 7)))}</ul>"
        if draw < 0.12:
            rows = (
                "".join(self._main("td", self._prose(1, 5)) for _ in range(3))
                for _ in range(self._amount(1, 5))
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if draw < 0.19:
            return self._main(
                self.random.choice(["blockquote", "pre", "div", "section"]),
                self._prose(2, 120),
            )
        if draw < 0.25 and self.style != "bare":
            return self.random.choice(
                [self._advert, self._sidebar, self._form, self._notice, self._comments]
            )()
        text = self._prose(1, 12) if self._chance(0.25) else self._prose(10, 400)
        return self._main(self.paragraph_tag, text) + "<br>" * (
            self.paragraph_tag == "span"
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 3 and self._chance(0.3):
            start = self.random.randrange(len(words) - 2)
            words[start : start + 2] = [
                f'<a href="/more">{" ".join(words[start : start + 2])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        tag = self.random.choice(["h1", "div", "div", "p"])
        site_name = (
            self._link(3)
            if self.style == "bare" or self._chance(0.5)
            else self._words(3)
        )
        slogan = self._some(0.4, lambda: f"<p>{self._prose(3, 12)}</p>")
        return self._box(
            "header", f"<{tag}>{site_name}</{tag}>{slogan}{self._some(0.5, self._menu)}"
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.4, lambda: self._links(2)) + self._blurb(3, 50)
        )

    def _sidebar(self) -> str:
        tag = "article" if self.style == "semantic" and self._chance(0.3) else "div"
        teasers = (
            f"<{tag}><h3>{self._link(8)}</h3>{self._blurb(5, 40)}</{tag}>"
            for _ in range(self._amount(1, 4))
        )
        choices = [self._links(9), "".join(teasers)] + [self._blurb(10, 150)] * (
            self.style != "bare"
        )
        return self._box("sidebar", self._title() + self.random.choice(choices))

    def _notice(self) -> str:
        role = "hidden" if self.style != "bare" and self._chance(0.15) else "notice"
        return self._box(
            role,
            self._blurb(5, 60)
            + self._some(0.6, lambda: f"<button>{self._words(1)}</button>"),
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            (
                self._link(10)
                if self.style == "bare" or self._chance(0.3)
                else self._blurb(1, 60)
            ),
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._words(2)}</label><input><button>{self._words(1)}</button>"
        )
        return f"<form>{self._title()}{self._some(0.5, lambda: self._blurb(4, 40))}{fields}</form>"

    def _comments(self) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        has_author = self.style == "bare" or self._chance(0.6)
        comments = (
            f"<{tag}>{f'<div>{self._link(2)}</div>' * has_author}{self._blurb(3, 150)}</{tag}>"
            for _ in range(self._amount(1, 9))
        )
        return self._box("comment", self._title() + "".join(comments))

    def _box(self, role: str, inner_html: str) -> str:
        if self.style == "bare" or self._chance(self.unnamed_share):
            return f"<div>{inner_html}</div>"
        if self.style == "semantic" and role in SEMANTIC_TAGS and self._chance(0.8):
            return f"<{SEMANTIC_TAGS[role]}>{inner_html}</{SEMANTIC_TAGS[role]}>"
        tag = self.random.choice(["div", "div", "section"])
        return f'<{tag} class="{self.random.choice(KEYWORDS_BY_HINT[role].split())}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            css_class = (
                "page"
                if self.style == "bare"
                else self.random.choice(["page", "row", "content", "has-sidebar"])
            )
            inner_html = f'<div class="{css_class}">{inner_html}</div>'
        return inner_html

    def _title(self) -> str:
        return self._some(0.6, lambda: f"<h3>{self._words(self._amount(1, 4))}</h3>")

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = self._prose(
            min_words, min(max_words, 30) if self.style == "bare" else max_words
        )
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._amount(1, 10))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/other">{self._words(self._amount(1, max_words))}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        terminator = "." if self._chance(0.8) else ""
        words = self._words(self._amount(min_words, max_words)).split()
        return (
            " ".join(
                word + terminator * self._chance(0.09) for word in words
            ).removesuffix(".")
            + terminator
        )

    def _words(self, count: int) -> str:
        return " ".join(
            self.random.randbytes(self.random.randint(1, 4)).hex() for _ in range(count)
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self.random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _amount(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
