"""Synthetic labelled pages for training the extractor when no labelled data is available.

Pages are assembled at random from common site components, in three styles: semantic tags, descriptive class names, and
opaque markup. Occasionally a single component has no identifying tag or class. The features depend only on text
length, so the text itself is a placeholder.
"""

import random
from collections.abc import Callable

from tillwise.llm.dom import CUES, LABEL_ATTRIBUTE


def generate_training_pages(num_pages: int = 600, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(num_pages)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(["semantic", "named", "opaque"], [4, 4, 2])[0]
        self._is_article_named = self._style != "opaque" and rng.random() < 0.85
        self._wordiness = rng.choice(
            [4, 15, 60, 120, 400] if self._is_article_named else [30, 60, 120]
        )
        self._paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [7, 2, 1]
        )[0].format

    def page(self) -> str:
        if self._chance.random() < 0.06:
            return f"<body {LABEL_ATTRIBUTE}>{self._paragraphs(2)}"
        before = self._some(self._menu, self._advert, self._notice, odds=0.2)
        after = self._some(
            self._advert, self._related, self._form, odds=0.25
        ) + self._some(self._comments)
        main_column = before + self._some(self._article, odds=0.96) + after
        if self._chance.random() < 0.5:
            main_column = self._part("main", "content", main_column)
        columns = self._wrapped(
            "".join(self._chance.sample([main_column, self._some(self._sidebar)], 2))
        )
        top = self._some(
            lambda: self._notice(0.2), self._header, self._menu, self._advert
        )
        bottom = self._some(lambda: self._footer(0.1), odds=0.8) + self._some(
            self._notice, odds=0.2
        )
        return self._wrapped(top + columns + bottom, is_whole_page=True)

    def _article(self) -> str:
        blocks = [
            self._block()
            for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 14, 30]))
        ]
        if not self._is_article_named:
            blocks += [self._paragraphs(3)]
        if self._style != "opaque":
            for factory in (
                self._advert,
                self._related,
                self._form,
                self._notice,
                self._footer,
                self._comments,
            ):
                if self._chance.random() < 0.12:
                    boilerplate = factory().replace(
                        ">", f' {LABEL_ATTRIBUTE}="false">', 1
                    )
                    blocks.insert(self._chance.randint(0, len(blocks)), boilerplate)
        body = "".join(blocks)
        body = self._chance.choice(
            [body, body, self._part("div", "content", body), f"<div>{body}</div>"]
        )
        title = self._chance.choices(["<h1>{}</h1>", "<h2>{}</h2>", ""], [6, 2, 2])[
            0
        ].format(self._text(8))
        if title and self._chance.random() < 0.15:
            title = self._part("header", "header", title)
        article = self._part(
            "article", "content", title + body, 0 if self._is_article_named else 1
        )
        return article.replace(">", f" {LABEL_ATTRIBUTE}>", 1)

    def _block(self) -> str:
        text = self._text(self._wordiness)
        variants = [
            self._paragraph(text),
            self._paragraph(f"{text} {self._link(3)} {self._text(10)}"),
            self._paragraph(self._text(3)),
            self._paragraph(self._link(6)) + self._paragraph(text),
            f"<h2>{self._text(5)}</h2>{self._paragraph(text)}",
            f"<div>{text}</div>",
            f"{text}<br>",
            f"<blockquote><p>{text}</p></blockquote>",
            f"<pre>{text}</pre>",
            f"<section><h3>{self._text(4)}</h3>{self._paragraphs(3)}</section>",
            f"<ul>{self._several(lambda: f'<li>{self._text(8)}</li>', 5)}</ul>",
            f"<table>{self._several(lambda: f'<tr><td>{self._text(2)}<td>{self._text(3)}', 4)}</table>",
        ]
        return self._chance.choices(variants, [24, 5, 2, 1, 3, 2, 2, 1, 1, 1, 1, 1])[0]

    def _header(self) -> str:
        site_name = self._chance.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        )
        site_name = site_name.format(
            self._chance.choice([self._link(2), self._text(4)])
        )
        return self._part(
            "header",
            "header",
            site_name + self._some(self._line, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("nav", "furniture", self._links(1), 0.1)

    def _sidebar(self) -> str:
        return self._part(
            "aside",
            "furniture",
            self._related() + self._some(self._line, self._advert, self._form),
        )

    def _related(self) -> str:
        teasers = self._several(
            lambda: self._part(
                "article", "content", f"<h3>{self._link(6)}</h3>{self._line()}"
            ),
            3,
        )
        return self._part(
            "aside",
            "furniture",
            f"<h3>{self._text(2)}</h3>{self._chance.choice([self._links(6), teasers])}",
        )

    def _advert(self) -> str:
        return self._part(
            "div",
            "furniture",
            self._chance.choice([self._text(12), self._link(8), self._line()]),
        )

    def _notice(self, opaque_prob: float = 0) -> str:
        return self._part(
            "div",
            "furniture",
            self._line() + self._some(lambda: self._link(2)),
            opaque_prob,
        )

    def _form(self) -> str:
        return f"<form>{self._some(self._line)}<label>{self._text(3)}</label><input></form>"

    def _comments(self) -> str:
        def generate_comment() -> str:
            body = self._line() if self._style == "opaque" else self._paragraphs(2, 50)
            body = f"<div>{self._link(2)} {self._text(2)}</div>{body}"
            return self._chance.choice(
                [
                    f"<div>{body}</div>",
                    f"<article>{body}</article>",
                    self._part("div", "comments", body),
                ]
            )

        return self._part(
            "div",
            "comments",
            f"<h3>{self._text(2)}</h3>{self._several(generate_comment, 6)}",
        )

    def _footer(self, opaque_prob: float = 0) -> str:
        return self._part(
            "footer",
            "furniture",
            self._some(lambda: self._links(2), self._line) + self._text(10),
            opaque_prob,
        )

    def _part(self, tag: str, cue: str, inner_html: str, opaque_prob: float = 0) -> str:
        """Wrap `inner_html` in this page's markup style, or in a plain div with probability `opaque_prob`."""
        if self._style == "opaque" or self._chance.random() < opaque_prob:
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f'<div class="{self._chance.choice(CUES[cue].split())}">{inner_html}</div>'
        )

    def _wrapped(self, inner_html: str, is_whole_page: bool = False) -> str:
        wrappers = [
            "{}",
            "<div>{}</div>",
            "<div><div>{}</div></div>",
            "<table><tr><td>{}</table>",
        ]
        if (is_whole_page or "<h1" in inner_html) and self._chance.random() < 0.08:
            return self._chance.choice(
                ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
            ).format(inner_html)
        return self._chance.choices(wrappers, [10, 5, 2, 1])[0].format(inner_html)

    def _links(self, num_words: int) -> str:
        link_list = (
            f"<ul>{self._several(lambda: f'<li>{self._link(num_words)}</li>', 6)}</ul>"
        )
        return self._chance.choice(
            [
                link_list,
                link_list,
                self._several(lambda: f"{self._link(num_words)} | ", 8),
            ]
        )

    def _paragraphs(self, max_count: int, num_words: int | None = None) -> str:
        return self._several(
            lambda: f"<p>{self._text(num_words or self._wordiness)}</p>", max_count
        )

    def _line(self) -> str:
        return f"<p>{self._text(12 if self._style == 'opaque' else 25)}</p>"

    def _link(self, num_words: int) -> str:
        return f'<a href="/">{self._text(num_words)}</a>'

    def _text(self, num_words: int) -> str:
        return "x" * (2 + int(6 * num_words * self._chance.lognormvariate(-0.3, 0.8)))

    def _several(self, factory: Callable[[], str], max_count: int) -> str:
        return "".join(factory() for _ in range(self._chance.randint(1, max_count)))

    def _some(self, *factories: Callable[[], str], odds: float = 0.5) -> str:
        return "".join(
            factory() for factory in factories if self._chance.random() < odds
        )
