"""The block structure of a web page, and the features of its nodes, for use inside tasks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

# Marks the main content in a labelled page; the value "false" takes a part of it out again.
LABEL_ATTRIBUTE = "data-main-content"

# Elements that begin a block, by their role. All others are inline and only lend their text.
_ROLES = {
    "container": "div section center details summary dialog fieldset hgroup",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "header": "header",
    "furniture": "nav menu aside footer address",
    "form": "form",
}
_ROLE_BY_TAG = {
    tag: index for index, tags in enumerate(_ROLES.values()) for tag in tags.split()
}
_TEXT_ROLE = len(_ROLES)

# Words in tag names, classes, ids and ARIA roles that hint at a node's part in the page.
CUES = {
    "content": "article articlebody main content entry post story body text blog",
    "header": "header masthead topbar banner",
    "furniture": """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc skip footer foot
        contentinfo colophon copyright legal aside sidebar side rail widget widgets complementary related recommended
        popular trending share sharing social tags cookie cookies consent gdpr notice alert modal popup dialog overlay
        disclaimer ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo promotion newsletter
        subscribe signup login search""",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "form": "form",
}
_CUE_BIT_BY_WORD = {
    word: 1 << index
    for index, words in enumerate(CUES.values())
    for word in words.split()
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_ADVERT = re.compile(r"\b(?:ads?|advert|advertisement|adsbygoogle|sponsored)\b")

_CUE_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg iframe object select textarea button".split()
)
# A start tag ends the nearest open element of the first kinds, unless one of the second kinds lies between.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}


class Page(HTMLParser):
    """The block elements and runs of text of a page, as lists in page order. Node 0 stands for the whole page.

    End tags that HTML lets authors leave out are supplied, and stray ones are ignored. What a reader never sees as
    text, such as scripts, controls and hidden elements, gets no node, and neither does an advert within a line.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.roles = [0]
        self.cues = [0]
        self.texts = [""]
        self.linked = [0]
        self.marks = [False]
        self._open: list[tuple[str, int]] = [("", 0)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unread, self._open_in_unread = "", Counter()
        self.feed(_sanitise_html(html))
        self.close()
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag == self._unread
            and (tag == "p" or tag in _IMPLIED_END_TAGS)
            and self._open_in_unread.total() == 1
        ):
            self._unread = ""
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
        elif self._unread:
            self._open_in_unread[tag] += 1
        elif tag in _SKIPPED_TAGS or (
            attrs and tag not in ("html", "body") and _is_skipped(tag, attrs)
        ):
            self._unread, self._open_in_unread = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _ROLE_BY_TAG:
            self._begin_block(tag, attrs)
        elif tag == "body":
            self.marks[0] = LABEL_ATTRIBUTE in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread and self._open_in_unread[tag]:
            self._open_in_unread[tag] -= 1
            self._unread = self._unread if self._open_in_unread[self._unread] else ""
        elif tag == "a":
            self._in_link = False
        elif tag in _ROLE_BY_TAG:
            self._end_text()
            self._end_blocks(self._depth_of({tag}))

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def _begin_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        if self._open[-1][0] == "p":
            self._end_blocks(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            ended, shielding = map(self._depth_of, _IMPLIED_END_TAGS[tag])
            self._end_blocks(ended if ended > shielding else 0)
        cues = _CUE_BIT_BY_WORD.get(tag, 0)
        is_marked = self.marks[self._open[-1][1]]
        for name, value in attrs:
            if name == LABEL_ATTRIBUTE:
                is_marked = value != "false"
            elif name in _CUE_ATTRIBUTES:
                for word in _WORD.findall(value or ""):
                    cues |= _CUE_BIT_BY_WORD.get(word.lower(), 0)
        self._add(_ROLE_BY_TAG[tag], cues, "", 0, is_marked)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, len(self.parents) - 1))

    def _depth_of(self, tags: set[str]) -> int:
        """The depth of the innermost open element among `tags`, or 0."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_blocks(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()
            self._in_link, self._unread = False, ""

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    _TEXT_ROLE,
                    0,
                    text,
                    min(self._link_chars, len(text)),
                    self.marks[self._open[-1][1]],
                )
            self._pieces, self._link_chars = [], 0

    def _add(
        self, role: int, cues: int, text: str, linked: int, is_marked: bool
    ) -> None:
        self.parents.append(self._open[-1][1])
        self.roles.append(role)
        self.cues.append(cues)
        self.texts.append(text)
        self.linked.append(linked)
        self.marks.append(is_marked)


def _sanitise_html(html: str) -> str:
    """Treat as browsers do what the standard parser fails on: marked sections, endless numbers and a cut-off tag."""
    cut_off = _TAG_START.search(html, html.rfind(">") + 1)
    return _OVERLONG_CHAR_REF.sub(
        "&#xFFFD", html[: cut_off.start() if cut_off else None].replace("<![", "<!-[")
    )


def _is_skipped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    values = {name: value or "" for name, value in attrs}
    is_inline_advert = tag not in _ROLE_BY_TAG and _ADVERT.search(
        values.get("class", "")
    )
    return bool(
        "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
        or is_inline_advert
    )


class Forest:
    """The nodes of several pages as arrays, so that all their features are computed at once.

    The nodes are in page order, so the subtree of node `i` is the range from `i` to `ends[i]`.
    """

    def __init__(self, pages: list[Page]):
        sizes = [len(page.parents) for page in pages]
        self.roots = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        self.texts = [text for page in pages for text in page.texts]
        self.parents, self.roles, self.cues, self.linked, self.marks = (
            np.array([value for page in pages for value in getattr(page, name)])
            for name in ("parents", "roles", "cues", "linked", "marks")
        )
        self.parents += self.roots
        self.nodes = np.arange(len(self.parents))
        ends = (self.nodes + 1).tolist()
        for node, parent in zip(
            reversed(range(len(ends))), self.parents[::-1].tolist()
        ):
            ends[parent] = max(ends[parent], ends[node])
        self.ends = np.array(ends)

    def labels(self) -> np.ndarray:
        """Whether a node's subtree holds text that is marked as main content."""
        return self.below(self.marks & (self.roles == _TEXT_ROLE)) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sums over each node's subtree."""
        before = np.concatenate([[0], np.cumsum(values)])
        return before[self.ends] - before[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sums over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """A row per node: its role, its cues, its subtree's density, its depth and how it stands among its siblings."""
        parents = self.parents
        roots = self.roots
        is_text = self.roles == _TEXT_ROLE
        own_chars = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        chars = self.below(own_chars)
        linked = self.below(self.linked)
        count = self.ends - self.nodes
        prose = chars - linked
        is_child = self.nodes != roots
        page_share = prose / (prose[roots] + 1)
        link_density = linked / (chars + 1)
        is_title = self.roles == _ROLE_BY_TAG["h1"]
        titles = self.below(is_title)
        # A run of text goes by the role of its element.
        role = np.where(is_text, self.roles[parents], self.roles)

        # On a node around all the text, or most of it and the title, a cue names the layout, as "has-sidebar" does.
        is_wrapper = (page_share > 0.5) & (titles > 0) | (prose == prose[roots])
        own_cues = [self.cues >> index & 1 for index in range(len(CUES))]
        inherited = [
            self.above(own * (~is_wrapper | (name == "content"))) > 0
            for name, own in zip(CUES, own_cues)
        ]
        is_plain = ~np.any(inherited[1:], axis=0)
        plain = self.below((own_chars - self.linked) * is_plain)
        is_article = (
            np.isin(self.roles, [_ROLE_BY_TAG["article"], _ROLE_BY_TAG["main"]])
            & is_plain
        )
        titles_so_far = np.cumsum(is_title)

        kinds = parents * (_TEXT_ROLE + 1) + self.roles
        largest_sibling = np.zeros(len(parents))
        np.maximum.at(largest_sibling, parents, prose * is_child * 1.0)
        # A paragraph is a run of text, or any element that holds just one.
        paragraphs = np.bincount(
            parents, plain * (count <= 2) * is_child, len(parents)
        ) / (plain[roots] + 1)
        context = [
            link_density,
            page_share,
            plain / (plain[roots] + 1),
            paragraphs,
            titles > 0,
        ]
        columns = [
            is_text,
            *(role == index for index in range(len(_ROLES))),
            *own_cues,
            *inherited,
            *(
                self.above(is_article) > 0,
                self.below(is_article) > 0,
                self.below(is_article)[roots] > 0,
            ),
            *(self.below(own_cues[0]) > 0, self.below(own_cues[0])[roots] > 0),
            *(
                chars,
                plain,
                chars / count,
                self.above(is_child),
                titles_so_far > titles_so_far[roots],
            ),
            *(
                np.bincount(parents)[parents],
                np.bincount(kinds)[kinds],
                prose / (largest_sibling[parents] + 1),
            ),
            *(
                values[nodes]
                for values in context
                for nodes in (self.nodes, parents, parents[parents])
            ),
            titles[roots] > 0,
        ]
        return np.array(columns, np.float32).T
