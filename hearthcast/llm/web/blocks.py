"""Parse a page into a sequence of leaf blocks: runs of text uninterrupted by block-level tags."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a paragraph.
IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in tag names, classes, ids and ARIA roles, grouped by the page section they indicate.
SECTION_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored",
    "article": "article content entry main post story",
    "comments": "comment comments discussion replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe",
    "header": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "sidebar": "aside complementary rail recommended related share sharing side sidebar social tags widget",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# How a block relates to the previous one: same container, same page section, or different section.
N_EDGE_KINDS = 3


class Page(NamedTuple):
    """The text, feature names and incoming edge kind of each block in a page."""

    texts: list[str]
    features: list[list[str]]
    edges: list[int]


def read_page(html: str | None) -> Page:
    """Parse possibly malformed HTML into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html or ""))
    parser.close()
    parser.end_block()
    blocks = parser.blocks

    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[block.element.container] += len(block.text) - block.n_linked
    candidate_lengths = [
        n_chars
        for container, n_chars in prose_lengths.items()
        if container.part in ("none", "article")
    ]
    max_prose_length = max([1, *(candidate_lengths or prose_lengths.values())])
    article_markup = (
        "marked"
        if any(block.element.part == "article" for block in blocks)
        else "unmarked"
    )

    features, edges = [], []
    for (text, n_linked, element), (_, _, previous) in zip(blocks, blocks[:1] + blocks):
        share_bucket = bisect(
            (0.1, 0.4, 0.99), prose_lengths[element.container] / max_prose_length
        )
        features.append(
            [
                *element.context,
                f"tag={element.block_tag}",
                f"part={element.part},{article_markup}",
                f"part={element.part},{'title' if element.block_tag == 'h1' else 'text'}",
                f"length={bisect((12, 30, 80, 200), len(text))}",
                f"links={bisect((0.01, 0.4, 0.75), n_linked / len(text))}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
                f"share={share_bucket}",
                f"share={share_bucket},{element.part},{article_markup}",
            ]
        )
        edges.append(
            2
            if element.part != previous.part
            else int(element.container is not previous.container)
        )
    return Page([block.text for block in blocks], features, edges)


@dataclass(eq=False, slots=True)
class _Element:
    """An open element and its inherited state, stored to avoid traversing ancestors for each block."""

    tag: str = ""
    block_tag: str = "body"
    container: "_Element | None" = None
    part: str = "none"
    context: tuple[str, ...] = ("bias",)
    is_link: bool = False
    is_hidden: bool = False


class _Block(NamedTuple):
    text: str
    n_linked: int
    element: _Element


class _BlockParser(HTMLParser):
    # Elements that group paragraphs, rather than form or structure a single paragraph.
    CONTAINERS = frozenset(
        "article aside div footer form header main nav section td".split()
    )

    def __init__(self) -> None:
        super().__init__()
        root = _Element()
        root.container = root
        self.open, self.n_open = [root], Counter()
        self.blocks: list[_Block] = []
        self.pieces: list[str] = []
        self.n_linked = 0
        self.longest = 0
        self.holder = root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self.end_block()
            while (
                self.open[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, "").split())
                and tag != "br"
            ):
                self.handle_endtag(self.open[-1].block_tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self.open.append(self._element(tag, dict(attrs), self.open[-1]))
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self.end_block()
        while self.n_open[tag]:
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.is_hidden:
            self.pieces.append(data)
            length = len(data.strip())
            self.n_linked += length * element.is_link
            if length > self.longest:
                self.longest, self.holder = length, element

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Finish the current block and attribute it to the element that contains its longest text fragment."""
        if self.longest:
            text = " ".join("".join(self.pieces).split())
            self.blocks.append(_Block(text, min(self.n_linked, len(text)), self.holder))
        self.pieces, self.n_linked, self.longest = [], 0, 0

    def _element(
        self, tag: str, attributes: dict[str, str | None], parent: _Element
    ) -> _Element:
        tokens, is_hidden = [tag], tag in UNRENDERED_TAGS
        if attributes:
            # Ignore heading ids, which just repeat the heading text, as in "related-work".
            hint_attributes = (
                ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
            )
            hint_text = " ".join(attributes.get(name) or "" for name in hint_attributes)
            tokens += map(
                str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", hint_text))
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )

        # Other sections take precedence over "article", as in "main-menu" or "comment-content".
        section = min(
            (
                _SECTION_BY_KEYWORD[token]
                for token in tokens
                if token in _SECTION_BY_KEYWORD
            ),
            key="article".__eq__,
            default=None,
        )
        new_features = (
            [f"in={section}", f"in={parent.part}>{section}"]
            if section and section != parent.part
            else []
        )
        if tag in BLOCK_LEVEL_TAGS:
            new_features.append(f"under={tag}")
        context = parent.context + tuple(
            name for name in new_features if name not in parent.context
        )
        block_tag = tag if tag in BLOCK_LEVEL_TAGS else parent.block_tag
        is_link = "href" in attributes and tag == "a"
        element = _Element(
            tag,
            block_tag,
            None,
            section or parent.part,
            context,
            parent.is_link or is_link,
            parent.is_hidden or is_hidden,
        )
        element.container = element if tag in self.CONTAINERS else parent.container
        return element
