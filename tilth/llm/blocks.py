"""Extract leaf text blocks from an HTML page, with features for boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose text is skipped.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords found in tags, classes, ids and roles, grouped by category. Each category is one feature.
_CATEGORY_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar topbar",
    "header": "banner brand hdr header logo masthead",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "cmt comment commentlist comments discussion disqus replies reply respond responses thread",
    "extras": "author byline meta share sharing social tags",
}
_CATEGORY_BY_KEYWORD = {
    keyword: category
    for category, keywords in _CATEGORY_KEYWORDS.items()
    for keyword in keywords.split()
}
_BOILERPLATE_FEATURES = frozenset(
    {
        "in:form",
        *(
            f"theme:{category}"
            for category in _CATEGORY_KEYWORDS
            if category != "content"
        ),
    }
)
_NESTED_SUFFIX = ":nested"
_IDENTIFIER_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_TERMINATORS = tuple(".!?。！？")

# A block's DOM relationship to the previous block.
SIBLING, COUSIN, DISTANT = range(3)


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM node. ``box`` is its nearest block ancestor; ``prose`` counts non-link characters in its subtree."""

    tag: str
    box: _Element | None
    ancestry: frozenset[str]
    unread: bool = False
    prose: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    features: list[str]
    relation: int


class _LeafBlockParser(HTMLParser):
    """Collects each text span between block boundaries, with its link text length and enclosing element."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("html", None, frozenset())
        self.root.box = self.root
        self.boxes: list[_Element] = []
        self.leaves: list[tuple[str, int, _Element, frozenset[str]]] = []
        self.title = ""
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, frozenset[str]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_leaf()
            while (
                open_tag := self._box().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        tokens = [tag, *map(str.lower, _IDENTIFIER_TOKEN_PATTERN.findall(identifiers))]
        features = {
            f"in:{tag}",
            *(
                f"theme:{_CATEGORY_BY_KEYWORD[token]}"
                for token in tokens
                if token in _CATEGORY_BY_KEYWORD
            ),
        }
        ancestry = parent.ancestry.union(
            features,
            (
                f"{name}{_NESTED_SUFFIX}"
                for name in features & parent.ancestry & _BOILERPLATE_FEATURES
            ),
        )
        is_skipped = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        element = _Element(tag, self._box(), ancestry, parent.unread or is_skipped)
        if tag in _BLOCK_TAGS:
            self.boxes.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_leaf()
        # The end tag of a misnested formatting element does not close blocks opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a"
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_leaf()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._pieces.append((data, element.ancestry))
        elif element.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...`` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_leaf()
        for element in reversed(self.boxes):
            element.box.prose += element.prose

    def _box(self) -> _Element:
        element = self._open[-1]
        return element if element.tag in _BLOCK_TAGS else element.box

    def _end_leaf(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            link_chars = min(
                len(text),
                sum(len(data) for data, ancestry in fragments if "in:a" in ancestry),
            )
            common_ancestry = frozenset.intersection(
                *(ancestry for data, ancestry in fragments if not data.isspace())
            )
            self._box().prose += len(text) - link_chars
            self.leaves.append((text, link_chars, self._box(), common_ancestry))


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _LeafBlockParser()
    parser.feed(html)
    parser.close()
    non_link_chars: Counter[_Element] = Counter()
    for text, link_chars, element, _ in parser.leaves:
        non_link_chars[element.box] += len(text) - link_chars
    main_container = max(non_link_chars, key=non_link_chars.get, default=None)
    headline = next(
        (
            element
            for _, link_chars, element, _ in parser.leaves
            if element.tag == "h1" and not link_chars
        ),
        None,
    )
    landmarks = {"in:article", "in:main"} & {
        name for *_, ancestry in parser.leaves for name in ancestry
    }
    # A form or "with-sidebar" class enclosing both the headline and main text is a layout wrapper, not boilerplate.
    layout_features = (
        _BOILERPLATE_FEATURES & headline.ancestry & main_container.ancestry
        if headline
        else frozenset()
    )
    blocks = []
    prev_lineage = ()
    headline_position = "before" if headline else "none"
    for text, link_chars, element, ancestry in parser.leaves:
        lineage = (element, element.box, element.box.box)
        headline_position = "after" if element is headline else headline_position
        features = [
            *{name.removesuffix(_NESTED_SUFFIX) for name in ancestry - layout_features},
            *(f"outside:{name}" for name in landmarks - ancestry),
            f"tag:{element.tag}",
            f"parent:{element.box.tag}",
            f"words:{min(text.count(' ').bit_length(), 7)}",
            f"linked:{-(-4 * link_chars // len(text))}",
            f"sentence:{text.endswith(_SENTENCE_TERMINATORS)}",
            f"copyright:{'©' in text}",
            f"titled:{element.tag in ('h1', 'h2') and text in parser.title}",
            f"headline:{headline_position}",
            f"by-headline:{headline is not None and headline.box in lineage}",
            f"densest:{lineage.index(main_container) if main_container in lineage else 'apart'}",
            f"share:{5 * element.box.prose // (parser.root.prose + 1)}",
        ]
        relation = (
            SIBLING
            if element.box in prev_lineage[1:2]
            else COUSIN if set(lineage) & set(prev_lineage) else DISTANT
        )
        blocks.append(Block(text, features, relation))
        prev_lineage = lineage
    return blocks
