"""Parse HTML into a tree of layout nodes and their text blocks.

The parser accepts any input, runs in linear time and implicitly closes unclosed elements. Plain paragraphs and
headings do not get their own nodes: their text is assigned to the enclosing container.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by category.
_RAW_TEXT_TAGS = _name_set(
    "script style title textarea noscript noframes noembed iframe template"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "p hgroup li dt dd pre blockquote figure figcaption caption summary address hr"
)
_LIST_AND_TABLE_TAGS = _name_set("ul ol dl table thead tbody tfoot tr td th")
_CONTAINER_TAGS = _name_set(
    "div section article main center details fieldset nav aside header footer form menu dialog"
)
_BLOCK_TAGS = _PROSE_TAGS | _LIST_AND_TABLE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = _name_set("html head body")

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, _name_set("p")),
    "li": _name_set("p li"),
    **dict.fromkeys(("dt", "dd"), _name_set("p dt dd")),
    **dict.fromkeys(("td", "th"), _name_set("p td th")),
    "tr": _name_set("p td th tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "nav aside header footer form menu dialog button select label svg object video audio canvas"
)
_BOILERPLATE_WORDS = _name_set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead footer contentinfo sidebar aside complementary widget
    related share sharing social cookie cookies consent notice popup modal dialog newsletter subscribe search
    comment comments commentlist reply replies respond discussion
    """)
# A class such as has-sidebar describes the page and not the element.
_MODIFIER_WORDS = _name_set("has with no layout tag category")
# On these tags, "header" means a section or table header rather than the page header.
_CONTENT_HEADER_TAGS = _HEADING_TAGS | _name_set("thead tr th")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """A layout element. Its ``key`` is a hash of its path and is stable across the pages of a site."""

    key: int
    parent: "Node | None" = None
    tag: str = ""
    label: str = ""
    is_furniture: bool = False
    # The outermost ancestor (or this node) marked as the article or main content.
    scope: "Node | None" = None
    # The labels of its children, in order.
    style: list[str] = field(default_factory=list)
    label_counts: dict[str, int] = field(default_factory=dict)
    characters: int = 0
    link_characters: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: ``nodes`` with parents before children, and (node, text) ``blocks`` in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]


def parse_page(html: str) -> Page:
    builder, pos = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    return Page(builder.nodes, builder.blocks)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_article)`` for an element.

    The label omits digits, since they vary between pages for the same element.
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are slugs of the heading text (e.g. related-work).
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("id", "class", "role")
    names = " ".join(attrs.get(attribute, "") for attribute in name_attrs).split()
    name_tokens = sorted(
        {
            tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(name))
            for name in names
        }
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    keywords = (
        _BOILERPLATE_WORDS - {"header"}
        if tag in _CONTENT_HEADER_TAGS
        else _BOILERPLATE_WORDS
    )
    has_keyword = any(
        keywords.intersection(words) and _MODIFIER_WORDS.isdisjoint(words)
        for words in name_tokens
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    label = ".".join([tag, *map("-".join, name_tokens)])
    return (
        label,
        is_hidden or tag in _BOILERPLATE_TAGS or (has_keyword and not is_main),
        is_main or tag == "article",
    )


class _PageBuilder:
    def __init__(self):
        self.nodes, self.blocks = [Node(0)], []
        # Stack of tracked open elements, each paired with the node that receives its text.
        self.open_elements = [("", self.nodes[0])]
        self.open_counts = Counter()
        self.pieces = []
        self.in_link = False
        self.after_break = False

    def add_text(self, text: str) -> None:
        tag, node = self.open_elements[-1]
        if tag in _BLOCK_TAGS or not tag:
            self.pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.after_break &= text.isspace()
            # Article titles often link to the article itself, so don't count them as link text.
            if self.in_link and not (tag == "h1" and node.scope):
                node.link_characters += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            tag, node = self.open_elements[-1]
            # Inline boilerplate collects no text, so the buffered text belongs to the enclosing block.
            node = node if tag in _BLOCK_TAGS or not tag else node.parent
            node.characters += len(text)
            self.blocks.append((node, text))
        self.pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single line break as a space and two consecutive ones as a paragraph break.
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True
            return
        label, is_boilerplate, is_article = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_elements[-1][0] in _IMPLIED_END_TAGS[tag]:
                self._pop()
            self.open_elements[-1][1].style.append(label)
        self.in_link |= tag == "a"
        parent_tag, node = self.open_elements[-1]
        if tag in _VOID_TAGS or (tag not in _BLOCK_TAGS and attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS:
            # An article's header is boilerplate, but the title inside it is article content.
            node = (
                node.parent
                if tag in _HEADING_TAGS and "header" in node.label and node.parent.scope
                else node
            )
            if (
                is_boilerplate
                or label != tag
                or tag in _CONTAINER_TAGS
                or (tag in _LIST_AND_TABLE_TAGS and not node.scope)
            ):
                node = self._add_node(node, tag, label, is_boilerplate, is_article)
        elif parent_tag in _BLOCK_TAGS or not parent_tag:
            if not is_boilerplate:
                return
            node = self._add_node(node, tag, label, True, False)
        self.open_elements.append((tag, node))
        self.open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self.in_link &= tag != "a" and tag not in _CONTAINER_TAGS
        if self.open_counts[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        if self.open_elements[-1][0] in _BLOCK_TAGS:
            self.end_block()
        tag, _ = self.open_elements.pop()
        self.open_counts[tag] -= 1
        return tag

    def _add_node(
        self, parent: Node, tag: str, label: str, is_boilerplate: bool, is_article: bool
    ) -> Node:
        """Add a child node. Sibling containers with the same label are keyed by position; paragraphs share a key."""
        parent.label_counts[label] = ordinal = parent.label_counts.get(label, 0) + (
            tag not in _PROSE_TAGS
        )
        node = Node(
            xxh3_64_intdigest(f"{label} {ordinal}".encode(), parent.key) >> 1,
            parent,
            tag,
            label,
            is_boilerplate,
        )
        node.scope = parent.scope or (node if is_article else None)
        self.nodes.append(node)
        return node
