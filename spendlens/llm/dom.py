"""A lenient HTML parser that keeps only what content extraction needs: nested containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Generic layout elements beyond this depth are flattened into their ancestor, as in browsers. Their text is kept.
MAX_DEPTH = 100
# Main-content, boilerplate and hidden elements may nest deeper, up to this total container depth.
MAX_NESTING = 2 * MAX_DEPTH

# Tags by role: boilerplate and widgets (never main content), other layout elements, and paragraphs.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_WIDGET_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
_LAYOUT_TAGS = {
    "article",
    "center",
    "details",
    "div",
    "fieldset",
    "main",
    "section",
    "td",
    "th",
    "tr",
}
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _LAYOUT_TAGS
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table ul".split()
)
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate, and keywords that only describe layout.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
_LAYOUT_WORDS = set(
    "area bar bottom box container left links list main page posts right section site slot top".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe|template)(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementTraits(NamedTuple):
    """Element properties parsed from a start tag. Elements match only if their labels (tag and class) are equal."""

    tag: str
    label: str
    furniture: bool = False
    hidden: bool = False


class TextBlock(NamedTuple):
    """A run of text with the traits of its enclosing element and the number of characters inside links."""

    traits: ElementTraits
    text: str
    linked: int


@dataclass(eq=False, slots=True)
class Container:
    """A layout element with its text blocks and child containers in document order."""

    traits: ElementTraits
    parts: list[TextBlock | Container] = field(default_factory=list)
    depth: int = 1

    @property
    def children(self) -> list[Container]:
        """The direct child containers."""
        return [part for part in self.parts if isinstance(part, Container)]

    def descendants(self) -> Iterator[Container]:
        """Yield this container and all of its descendants."""
        yield self
        for child in self.children:
            yield from child.descendants()

    def blocks(self) -> list[TextBlock]:
        """Return all text blocks in this subtree, in no particular order."""
        return [
            part
            for node in self.descendants()
            for part in node.parts
            if isinstance(part, TextBlock)
        ]


def _words(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(names)}


@lru_cache(maxsize=4096)
def _parse_traits(tag: str, attribute_text: str) -> ElementTraits:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    classes, element_id, role, style = (
        attributes.get(name, "") for name in ("class", "id", "role", "style")
    )
    keywords = _words(
        " ".join(
            [
                role,
                *(
                    name
                    for name in classes.split()
                    if not _DESCRIPTIVE_CLASS.search(name)
                ),
            ]
        )
    )
    # An id may be generated from a heading, like "social-history", so use it only if all its words are keywords.
    if _words(element_id) <= _BOILERPLATE_WORDS | _LAYOUT_WORDS:
        keywords |= _words(element_id)
    return ElementTraits(
        role if role in ("article", "main") else tag,
        ".".join([tag, *_NAME_WORD.findall(classes)]),
        tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(_BOILERPLATE_WORDS),
        tag in _WIDGET_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(style)),
    )


class _TreeBuilder:
    """Builds a tree from tags and text in document order. Tolerates missing, unmatched and misnested end tags."""

    def __init__(self) -> None:
        self.root = Container(ElementTraits("body", "body"))
        self._open: list[tuple[str, ElementTraits, Container]] = [
            ("", self.root.traits, self.root)
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_within = 0

    def text(self, text: str) -> None:
        """Append text to the current block, unless it is inside a skipped inline element."""
        if not self._muted_depth:
            self._pieces.append(
                text := (
                    unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            )
            self._linked += self._in_link * len(text)

    def start(self, tag: str, attribute_text: str) -> None:
        """Open an element."""
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            traits = _parse_traits(tag, attribute_text)
            self._open.append((tag, traits, self._container_for(tag, traits)))
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._in_link = True
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attribute_text.endswith("/")
        ):
            if (traits := _parse_traits(tag, attribute_text)).hidden or (
                traits.furniture and not self._open_tags["pre"]
            ):
                self._muted_tag, self._muted_depth, self._muted_within = (
                    tag,
                    1,
                    len(self._open),
                )

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any elements still open inside it."""
        if self._open_tags[tag]:
            self.end_block()
            self._in_link = False
            while self._close() != tag:
                continue
        elif tag in ("p", "br"):
            self.end_block()
        elif tag == "a":
            self._in_link = False
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag

    def end_block(self) -> None:
        """Flush the buffered text into a block, collapsing whitespace."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                _, traits, container = self._open[-1]
                container.parts.append(
                    TextBlock(traits, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _container_for(self, tag: str, traits: ElementTraits) -> Container:
        """Return the container for a newly opened element's text, creating one if needed."""
        parent = self._open[-1][2]
        is_layout = tag in _CONTAINER_TAGS and (
            len(self._open) < MAX_DEPTH or traits.tag in ("article", "main")
        )
        if not (is_layout or traits.furniture or traits.hidden):
            return parent
        child = Container(traits, depth=parent.depth + 1)
        if child.depth <= MAX_NESTING:
            parent.parts.append(child)
            return child
        # Text in a detached container is dropped. Nested boilerplate may wrap the article, so flatten it instead.
        return (
            child
            if traits.hidden or (traits.furniture and not parent.traits.furniture)
            else parent
        )

    def _close(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        if len(self._open) < self._muted_within:
            self._muted_depth = 0
        return tag


def parse(html: str) -> Container:
    """Parse a page into a container tree, dropping scripts, styles, comments and the title. Accepts any string."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            builder.text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attribute_text = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attribute_text)
    builder.text(html[offset:])
    builder.end_block()
    return builder.root
