"""Splitting a page into text blocks and assigning them slot ids that are consistent across a host's pages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

from spendlens.llm.dom import TextBlock, Container, parse
from spendlens.llm.tree_matching import Tree, match

# An untitled <article> with less than this share of a page's text is a teaser for another page.
_TEASER_SHARE = 0.25
_PROSE_TAGS = {"p", "h1"}


def _count_non_link_chars(blocks: list[TextBlock]) -> int:
    """Count the characters outside links."""
    return sum(len(block.text) - block.linked for block in blocks)


def _find_titles(container: Container) -> list[TextBlock]:
    return [block for block in container.blocks() if block.traits.tag == "h1"]


def _wraps_content(container: Container, page_chars: int) -> bool:
    """Return whether an element marked as boilerplate, such as a form wrapping the page, contains the main content."""
    if container.traits.tag in ("aside", "footer", "header", "nav"):
        return False
    tags = {descendant.traits.tag for descendant in container.descendants()}
    is_likely_content = (
        container.traits.tag == "article"
        or 2 * _count_non_link_chars(container.blocks()) > page_chars
    )
    return "main" in tags or (is_likely_content and bool(_find_titles(container)))


def _strip_boilerplate(
    container: Container, page_chars: int, in_content: bool = False
) -> None:
    """Remove elements that the markup identifies as hidden or boilerplate, keeping the title in an article's header."""
    parts = []
    for part in container.parts:
        if isinstance(part, TextBlock):
            parts.append(part)
        elif part.traits.hidden:
            continue
        elif not part.traits.furniture or _wraps_content(part, page_chars):
            _strip_boilerplate(
                part, page_chars, in_content or part.traits.tag in ("article", "main")
            )
            parts.append(part)
        elif in_content and "header" in part.traits.label:
            parts.extend(_find_titles(part))
    container.parts = parts


def shape(container: Container) -> Tree:
    """Build the tree of a container's labels."""
    return Tree(container.traits.label, tuple(map(shape, container.children)))


class _ContainerLocation(NamedTuple):
    """A container's id (``name``), the path of container ids from the root, and whether it is in the main article."""

    name: int
    path: list[int]
    in_article: bool = False
    path_ended: bool = False

    def name_of(self, path_segment: str) -> int:
        """Return the hashed id of a child of this container."""
        return xxhash.xxh3_64_intdigest(path_segment.encode(), seed=self.name) >> 1

    def inside(self, path_segment: str) -> _ContainerLocation:
        """Return the location of a child container."""
        child_id = self.name_of(path_segment)
        return self._replace(
            name=child_id, path=self.path if self.path_ended else [*self.path, child_id]
        )


class Page:
    """A parsed page, stripped of the boilerplate that its markup identifies.

    Attributes:
        root: The root of the remaining DOM tree.
        article: The element that the markup identifies as the main content, if any.
    """

    def __init__(self, html: bytes | None):
        self.root = parse((html or b"").decode(errors="replace"))
        _strip_boilerplate(self.root, _count_non_link_chars(self.root.blocks()))
        teaser_threshold = _TEASER_SHARE * _count_non_link_chars(self.root.blocks())
        articles = [
            descendant
            for descendant in self.root.descendants()
            if descendant.traits.tag == "article"
        ]
        scores = {
            article: (
                bool(_find_titles(article)),
                _count_non_link_chars(article.blocks()),
            )
            for article in articles
        }
        candidates = (
            article
            for article in articles
            if scores[article] > (False, teaser_threshold)
        )
        self.article = max(candidates, key=scores.get, default=None)
        self._is_titled = self.article is not None and scores[self.article][0]
        if self.article:
            # Relabel the article so that it aligns with the main article of other pages, not with a sibling teaser.
            self.article.traits = self.article.traits._replace(
                label=f"{self.article.traits.label} main"
            )

    def slots(self, template: Tree) -> list[dict]:
        """Return the text blocks in page order, each with its ``slot`` and its ``path`` of ancestor containers.

        A container's id derives from the ``template`` node it matches, or from its label if unmatched. Paths and
        weights are used to infer a host's content region. A path therefore ends at the main article, which a region
        must not split, and blocks outside a titled article have zero ``weight``. A path also ends above an unmatched
        container that shares its label with a sibling, since that id denotes part of a run rather than one container.
        """
        return list(
            self._place(
                self.root, shape(self.root), template, _ContainerLocation(0, [0])
            )
        )

    def _place(
        self,
        container: Container,
        tree: Tree,
        template: Tree,
        location: _ContainerLocation,
    ) -> Iterator[dict]:
        if container.traits.tag == "article":
            is_main = container is self.article
            location = location._replace(
                in_article=is_main, path_ended=location.path_ended or is_main
            )
        template_indices = {
            page_pos: template_pos
            for template_pos, page_pos in match(template, tree).pairs
        }
        children = enumerate(tree.children)
        label_counts = Counter(child.label for child in tree.children)
        for part in container.parts:
            if isinstance(part, Container):
                child_index, child = next(children)
                template_index = template_indices.get(child_index)
                child_template = (
                    Tree(child.label)
                    if template_index is None
                    else template.children[template_index]
                )
                parent_location = (
                    location._replace(path_ended=True)
                    if template_index is None and label_counts[child.label] > 1
                    else location
                )
                yield from self._place(
                    part,
                    child,
                    child_template,
                    parent_location.inside(f"{template_index} {child.label}"),
                )
            elif (
                location.in_article
                or part.traits.tag in _PROSE_TAGS
                or 2 * part.linked <= len(part.text)
            ):
                yield {
                    "text": part.text,
                    "slot": location.name_of(part.traits.label),
                    "path": location.path,
                    "weight": (
                        len(part.text) - part.linked
                        if location.in_article or not self._is_titled
                        else 0
                    ),
                    "in_article": location.in_article,
                    "is_title": part.traits.tag == "h1",
                }
