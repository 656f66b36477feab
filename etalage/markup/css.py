"""The subset of CSS selectors needed for listing pages.

Supports tags, classes and ids; ``:nth-child(n)`` and ``:nth-of-type(n)``; and the descendant (space), ``>``, ``+``
and ``~`` combinators.
"""

import re
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

from etalage.markup.tree import Element, Page, decode_entities

_STEP_PATTERN = re.compile(
    r"\s*([>+~]?)\s*((?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*)(?::nth-(child|of-type)\((\d+)\))?"
)


class _SelectorStep(NamedTuple):
    combinator: str
    marks: frozenset[str]
    counted_among: str
    position: int


class Selector:
    """A parsed CSS selector. Unsupported syntax raises ``ValueError`` on construction."""

    def __init__(self, css: str):
        steps = _STEP_PATTERN.findall(css)
        if (
            not steps
            or steps[0][0]
            or _STEP_PATTERN.sub("", css).strip()
            or re.search(r"\)[^\s>+~]", css)
        ):
            raise ValueError(f"unsupported CSS selector: {css!r}")
        self.css = css
        self._steps = [
            _SelectorStep(combinator, _marks(compound), nth_kind, int(position or 0))
            for combinator, compound, nth_kind, position in steps
        ]

    def could_match(self, html: str) -> bool:
        """Check cheaply, without parsing, whether all of the selector's class names and ids occur in ``html``."""
        names = [
            token[1:]
            for step in self._steps
            for token in step.marks
            if token[0] in ".#"
        ]
        return all(name in html or name in decode_entities(html) for name in names)

    def is_found_in(self, html: str) -> bool:
        """Return whether any element in ``html`` matches the selector."""
        return self.could_match(html) and bool(self.matches(Page(html)))

    def matches(self, page: Page) -> list[int]:
        """Return the indexes of the page's matching elements in ascending order."""
        matched: list[Element] = []
        for step_index, (combinator, required_tokens, nth_kind, position) in enumerate(
            self._steps
        ):
            anchors = matched
            matched = [
                element
                for tokens, elements in page.by_marks.items()
                if required_tokens <= tokens
                for element in elements
            ]
            if nth_kind:
                matched = [
                    element
                    for element in matched
                    if _is_nth(element, position, nth_kind == "of-type")
                ]
            if step_index:
                matched = list(_filter_by_combinator(matched, combinator, anchors))
            if not matched:
                break
        return sorted([element.index for element in matched])


def _marks(compound: str) -> frozenset[str]:
    return frozenset(
        token if token[0] in ".#" else token.lower()
        for token in re.findall(r"[.#]?[\w-]+", compound)
    )


def _is_nth(element: Element, position: int, of_type: bool) -> bool:
    sibling, count = element, 0
    while sibling and count <= position:
        count += not of_type or sibling.tag.name == element.tag.name
        sibling = sibling.previous
    return count == position


def _filter_by_combinator(
    elements: list[Element], combinator: str, anchors: list[Element]
) -> Iterator[Element]:
    """Yield the ``elements`` that are related to any of the ``anchors`` by ``combinator``."""
    get_next_node = attrgetter("previous" if combinator in ("+", "~") else "parent")
    adjacent_only = combinator in ("+", ">")
    # Memoize results and stop at the first known element, to avoid repeatedly traversing long pages.
    reaches_anchor = {None: False, **dict.fromkeys(anchors, True)}
    for element in elements:
        node = get_next_node(element)
        while not adjacent_only and node not in reaches_anchor:
            node = get_next_node(node)
        if not adjacent_only:
            reaches_anchor.setdefault(element, reaches_anchor[node])
        if reaches_anchor.get(node):
            yield element
