"""Sitemaps: JSON extraction specs that allow a new site to be added without code changes.

A sitemap lists selectors. Each has an ``id``, a ``type``, its ``parentSelectors`` ('_root' for the page), a CSS
``selector`` and a ``multiple`` flag:

- ``SelectorElement`` scopes its children to an element. With ``multiple``, it produces one record per match.
- ``SelectorText`` extracts visible text, and ``SelectorElementAttribute`` the attribute named by ``extractAttribute``.
  With ``multiple``, all matches are joined with newlines. ``regex`` keeps only its first match in the value.
- ``SelectorLink`` extracts a URL, and its children extract from the linked page. With ``multiple``, it produces one
  record per link.
"""

import json
from dataclasses import dataclass, replace
from importlib import resources

from etalage.markup.css import Selector

ROOT = "_root"
ELEMENT = "SelectorElement"
TEXT = "SelectorText"
ATTRIBUTE = "SelectorElementAttribute"
LINK = "SelectorLink"


@dataclass(frozen=True)
class Step:
    """A sitemap selector and its child selectors."""

    id: str
    type: str
    css: str = ""
    multiple: bool = False
    attribute: str = ""
    regex: str = ""
    children: tuple["Step", ...] = ()

    @property
    def repeats(self) -> bool:
        """Whether each match produces a separate record."""
        return self.multiple and self.type in (ELEMENT, LINK)

    def descendants(self) -> list["Step"]:
        """Return this step and all of its descendants in pre-order."""
        return [
            self,
            *[step for child in self.children for step in child.descendants()],
        ]

    def branches(self) -> list["Step"]:
        """Split this step into copies in which all repeating steps lie on a single path.

        Repeating steps in sibling subtrees produce separate records, never the Cartesian product of their matches.
        """
        repeating = [
            child
            for child in self.children
            if any(step.repeats for step in child.descendants())
        ]
        non_repeating = [child for child in self.children if child not in repeating]
        return [
            replace(self, children=(*non_repeating, branch))
            for child in repeating
            for branch in child.branches()
        ] or [self]


@dataclass(frozen=True)
class Sitemap:
    """A validated extraction spec. ``start_urls`` may contain page ranges such as '[1-5]'."""

    start_urls: tuple[str, ...]
    root: Step

    @property
    def columns(self) -> list[str]:
        """The output column names: the ids of the steps that extract a value."""
        return list(
            dict.fromkeys(
                step.id for step in self.root.descendants() if step.type != ELEMENT
            )
        )

    @property
    def follows_links(self) -> bool:
        """Whether any value is extracted from a linked page."""
        return any(
            step.type == LINK and step.children for step in self.root.descendants()
        )

    @classmethod
    def from_json(cls, text: str) -> "Sitemap":
        """Parse a sitemap from JSON, raising ``ValueError`` if it is invalid or unsupported."""
        spec = json.loads(text)
        entries = spec.get("selectors") or []
        ids = [ROOT, *[entry.get("id") for entry in entries]]
        if len(set(ids)) < len(ids) or not all(ids):
            raise ValueError("every selector needs an id of its own")
        for entry in entries:
            _validate_entry(entry, ids)
        start_urls = spec.get("startUrl", [])
        sitemap = cls(
            (start_urls,) if isinstance(start_urls, str) else tuple(start_urls),
            Step(ROOT, ELEMENT, children=_build_child_steps([ROOT], entries)),
        )
        if unreachable := set(ids) - {step.id for step in sitemap.root.descendants()}:
            raise ValueError(
                f"selectors {sorted(unreachable)} don't descend from {ROOT}"
            )
        if not sitemap.columns:
            raise ValueError("the sitemap reads no value")
        for branch in sitemap.root.branches():
            if len({step.id for step in branch.descendants()}) < len(
                branch.descendants()
            ):
                raise ValueError(
                    "a selector would fill the same column of a record through two parents"
                )
        return sitemap

    @classmethod
    def bundled(cls, source: str) -> "Sitemap":
        """Load the sitemap bundled with the package for ``source`` ('livres' or 'vehicules')."""
        return cls.from_json(
            resources.files("etalage")
            .joinpath(f"sitemaps/{source}.json")
            .read_text("utf-8")
        )


def _validate_entry(entry: dict, ids: list[str]) -> None:
    if entry.get("type") not in (ELEMENT, TEXT, ATTRIBUTE, LINK):
        raise ValueError(
            f"selector {entry['id']!r} has the unknown type {entry.get('type')!r}"
        )
    if unknown_parents := set(entry.get("parentSelectors", [])) - set(ids):
        raise ValueError(
            f"selector {entry['id']!r} has the unknown parents {sorted(unknown_parents)}"
        )
    if entry["type"] == ATTRIBUTE and not entry.get("extractAttribute"):
        raise ValueError(f"selector {entry['id']!r} names no extractAttribute")
    Selector(entry.get("selector", ""))


def _build_child_steps(
    ancestor_ids: list[str], entries: list[dict]
) -> tuple[Step, ...]:
    steps = []
    for entry in entries:
        if ancestor_ids[-1] not in entry.get("parentSelectors", []):
            continue
        if entry["id"] in ancestor_ids:
            raise ValueError(
                f"selector {entry['id']!r} is its own ancestor; use a page range for pagination"
            )
        children = _build_child_steps([*ancestor_ids, entry["id"]], entries)
        if children and entry["type"] not in (ELEMENT, LINK):
            raise ValueError(
                f"selector {entry['id']!r} reads a value and can't be a parent"
            )
        options = (
            bool(entry.get("multiple")),
            entry.get("extractAttribute") or "",
            entry.get("regex") or "",
        )
        steps.append(
            Step(entry["id"], entry["type"], entry["selector"], *options, children)
        )
    return tuple(steps)
