"""Lenient HTML parser that builds an element tree, closing tags where a browser would.

Two kinds of malformed HTML make a browser restructure already parsed nodes: misplaced table content, and misnested
tags such as ``<b><p></b></p>``. A first pass repairs these in the markup, and only affected pages are parsed again.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's parsing rules.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = set("base link meta noscript script style template title".split())
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_CELL_TAGS = {"td", "th", "caption"}
_TABLE_TAGS = _TABLE_SECTION_TAGS | _TABLE_CELL_TAGS | {"table", "tr", "colgroup"}
_TABLE_CONTAINER_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_TAGS_ALLOWED_IN_TABLE = _TABLE_TAGS | {
    "col",
    "form",
    "input",
    "script",
    "style",
    "template",
}
_RAW_TEXT_TAGS = ("script", "style", "iframe", "xmp", "noembed", "noframes")
_MAX_RENESTED_BLOCKS = 8
_SCOPE_TAGS = _TABLE_CELL_TAGS | {"table", "object", "template", "button"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _TABLE_TAGS | _SCOPE_TAGS | {"select"}
_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(["td", "th"], (_TABLE_CELL_TAGS, {"table"})),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS | {"caption", "colgroup"}, {"table"})
    ),
}
# End tag -> scope boundaries that stop the search for its start tag.
_END_SCOPE = {
    **dict.fromkeys(_STRUCTURAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_TAGS, {"table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
}

# A markup token is a tag, a comment, or a start tag together with its text-only content. Within a tag,
# quotes are significant only after '='. Anything unterminated extends to the end of the input.
_NAME_END = r"(?=[\s/>])"
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+"""
_TEXT_ONLY_ELEMENTS = "|".join(
    rf"{name}{_NAME_END}{_TAG_BODY}>[^<]*+(?:<(?!/{name}{_NAME_END})[^<]*+)*+"
    for name in (*_RAW_TEXT_TAGS, "template", "textarea", "title")
)
_COMMENT = r"!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*+>?"
_MARKUP = re.compile(
    rf"(<(?:/[a-z]++>|(?i:{_TEXT_ONLY_ELEMENTS})|/?[a-zA-Z]{_TAG_BODY}>?|{_COMMENT}))",
    re.S | re.A,
)
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*)({_TAG_BODY})>(.*)", re.I | re.S | re.A)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.A
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:[;!]|$)", re.I)


@dataclass(slots=True)
class Tag:
    """A parsed start or end tag. ``marks`` holds the simple selectors it matches, such as 'p', '.price' and '#top'.

    ``content`` is the content of a text-only element (script, title, iframe, etc.), which is not parsed for tags.
    """

    markup: str
    name: str
    is_end: bool
    attributes: dict[str, str]
    marks: frozenset[str]
    hides: bool
    self_closing: bool
    content: str


def read_tag(markup: str) -> Tag | None:
    """Parse ``markup`` into a tag. Return None for a comment, a doctype or a tag truncated by the end of the input."""
    match = _TAG.match(markup)
    if not match:
        return None
    slash, name, body, content = match.groups()
    name = name.lower()
    attributes = {
        key.lower(): _decode_attribute("".join(value))
        for key, *value in _ATTRIBUTE.findall(body)[::-1]
    }
    classes = re.findall(r"[^ \t\n\f\r]+", attributes.get("class", ""))
    selectors = frozenset(
        [
            name,
            "#" + attributes.get("id", ""),
            *["." + class_name for class_name in classes],
        ]
    )
    is_code = name in ("script", "style")
    is_hidden = (
        is_code
        or "hidden" in attributes
        or bool(_DISPLAY_NONE.search(attributes.get("style", "")))
    )
    if name not in _RAW_TEXT_TAGS:
        # Template content is not part of the document.
        content = "" if name == "template" else decode_entities(content)
    return Tag(
        markup,
        name,
        bool(slash),
        attributes,
        selectors,
        is_hidden,
        body.endswith("/"),
        content,
    )


def decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong decimal references first.

    ``html.unescape`` fails on numbers with thousands of digits. Eight digits already exceed the Unicode range.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute value, preserving query strings such as '?a=1&copy=2'."""

    def decode_match(entity: re.Match) -> str:
        return (
            decode_entities(entity[0])
            if entity[1].startswith("#") or entity[1] in html5
            else entity[0]
        )

    return _ENTITY.sub(decode_match, value) if "&" in value else value


class Element:
    """A node in the element tree. Its descendants are ``Page.elements[index + 1 : end]``."""

    __slots__ = ("tag", "index", "end", "parent", "previous", "text_start", "text_end")


class Page:
    """A parsed page. ``elements`` and each list in ``by_marks`` are in document order."""

    def __init__(self, html: str, parse_tag: Callable[[str], Tag | None] = read_tag):
        self._tags = parse_tag
        tokens = _MARKUP.split(
            html.removeprefix("\N{BOM}").replace("\r\n", "\n").replace("\r", "\n")
        )
        self._read(tokens)
        if self._mended != tokens:
            self._read(_MARKUP.split("".join(self._mended)))

    def text_of(self, element: Element, visible_only: bool = True) -> str:
        """Return an element's text content. In visible text, each <br> becomes a space."""
        return "".join(
            (self._visible_texts if visible_only else self._texts)[
                element.text_start : element.text_end
            ]
        )

    def _read(self, tokens: list[str]) -> None:
        # Text n (token 2n) follows tag n. _place is the 1-based index of the tag being parsed.
        self._texts = [
            decode_entities(text) if "&" in text else text for text in tokens[::2]
        ]
        self._visible_texts = self._texts.copy()
        self._mended = tokens.copy()
        self._place = 0
        parse_tag = self._tags
        self._n_open: dict[str, int] = defaultdict(int)
        self._interrupted: list[Tag] = []
        self._last_closed: Element | None = None
        self.elements: list[Element] = []
        self.by_marks: dict[frozenset[str], list[Element]] = defaultdict(list)
        self.root = self._current = root = Element()
        root.tag, root.index, root.text_start, root.parent = (
            parse_tag("<html>"),
            -1,
            0,
            None,
        )

        self._prepare_for_text()
        open_counts = self._n_open
        for tag in map(parse_tag, tokens[1::2]):
            self._place += 1
            if tag and tag.is_end:
                self._end(tag.name)
            elif tag:
                self._start(tag)
            if self._interrupted or not open_counts["body"]:
                self._prepare_for_text()
            if (
                open_counts["table"]
                and self._current.tag.name in _TABLE_CONTAINER_TAGS
                and self._texts[self._place].strip()
            ):
                self._move_before_table(2 * self._place, 2 * self._place + 1)
        self._place = len(self._texts)
        while self._current is not root:
            self._pop()
        root.end, root.text_end = len(self.elements), self._place

    def _start(self, tag: Tag) -> None:
        name, open_counts = tag.name, self._n_open
        if name in {"html", "head", "body"} and (
            open_counts[name] or open_counts["body"]
        ):
            if name != "head" and tag.attributes:
                self._add_attributes(tag)
            return
        if not open_counts["body"]:
            self._imply_skeleton(name)
        if name in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[name])
        elif name == "a" and (open_counts["a"] or self._interrupted):
            self._end("a")
        if name in _BLOCK_TAGS:
            if open_counts["p"]:
                self._close(("p",), _SCOPE_TAGS)
            if name in _HEADING_TAGS and self._current.tag.name in _HEADING_TAGS:
                self._pop()
        elif name in _TABLE_TAGS:
            if not open_counts["table"]:
                return
            self._imply_table_parents(name)
        elif self._interrupted and name not in _HEAD_TAGS:
            self._resume_formatting()
        self._push(tag)
        if tag.content:
            self._texts[self._place] = self._visible_texts[self._place] = tag.content
        elif name in _VOID_TAGS or (
            tag.self_closing and (open_counts["svg"] or open_counts["math"])
        ):
            self._pop()
            if name == "br" and not tag.hides:
                self._visible_texts[self._place] = " " + self._texts[self._place]

    def _end(self, name: str) -> None:
        if name in {"html", "body"}:
            return
        if self._interrupted and any(tag.name == name for tag in self._interrupted):
            self._interrupted = [tag for tag in self._interrupted if tag.name != name]
        elif name == self._current.tag.name:
            self._pop()
        elif not self._close(
            _HEADING_TAGS if name in _HEADING_TAGS else (name,),
            _END_SCOPE.get(name, _STRUCTURAL_TAGS),
        ):
            if name == "br":
                self._start(self._tags("<br>"))
            elif name == "p":
                self._start(self._tags("<p>"))
                self._pop()
            elif name in _FORMATTING_TAGS and self._n_open[name]:
                self._renest(name)
        if self._interrupted and name in _TABLE_TAGS:
            self._interrupted = []

    def _add_attributes(self, duplicate_tag: Tag) -> None:
        """Merge a duplicate html or body tag's attributes into the original element, keeping existing values."""
        element = next(
            element
            for element in self.elements
            if element.tag.name == duplicate_tag.name
        )
        self.by_marks[element.tag.marks].remove(element)
        element.tag = self._tags(
            f"{element.tag.markup[:-1]} {duplicate_tag.markup[len(duplicate_tag.name) + 1 :]}"
        )
        self.by_marks[element.tag.marks].append(element)

    def _renest(self, name: str) -> None:
        """Close the formatting element ``name`` before each block still open in it, and reopen it inside the block."""
        block_indices, element = [], self._current
        while element.tag.name != name:
            if element.tag.name in _STRUCTURAL_TAGS:
                block_indices.append(2 * element.text_start - 1)
            if (
                element.tag.name in _SCOPE_TAGS
                or len(block_indices) > _MAX_RENESTED_BLOCKS
            ):
                return
            element = element.parent
        for index in block_indices:
            self._mended[index] = f"</{name}>{self._mended[index]}{element.tag.markup}"
        # Use a placeholder tag so the element no longer matches as open for the rest of this pass.
        element.tag = self._tags("<ended>")
        self._n_open[name] -= 1
        self._n_open["ended"] += 1

    def _move_before_table(self, start: int, stop: int, end_tag: str = "") -> None:
        """Move the tokens in ``[start, stop)`` before the innermost open table (foster parenting)."""
        table = self._current
        while table.tag.name != "table":
            table = table.parent
        self._mended[2 * table.text_start - 2] += (
            "".join(self._mended[start:stop]) + end_tag
        )
        self._mended[start:stop] = [""] * (stop - start)

    def _prepare_for_text(self) -> None:
        text = self._texts[self._place]
        if (
            not self._n_open["body"]
            and text.strip()
            and self._current.tag.name not in _HEAD_TAGS
        ):
            self._imply_skeleton("#text")
        if text:
            self._resume_formatting()

    def _imply_skeleton(self, name: str) -> None:
        """Open any implied html, head or body element that the page omitted before ``name``."""
        if name != "html" and not self._n_open["html"]:
            self._push(self._tags("<html>"))
        if name in ("html", "head") or self._n_open["noscript"]:
            return
        if name not in _HEAD_TAGS:
            self._close(("head",), ())
            if name != "body":
                self._push(self._tags("<body>"))
        elif self._last_closed is None and not self._n_open["head"]:
            self._push(self._tags("<head>"))

    def _imply_table_parents(self, name: str) -> None:
        self._interrupted = []
        while name != "table" and self._current.tag.name not in _TABLE_CONTAINER_TAGS:
            self._pop()
        if name in ("tr", "td", "th") and self._current.tag.name == "table":
            self._push(self._tags("<tbody>"))
        if name in ("td", "th") and self._current.tag.name in _TABLE_SECTION_TAGS:
            self._push(self._tags("<tr>"))

    def _resume_formatting(self) -> None:
        """Reopen implicitly closed formatting elements, such as a <b> left open at the end of a paragraph."""
        while self._interrupted:
            self._push(self._interrupted.pop())

    def _close(self, names: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost open element in ``names``, unless a ``scope`` boundary is reached first."""
        if not any(map(self._n_open.get, names)):
            return False
        target = self._current
        while target.tag.name not in names:
            if target.tag.name in scope:
                return False
            target = target.parent
        while self._current is not target:
            inner_tag = self._current.tag
            if (
                inner_tag.name in _FORMATTING_TAGS
                and inner_tag not in self._interrupted
            ):
                self._interrupted.append(inner_tag)
            self._pop()
        self._pop()
        return True

    def _push(self, tag: Tag) -> None:
        element = Element()
        element.tag, element.index, element.text_start = (
            tag,
            len(self.elements),
            self._place,
        )
        element.parent, element.previous = self._current, self._last_closed
        self.elements.append(element)
        self.by_marks[tag.marks].append(element)
        self._n_open[tag.name] += 1
        self._current, self._last_closed = element, None

    def _pop(self) -> None:
        element = self._current
        element.end, element.text_end = len(self.elements), self._place
        if element.tag.hides:
            self._visible_texts[element.text_start : self._place] = [""] * (
                self._place - element.text_start
            )
        self._n_open[element.tag.name] -= 1
        self._current, self._last_closed = element.parent, element
        if (
            element.parent.tag.name in _TABLE_CONTAINER_TAGS
            and element.tag.name not in _TAGS_ALLOWED_IN_TABLE
        ):
            self._move_stray(element)

    def _move_stray(self, element: Element) -> None:
        start = 2 * element.text_start - 1
        stop = 2 * element.text_end - 1
        end_tag = f"</{element.tag.name}>"
        if start == stop or "".join(self._mended[stop : stop + 1]).lower() == end_tag:
            self._move_before_table(start, stop + 1)
        else:
            self._move_before_table(start, stop, end_tag)
