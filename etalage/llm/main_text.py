"""Extract the main content of a web page using text-to-tag ratios (Weninger et al., 2010).

The standard library's streaming HTML parser splits a page into *lines*, one per text block, without building a DOM.
The lines' text-to-tag ratios are smoothed with a Gaussian kernel and clustered into high and low. The region with
the most text in high-ratio lines is selected as the main content, including its short headings and paragraphs.
Link text gets zero weight, as does text that the markup identifies as boilerplate, such as navigation or ads.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from etalage.llm.frames import readable, with_computed_columns
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_REGION_TAGS = frozenset("article div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address body caption details dl figcaption figure form hr ol summary table ul".split()
)
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _REGION_TAGS
    | _PROSE_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | _OTHER_BLOCK_TAGS
)

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Class name prefixes that describe the page layout (e.g. "has-sidebar") rather than the element itself.
_LAYOUT_WORDS = frozenset("has no with without category tag".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ROOT_REGION = 0
# Boilerplate marks: none, or declared by the tag. Forms and elements with boilerplate keywords each get a unique id.
_UNMARKED, _DECLARED = 0, -1
# Minimum number of characters under a title to treat it as an article, even if the markup suggests otherwise.
_MIN_ARTICLE_CHARS = 200
# Weight multiplier for text under the page title, so that long comments don't outweigh a short article.
_TITLE_BONUS = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, one line per block.

    Character references are decoded, and whitespace within a block is collapsed to a single space. ``sigma`` is the
    standard deviation of the smoothing kernel, in lines. Rows are processed independently with no shuffle, so null
    ids and duplicate rows need no special handling. Null or empty HTML, or a page with no article, yields an empty
    string. Malformed HTML is parsed on a best-effort basis. An existing ``text`` column is replaced, and empty input
    produces empty output.
    """

    def extract_page_text(html: str) -> tuple:
        lines, regions = _LineReader.read(html)
        return (
            "\n".join(
                line.text
                for line in _select_content_lines(
                    _unmark_content_wrapper(lines), regions, sigma
                )
            ),
        )

    return with_computed_columns(
        pages, extract_page_text, [readable("html")], "text string"
    )


class _Element(NamedTuple):
    """An open element and its inherited state. Its region is the enclosing article, or else the nearest container."""

    tag: str = ""
    block: str = ""
    region: int = _ROOT_REGION
    in_article: bool = False
    in_link: bool = False
    mark: int = _UNMARKED
    is_unseen: bool = False
    is_header: bool = False


@dataclass
class _Region:
    """An article or container element, with its parent region, tag, classes and line range."""

    outer: int = _ROOT_REGION
    tag: str = ""
    classes: str = ""
    first: int = 0
    end: int | None = None


class _Line(NamedTuple):
    text: str
    n_tags: int
    n_link_chars: int
    element: _Element

    @property
    def n_plain_chars(self) -> int:
        return max(len(self.text) - self.n_link_chars, 0)

    @property
    def ratio(self) -> float:
        return (
            self.n_plain_chars / max(self.n_tags, 1)
            if self.element.mark == _UNMARKED
            else 0
        )

    @property
    def may_be_content(self) -> bool:
        is_link_list = (
            2 * self.n_link_chars > len(self.text)
            and self.element.block not in _PROSE_TAGS
        )
        return self.element.mark == _UNMARKED and not is_link_list


def _unmark_content_wrapper(lines: Sequence[_Line]) -> Sequence[_Line]:
    """Unmark a form or keyword-flagged element that wraps the title and body of an otherwise near-empty page."""
    title_marks = {
        line.element.mark for line in lines if line.element.block == "h1"
    } - {_DECLARED}
    if (
        not title_marks
        or _UNMARKED in title_marks
        or any(line.element.in_article and line.ratio for line in lines)
    ):
        return lines
    chars_by_mark = Counter()
    for line in lines:
        chars_by_mark[line.element.mark] += line.n_plain_chars
    wrapper_mark = max(sorted(title_marks), key=chars_by_mark.get)
    if not chars_by_mark[_UNMARKED] < _MIN_ARTICLE_CHARS <= chars_by_mark[wrapper_mark]:
        return lines
    return [
        (
            line._replace(element=line.element._replace(mark=_UNMARKED))
            if line.element.mark == wrapper_mark
            else line
        )
        for line in lines
    ]


def _select_content_lines(
    lines: Sequence[_Line], regions: Sequence[_Region], sigma: float
) -> list[_Line]:
    """Return the content lines from the title to the end of the top-scoring region and its matching siblings."""
    title_indices = [
        i
        for i, line in enumerate(lines)
        if line.element.block == "h1" and line.may_be_content
    ]
    title_region_ids = {lines[i].element.region for i in title_indices}
    peak_indices = _high_ratio_indices(
        _compute_line_ratios(lines, title_region_ids), sigma
    )
    if not peak_indices:
        return []
    region_scores = Counter()
    for i in peak_indices:
        region_scores[lines[i].element.region] += len(lines[i].text)
    for region_id in {
        lines[min(i + 1, len(lines) - 1)].element.region for i in title_indices
    } & region_scores.keys():
        region_scores[region_id] *= _TITLE_BONUS
    best_id = max(region_scores, key=region_scores.get)
    line_indices = [
        i
        for i, line in enumerate(lines)
        if line.element.region == best_id and line.ratio
    ]
    if best_id == _ROOT_REGION:
        start, end = line_indices[0], line_indices[-1] + 1
    else:
        best = regions[best_id]
        # Classless divs of paragraphs are too generic for a matching sibling to indicate the same article.
        can_merge_siblings = (
            best.classes
            or best.tag != "div"
            or all(lines[i].element.block == "div" for i in line_indices)
        )
        is_full_article = best.tag == "article" and best_id in title_region_ids
        sections = (
            [regions[region_id] for region_id in region_scores]
            if can_merge_siblings and not is_full_article
            else [best]
        )
        sections = [
            section
            for section in sections
            if (section.outer, section.tag, section.classes)
            == (best.outer, best.tag, best.classes)
        ]
        start, end = sections[0].first, sections[-1].end
        min_title_index = (
            start - 1 if best.outer == _ROOT_REGION else regions[best.outer].first
        )
        if not any(start <= i < (end or len(lines)) for i in title_indices):
            start = max(
                (i for i in title_indices if min_title_index <= i < start),
                default=start,
            )
    return [line for line in lines[start:end] if line.may_be_content]


def _compute_line_ratios(
    lines: Sequence[_Line], title_region_ids: set[int]
) -> np.ndarray:
    """Return each line's text-to-tag ratio. If an ``<article>`` contains text, lines outside articles are set to 0.

    The exception is when no article has a title but the regions in ``title_region_ids`` have enough text, since the
    articles may then just be comments.
    """
    ratios = np.array([line.ratio for line in lines], float)
    in_article = np.array([line.element.in_article for line in lines], bool)
    title_region_lines = [
        line
        for line in lines
        if line.element.region in title_region_ids and line.may_be_content
    ]
    has_enough_text = (
        sum(line.n_plain_chars for line in title_region_lines) >= _MIN_ARTICLE_CHARS
    )
    content_outside_article = has_enough_text and not any(
        line.element.in_article for line in title_region_lines
    )
    return (
        ratios * in_article
        if ratios[in_article].any() and not content_outside_article
        else ratios
    )


def _high_ratio_indices(ratios: np.ndarray, sigma: float) -> list[int]:
    """Return the indices of the lines in the upper cluster of the smoothed ``ratios``."""
    if not ratios.any():
        return []
    # Use a square-root scale so that one very long paragraph doesn't push all others into the low cluster.
    scaled = np.sqrt(ratios)
    smoothed = gaussian_smooth(scaled, sigma)
    threshold = two_means_threshold(smoothed)
    return np.flatnonzero(
        (np.minimum(smoothed, scaled) >= threshold) | (scaled == scaled.max())
    ).tolist()


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, radius), kernel / kernel.sum(), "valid")


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the centroids of the two clusters that minimize within-cluster variance."""
    if len(values) < 2:
        return values[0]
    prefix_sums = np.sort(values).cumsum()
    n_low = np.arange(1, len(values))
    low_means = prefix_sums[:-1] / n_low
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_low[::-1]
    best_split = np.argmax(n_low * n_low[::-1] * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


class _LineReader(HTMLParser):
    """A streaming parser that collects text lines, keeping only a stack of open elements instead of a DOM."""

    def __init__(self):
        super().__init__()
        self._lines: list[_Line] = []
        self._regions = [_Region()]
        self._open, self._n_open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_link_chars = 0
        self._marks = count(1)

    @classmethod
    def read(cls, html: str) -> tuple[list[_Line], list[_Region]]:
        parser = cls()
        # HTMLParser can fail on marked sections (which browsers treat as comments) and very long numeric entities.
        parser.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html.replace("<![", "<!-[")))
        # Skip close() if the page ends in a truncated tag or comment, which it would emit as text.
        if not _MARKUP_START.match(parser.rawdata):
            parser.close()
        parser._end_line()
        return parser._lines, parser._regions

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self._open[-1].block
            if block == "p" or block == tag and tag in _IMPLICITLY_CLOSED_TAGS:
                self._close(block)
        self._n_tags += 1
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._opened(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._n_link_chars += len(data.strip()) * self._open[-1].in_link

    def _opened(self, tag: str, attributes: dict) -> _Element:
        parent = self._open[-1]
        boilerplate_words = self._furniture_names(tag, attributes)
        is_ignored = (
            parent.is_unseen
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag not in _BLOCK_TAGS:
            is_ignored = is_ignored or bool(boilerplate_words) and tag != "html"
            return parent._replace(
                tag=tag,
                in_link=parent.in_link or "href" in attributes,
                is_unseen=is_ignored,
            )
        region_id = parent.region
        if tag in _REGION_TAGS and not parent.in_article:
            region_id = len(self._regions)
            self._regions.append(
                _Region(
                    parent.region, tag, attributes.get("class") or "", len(self._lines)
                )
            )
        in_article = parent.in_article or tag == "article"
        is_header = parent.in_article and (
            tag == "header" or boilerplate_words == {"header"}
        )
        return _Element(
            tag,
            tag,
            region_id,
            in_article,
            parent.in_link,
            self._mark(tag, boilerplate_words),
            is_ignored,
            is_header,
        )

    def _mark(self, tag: str, boilerplate_words: set[str]) -> int:
        parent = self._open[-1]
        if tag in ("body", "main"):
            return _UNMARKED
        # An article's own header is boilerplate, except for its headings.
        if tag in _HEADING_TAGS and parent.is_header:
            return self._open[-2].mark
        if (
            parent.mark == _DECLARED
            or tag in _BOILERPLATE_TAGS
            or tag == "article"
            and parent.in_article
        ):
            return _DECLARED
        return next(self._marks) if boilerplate_words or tag == "form" else parent.mark

    def _furniture_names(self, tag: str, attributes: dict) -> set[str]:
        """Return the boilerplate keywords in class, id and role, ignoring syntax highlighting and heading anchors."""
        if not attributes or self._n_open["pre"] or self._n_open["code"]:
            return set()
        is_heading = tag in _HEADING_TAGS or self._open[-1].block in _HEADING_TAGS
        keys = ("class", "role") if is_heading else ("class", "id", "role")
        names = " ".join(attributes.get(key) or "" for key in keys).split()
        tokenized_names = (
            [token.lower() for token in _NAME_PART.findall(name)] for name in names
        )
        return {
            token
            for tokens in tokenized_names
            for token in tokens
            if tokens[0] not in _LAYOUT_WORDS
        } & _BOILERPLATE_WORDS

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants. Unmatched end tags are ignored."""
        n_remaining = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_remaining:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.region != self._open[-1].region:
                self._regions[closed.region].end = len(self._lines)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                _Line(text, self._n_tags, self._n_link_chars, self._open[-1])
            )
        self._pieces, self._n_tags, self._n_link_chars = [], 0, 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
