"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Parser events are
grouped into one line per text block, since minified pages have no line breaks. Each line's
text-to-tag ratio is smoothed with a Gaussian kernel, and the ratios are split into two clusters to
classify lines as dense or sparse. The content region is the element where the dense lines are
concentrated, which preserves the headings and short paragraphs between them.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.frames import content, make_text_udf, unnest_columns, nest_columns

# HTML tags grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = set("article body div html main td".split())
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
GROUPING_TAGS = set(
    "address center details dl fieldset figure hr ol section summary table tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | CONTAINER_TAGS | PROSE_TAGS | GROUPING_TAGS
OPTIONAL_END_TAGS = set("dd dt li td th tr".split())

# Tokens in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAME_PATTERN = re.compile(r"\b(?:article|entry|post|story)(?![a-z])")
STATE_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:has|no|tag|category|\S*with)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

REGION_SHARE = 2 / 3
LINK_LIST_SHARE = 0.8
MIN_ARTICLE_CHARS = 300


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``first..stop``, with state inherited from its ancestors.

    ``container``, ``article`` and ``furniture`` (boilerplate) are the innermost element of each kind.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    first: int = 0
    stop: int | None = None
    block: str = ""
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    unseen: bool = False
    link: bool = False
    has_paragraph: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    """A text block, with the tag count since the previous block and its non-link character count.

    ``furniture`` is set only if all of the text is inside boilerplate elements.
    """

    text: str
    tags: int
    own_chars: int
    block: str
    furniture: Element | None


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length ``n_chars``, without a shuffle.

    ``sigma`` is the smoothing width, in lines. Null, empty and navigation-only pages yield empty
    text. Malformed HTML is parsed on a best-effort basis, long pages are not truncated, and
    duplicate rows get identical results. Output columns overwrite existing columns of the same name.
    Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, sigma) for html in html_batch.to_pylist()],
            pa.string(),
        )

    texts = nest_columns(
        pages, text=make_text_udf(extract_batch, "string")(content("html"))
    )
    return unnest_columns(
        texts.withColumn("n_chars", length("text").cast("long")), "text", "n_chars"
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text blocks in a page's content region, separated by blank lines."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    lines = _unmark_article_wrapper(parser.lines)
    char_counts = np.array([0 if line.furniture else line.own_chars for line in lines])
    if not char_counts.any():
        return ""
    # Use a log scale so that one very long paragraph does not form its own cluster.
    ratios = smooth(
        np.log1p(char_counts / [max(line.tags, 1) for line in lines]), sigma
    )
    ratios[char_counts == 0] = 0
    dense_mask = ratios >= cluster_threshold(ratios)

    region = _find_content_region(
        parser.containers, lines, lengths_to_offsets(char_counts * dense_mask).tolist()
    )
    is_whole_page = region.tag in ("", "html", "body")
    return "\n\n".join(
        line.text
        for line, is_dense in zip(
            lines[region.first : region.stop], dense_mask[region.first :]
        )
        if _is_readable(line)
        and (is_dense or line.block in PROSE_TAGS or not is_whole_page)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (weighted / weights)[radius : radius + len(values)]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the sparse centroid fixed at zero.

    Fixing the centroid prevents a content-only page from being split in two.
    """
    threshold = ratios.max() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _unmark_article_wrapper(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate flag from an element that actually wraps the article.

    Some pages are wrapped in a form, or in a ``div`` with a name like ``content-sidebar``. Such a
    wrapper contains the headline and more non-link text than all non-boilerplate lines combined.
    """
    candidates = [line.furniture for line in lines if line.block == "h1"]
    if not candidates or None in candidates:
        return lines
    char_counts = Counter()
    for line in lines:
        char_counts[line.furniture] += line.own_chars
    wrapper = max(candidates, key=char_counts.get)
    can_wrap = wrapper.tag == "form" or wrapper.tag not in BOILERPLATE_TAGS
    if not can_wrap or char_counts[wrapper] <= max(
        char_counts[None], MIN_ARTICLE_CHARS
    ):
        return lines
    return [
        replace(line, furniture=None) if line.furniture is wrapper else line
        for line in lines
    ]


def _find_content_region(
    containers: list[Element], lines: list[Line], dense_prefix_sum: list[int]
) -> Element:
    """Return the container where the dense text is concentrated.

    Use the container that directly holds the most dense text if it is in an article or contains the
    headline, regardless of how many comments follow. Otherwise use the innermost container with at
    least two thirds of the dense text. An article with a headline and enough text takes precedence
    over one without a headline, such as a long comment.
    """
    headline_prefix_sum = lengths_to_offsets(
        np.array([_is_headline(line) for line in lines])
    ).tolist()

    def count_dense_chars(element: Element) -> int:
        return dense_prefix_sum[element.stop] - dense_prefix_sum[element.first]

    def has_headline(element: Element) -> bool:
        return headline_prefix_sum[element.stop] > headline_prefix_sum[element.first]

    # Treat a single-line container as a paragraph of its parent container.
    direct_chars = Counter({containers[0]: count_dense_chars(containers[0])})
    for element in containers[1:]:
        if element.stop - element.first > 1:
            direct_chars.update(
                {
                    element: count_dense_chars(element),
                    element.parent.container: -count_dense_chars(element),
                }
            )
    region = max(direct_chars, key=direct_chars.get)
    if region.article and not has_headline(region.article):
        candidates = (
            node for node in containers if node.tag == "article" and has_headline(node)
        )
        region = next(
            (
                node
                for node in candidates
                if count_dense_chars(node) > MIN_ARTICLE_CHARS
            ),
            region,
        )
    if not (region.article or has_headline(region)):
        min_chars = REGION_SHARE * dense_prefix_sum[-1]
        region = next(
            element
            for element in reversed(containers)
            if count_dense_chars(element) >= min_chars
        )

    sibling_key = (region.parent, region.tag, region.names)
    siblings = [
        node
        for node in containers
        if (node.parent, node.tag, node.names) == sibling_key
    ]
    spans_siblings = (
        region.names and sum(count_dense_chars(node) > 0 for node in siblings) > 1
    )
    return region.article or (region.parent if spans_siblings else region)


def _is_headline(line: Line) -> bool:
    return line.block == "h1" and not line.furniture


def _is_readable(line: Line) -> bool:
    is_link = line.own_chars < (1 - LINK_LIST_SHARE) * len(line.text)
    return not line.furniture and not (
        is_link and not line.block.startswith(("h", "p"))
    )


class _LineParser(HTMLParser):
    """HTML parser that groups text into lines and records each container's line range."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._current = Element("")
        self._current.container = self._current
        self.containers = [self._current]
        self._open = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._furniture: list[Element | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._current.unseen:
            self._end_line()
        if tag in BLOCK_TAGS and self._current.block == "p":
            self._leave("p")
        if tag in OPTIONAL_END_TAGS and self._current.block == tag:
            self._leave(tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._leave(tag)
        self._tags += 1

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            if data.strip():
                self._furniture.append(self._current.furniture)
            if self._current.link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._leave(self._current.tag)
        self._end_line()
        self._current.stop = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        is_block = tag in BLOCK_TAGS
        names, is_hidden, has_boilerplate_name = _read_attributes(attributes)
        element = Element(
            tag,
            parent,
            names,
            first=len(self.lines),
            block=tag if is_block or tag in NON_TEXT_TAGS else parent.block,
            container=parent.container,
            article=parent.article,
            furniture=parent.furniture,
            unseen=parent.unseen or is_hidden or tag in NON_TEXT_TAGS,
            link=parent.link or (tag == "a" and "href" in attributes),
        )
        if tag == "main":
            element.furniture = None
        elif self._is_furniture(tag, names) or (
            has_boilerplate_name and tag not in ("html", "body")
        ):
            element.furniture = element
        if tag == "article":
            element.article = element
        if tag in CONTAINER_TAGS:
            element.container = element
            self.containers.append(element)
        self._open[tag] += 1
        self._current = element

    def _is_furniture(self, tag: str, names: str) -> bool:
        """Check whether ``tag`` is boilerplate in the current context.

        An article's own header is content. A nested article that follows the outer article's
        paragraphs is a reader comment.
        """
        parent = self._current
        if tag == "header":
            has_article_name = (
                ARTICLE_NAME_PATTERN.search(f"{names} {parent.names}")
                and parent.tag != "body"
            )
            return not (parent.article or self._open["main"] or has_article_name)
        if tag == "article":
            return parent.article is not None and parent.article.has_paragraph
        return tag in BOILERPLATE_TAGS

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            element = self._current
            if element.tag in BLOCK_TAGS and not element.unseen:
                self._end_line()
            element.stop = len(self.lines)
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = max(len(text) - self._link_chars, 0)
            element = self._current
            boilerplate = self._furniture[0] if all(self._furniture) else None
            self.lines.append(
                Line(text, self._tags, non_link_chars, element.block, boilerplate)
            )
            if element.article and element.block == "p" and not boilerplate:
                element.article.has_paragraph = True
            self._tags = 0
        self._parts, self._furniture, self._link_chars = [], [], 0


def _read_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return an element's class, id and role names, and its hidden and boilerplate flags."""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_hidden |= attributes.get("aria-hidden") == "true"
    tokens = (
        NAME_TOKEN_PATTERN.findall(STATE_CLASS_PATTERN.sub(" ", names)) if names else ()
    )
    return names, is_hidden, not BOILERPLATE_NAMES.isdisjoint(map(str.lower, tokens))
