"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors.
A container's score is discounted by its link density. The top-scoring container is selected, along
with siblings that appear to continue it. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.html_tree import HEADING_TAGS, Block, Element, parse
from forecourt.llm.tasks import map_texts

# Tags and id, class or role keywords that identify an element as boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Tags that contain an article paragraph, and tags that only lay out such paragraphs.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre th".split()
)
LAYOUT_TAGS = frozenset("blockquote dl figure ol tbody thead tr ul".split())

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS, HEADLINE_BONUS = 25, 10
# Score multiplier for paragraphs in reader comments, detected as similar siblings with bylines.
POST_SHARE = 0.1
MIN_POSTS = 3
MIN_DATED_POSTS = 2
POST_PARAGRAPHS = range(2, 7)
# A sibling must exceed this fraction of the top container's score. The minimum excludes short notices.
SIBLING_SHARE, MIN_SIBLING_POINTS = 0.2, 8
MAX_LINK_DENSITY = 0.5
SHORT_PARAGRAPH = 25
LONG_PARAGRAPH = 80
SHORT_ARTICLE = 250

_NO_BYLINE_TAGS = frozenset("caption figcaption h1 h2 h3 td th".split())
_ARTICLE_PART_TAGS = PARAGRAPH_TAGS | LAYOUT_TAGS | {"table"}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` and `tag-social` describe the page rather than the element.
_PAGE_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# Matches a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(readers?'? |user )?(comments?|replies|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ responses|leave a (comment|reply)",
    re.IGNORECASE,
)
# A date, a time or an attribution verb distinguishes a post's byline from a subheading.
_MONTH = r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*\.?"
_BYLINE_PATTERN = re.compile(
    rf"\b(ago|said|says|wrote)\b|\d[-./]\d\d?[-./]\d\d|\d:\d\d|\d {_MONTH}|\b{_MONTH} \d",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column by applying `extract_page_text` to `html`.

    All rows are preserved, including duplicates. Null or empty pages, and pages with no article,
    produce an empty string. Pages are never truncated. Ties go to the first container in the page.
    """
    return pages.withColumn("text", map_texts("html", _main_texts, "string"))


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(page or "") for page in pages.to_pylist()], pa.string()
    )


def extract_page_text(page: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    elements, blocks = parse(page)
    nodes = {
        element: _NodeStats(_get_element_hints(element.tag, element.attributes))
        for element in elements
    }
    _compute_node_stats(nodes, blocks)
    _mark_boilerplate(nodes, _find_comment_sections(elements, blocks))
    paragraphs = _collect_paragraphs(nodes, blocks)
    if not paragraphs:
        return ""
    _mark_posts(nodes)
    _propagate_scores(nodes, paragraphs)
    content_elements = _include_descendants(nodes, _select_content_containers(nodes))
    return "\n".join(
        text for element, text in paragraphs if element in content_elements
    )


class _ElementHints(NamedTuple):
    """Classification hints derived from an element's tag and attributes."""

    is_hidden: bool
    is_clutter: bool
    is_content: bool
    style: tuple[str, str]


@dataclass(slots=True)
class _NodeStats:
    """Statistics aggregated over an element and its descendants."""

    hints: _ElementHints
    is_clutter: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_form: bool = False
    has_list: bool = False
    # Non-link text length including boilerplate: in total, and in the largest content-hinted descendant.
    page_chars: int = 0
    content_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0
    ends_sentence: bool = False
    # Whether the element has a possible author name, has a timestamp, and is inside a reader post.
    is_signed: bool = False
    is_dated: bool = False
    in_post: bool = False
    points: float = 0.0
    # Score from the element's own paragraphs, excluding those in nested containers.
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / self.chars, 1.0) if self.chars else 0.0

    @property
    def score(self) -> float:
        # The content bonus goes to the element that directly contains the paragraphs, not to a wrapper.
        bonus = (
            CONTENT_BONUS * self.own_points / self.points
            if self.hints.is_content
            else 0
        )
        return (self.points + bonus * (not self.in_post)) * (1 - self.link_density)


@lru_cache(maxsize=4096)
def _get_element_hints(tag: str, attributes: str) -> _ElementHints:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    keywords = set()
    for name in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if tag not in ("html", "body", "main") and not parts & _PAGE_WORDS:
            keywords |= parts
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return _ElementHints(
        is_hidden=is_hidden or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        is_clutter=tag in BOILERPLATE_TAGS or bool(keywords & BOILERPLATE_WORDS),
        is_content=tag in CONTENT_TAGS or bool(keywords & CONTENT_WORDS),
        style=(tag, attrs.get("class", "")),
    )


def _compute_node_stats(nodes: dict[Element, _NodeStats], blocks: list[Block]) -> None:
    """Compute each element's text lengths and structural flags before boilerplate removal."""
    for block in blocks:
        for element, text in block.fragments:
            nodes[element].page_chars += 0 if element.in_link else len(text)
    for element, node in reversed(nodes.items()):
        if element.parent:
            parent = nodes[element.parent]
            parent.page_chars += node.page_chars
            parent.has_headline |= node.has_headline or element.tag in ("h1", "main")
            parent.has_form |= node.has_form or element.tag == "form"
            parent.has_list |= node.has_list or element.tag in ("nav", "ul")
            if not node.hints.is_clutter:
                content_chars = (
                    node.page_chars if node.hints.is_content else node.content_chars
                )
                parent.content_chars = max(parent.content_chars, content_chars)


def _find_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return comment headings and their following siblings, up to a heading of equal or higher rank."""
    comment_elements = {
        block.box
        for block in blocks
        if block.box.tag in HEADING_TAGS
        and block.box.tag != "h1"
        and not block.fragments[0][0].in_link
        if _COMMENTS_HEADING.fullmatch(
            " ".join("".join(text for _, text in block.fragments).split())
        )
    }
    heading_by_parent: dict[Element, str] = {}
    for element in elements if comment_elements else ():
        if element in comment_elements:
            heading_by_parent[element.parent] = element.tag
        elif element.tag in HEADING_TAGS and element.tag <= heading_by_parent.get(
            element.parent, ""
        ):
            del heading_by_parent[element.parent]
        elif element.parent in heading_by_parent:
            comment_elements.add(element)
    return comment_elements


def _mark_boilerplate(
    nodes: dict[Element, _NodeStats], comment_elements: set[Element]
) -> None:
    """Flag hidden, comment and boilerplate-hinted elements, along with their descendants."""
    root, *descendants = nodes
    has_one_headline = sum(element.tag == "h1" for element in descendants) == 1
    for element in descendants:
        node = nodes[element]
        parent = nodes[element.parent]
        node.in_article = parent.in_article or element.tag == "article"
        node.is_clutter = (
            parent.is_clutter or node.hints.is_hidden or element in comment_elements
        )
        if node.hints.is_clutter and not node.is_clutter:
            is_content_header = (
                parent.hints.is_content and has_one_headline and not node.has_list
            )
            is_article_header = node.has_headline and (
                parent.in_article or is_content_header
            )
            node.is_clutter = not (
                is_article_header or _wraps_article(element, node, nodes[root])
            )


def _wraps_article(element: Element, node: _NodeStats, root: _NodeStats) -> bool:
    """Return whether an element with a boilerplate hint, e.g. `sidebar-right`, contains the article."""
    if node.page_chars < SHORT_ARTICLE:
        return False
    if element.tag not in BOILERPLATE_TAGS and node.content_chars >= SHORT_ARTICLE:
        is_only_content = (
            root.page_chars - node.page_chars < LONG_PARAGRAPH and not root.has_headline
        )
        if node.has_headline or is_only_content:
            return True
    text_ratio = node.page_chars / root.page_chars
    return (
        text_ratio > 0.5
        if node.has_headline
        else text_ratio > 0.9 and element.tag == "form"
    )


def _collect_paragraphs(
    nodes: dict[Element, _NodeStats], blocks: list[Block]
) -> list[tuple[Element, str]]:
    """Return each block's element and normalized non-boilerplate text, updating `nodes` in place."""
    paragraphs = []
    for block in blocks:
        fragments = [
            (element, text)
            for element, text in block.fragments
            if not nodes[element].is_clutter
        ]
        if normalized := " ".join("".join(text for _, text in fragments).split()):
            paragraphs.append((block.box, normalized))
            node = nodes[block.box]
            node.chars += len(normalized)
            node.link_chars += sum(
                len(text.strip()) for element, text in fragments if element.in_link
            )
            node.paragraphs += 1
            node.ends_sentence = normalized[-1] in ".!?。"
            is_label = len(normalized) < 2 * SHORT_PARAGRAPH and not node.ends_sentence
            if block.box.tag not in _NO_BYLINE_TAGS:
                node.is_signed |= is_label
                node.is_dated |= is_label and bool(_BYLINE_PATTERN.search(normalized))
                node.is_dated |= any(element.tag == "time" for element, _ in fragments)
    for element, node in reversed(nodes.items()):
        if node.chars and element.parent:
            parent = nodes[element.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.paragraphs += node.paragraphs
            parent.is_signed |= node.is_signed and element.tag != "li"
            parent.is_dated |= node.is_dated and element.tag != "li"
    return paragraphs


def _mark_posts(nodes: dict[Element, _NodeStats]) -> None:
    """Flag reader posts: short elements with a byline and siblings of the same tag and class.

    Inside an `<article>`, only nested articles qualify, following the HTML convention for comments.
    """

    def is_post_candidate(element: Element, node: _NodeStats) -> bool:
        if node.has_headline or (
            nodes[element.parent].in_article and element.tag != "article"
        ):
            return False
        if node.paragraphs == 1:
            return node.is_dated and element.tag in ("article", "div")
        return node.paragraphs in POST_PARAGRAPHS

    group_keys = {
        element: (element.parent, node.hints.style)
        for element, node in nodes.items()
        if (node.is_signed or node.is_dated)
        and element.parent
        and is_post_candidate(element, node)
    }
    group_sizes = Counter(group_keys.values())
    for element, node in nodes.items():
        if element.parent:
            min_posts = MIN_DATED_POSTS if node.is_dated else MIN_POSTS
            node.in_post = (
                nodes[element.parent].in_post
                or group_sizes[group_keys.get(element)] >= min_posts
            )


def _propagate_scores(
    nodes: dict[Element, _NodeStats], paragraphs: list[tuple[Element, str]]
) -> None:
    """Score each paragraph and propagate the score to its ancestor containers.

    Nested elements with identical text are treated as one container, represented by the outermost.
    """
    containers: dict[Element, Element] = {}
    single_line_counts = Counter(
        (e.parent, node.hints.style)
        for e, node in nodes.items()
        if node.paragraphs == 1
    )
    multiline_counts = Counter(
        (e.parent, e.tag) for e, node in nodes.items() if node.paragraphs > 1
    )
    for element, node in nodes.items():
        if element.parent is None:
            containers[element] = element
            continue
        is_wrapped = node.chars == nodes[element.parent].chars
        # Treat single-line elements as paragraphs when they outnumber their multiline siblings.
        is_line = (
            single_line_counts[element.parent, node.hints.style]
            > multiline_counts[element.parent, element.tag]
        )
        is_paragraph = element.tag in PARAGRAPH_TAGS or (
            node.paragraphs == 1 and is_line and element.tag not in CONTENT_TAGS
        )
        inherits_container = is_wrapped or is_paragraph or element.tag in LAYOUT_TAGS
        container = containers[element] = (
            containers[element.parent] if inherits_container else element
        )
        if node.hints.is_content and node.chars == nodes[container].chars:
            nodes[container].hints = nodes[container].hints._replace(is_content=True)
            nodes[container].in_article |= node.in_article

    for block_element, text in paragraphs:
        comma_count = text.count(",") + text.count("，")
        points = (
            min(len(text) / SHORT_PARAGRAPH, 1) + comma_count + min(len(text) / 100, 3)
        )
        points *= POST_SHARE if nodes[block_element].in_post else 1
        container = containers[block_element]
        if (
            block_element.tag == "h1"
            and container.parent
            and not nodes[block_element].link_chars
        ):
            nodes[container].points += HEADLINE_BONUS
        nodes[container].own_points += points
        for weight in ANCESTOR_WEIGHTS:
            nodes[container].points += points * weight
            if container.parent is None:
                break
            container = containers[container.parent]


def _select_content_containers(nodes: dict[Element, _NodeStats]) -> set[Element]:
    best = max(
        (element for element in nodes if nodes[element].points),
        key=lambda e: nodes[e].score,
    )
    # Move up to the enclosing `<article>` to keep its sections together.
    while best.parent and nodes[best.parent].in_article:
        best = best.parent
    best_node = nodes[best]
    siblings = [e for e in nodes if e.parent is best.parent and nodes[e].chars]
    selected, follows_article = set(), False
    for sibling in siblings:
        # If the top container has the headline, a standalone paragraph must directly follow the article.
        is_paragraph = sibling.tag == "p" and (
            follows_article or not best_node.has_headline
        )
        follows_article = sibling is best or _is_article_continuation(
            nodes[sibling], best_node, is_paragraph
        )
        if follows_article:
            selected.add(sibling)

    selected_indices = [
        index for index, sibling in enumerate(siblings) if sibling in selected
    ]
    for candidate in siblings[selected_indices[0] : selected_indices[-1]]:
        if (
            candidate.tag in _ARTICLE_PART_TAGS
            and nodes[candidate].link_density <= MAX_LINK_DENSITY
        ):
            selected.add(candidate)
    for next_sibling, sibling in pairwise(reversed(siblings)):
        node = nodes[sibling]
        is_headline = (
            node.has_headline > best_node.has_headline
            and node.paragraphs == 1
            and not node.link_chars
        )
        if next_sibling in selected and (is_headline or sibling.tag in HEADING_TAGS):
            selected.add(sibling)
    return selected


def _is_article_continuation(
    sibling: _NodeStats, best: _NodeStats, is_paragraph: bool
) -> bool:
    """Return whether a sibling of the top container appears to belong to the same article."""
    if sibling.link_density > MAX_LINK_DENSITY / 2 or sibling.in_post > best.in_post:
        return False
    tag, classes = best.hints.style
    if sibling.hints.style == best.hints.style and (classes or tag == "section"):
        return True
    if best.in_article and not sibling.hints.is_content:
        return False
    if is_paragraph:
        return sibling.chars >= LONG_PARAGRAPH or (
            sibling.ends_sentence and not sibling.link_chars
        )
    threshold = max(SIBLING_SHARE * best.points, MIN_SIBLING_POINTS)
    return sibling.own_points * (1 - sibling.link_density) > threshold


def _include_descendants(
    nodes: dict[Element, _NodeStats], selected: set[Element]
) -> set[Element]:
    """Return the selected elements and their descendants, excluding link lists, forms and dated posts."""
    included = set()
    for element, node in nodes.items():
        if element in selected or element.parent in included:
            is_prose = (
                element.tag in PARAGRAPH_TAGS
                or element.tag == "td"
                or element.box is not element
            )
            is_text = (
                is_prose
                or node.hints.is_content
                or (element in selected and node.link_density < 1)
            )
            if is_text or not _is_link_or_form_box(
                node, nodes[element.parent or element]
            ):
                included.add(element)

    posts = set()
    for element, node in nodes.items():
        if element in included and (
            element.parent in posts or (node.in_post and node.is_dated)
        ):
            posts.add(element)
    # Keep the posts if too little text remains without them, since they are then the main content.
    post_chars = sum(nodes[post].chars for post in posts if post.parent not in posts)
    return (
        included - posts
        if sum(nodes[e].chars for e in selected) - post_chars >= SHORT_ARTICLE
        else included
    )


def _is_link_or_form_box(node: _NodeStats, parent: _NodeStats) -> bool:
    """Return whether an element is mostly links, or a form with little accompanying text."""
    is_form = (
        node.has_form
        and not node.has_headline
        and node.chars < min(SHORT_ARTICLE, parent.chars / 2)
    )
    return is_form or node.link_density > MAX_LINK_DENSITY
