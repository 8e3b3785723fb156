"""DOM heuristics for locating the article and the boilerplate in a page.

``non_link_counts`` is the number of words outside hyperlinks in each block.
"""

import re
from collections import Counter
from itertools import accumulate

from tilewright.llm.html_blocks import HEADINGS, Element, Page

Marks = dict[Element, frozenset]

# An element counts as the article if it contains the headline and this fraction of the body text.
_ARTICLE_SHARE = 0.25
# These tags without a class are too generic to imply that siblings belong to the same article.
_GENERIC_CONTAINERS = frozenset((tag, "") for tag in ("div", "table", "tr", "td"))
# Headings that introduce a non-article section, such as comments, related links or adverts.
_SIDE_HEADING = re.compile(
    r"(\d+ |readers?'? |leave a )?(comments?|reply|replies|responses)( \(?\d+\)?)?:?"
    r"|related( articles| posts| stories)?|most (read|popular)|advertisement|sponsored",
    re.IGNORECASE,
)


def inherited_marks(page: Page, non_link_counts: list[float]) -> Marks:
    """Return each element's boilerplate markers, including those inherited from its ancestors.

    Markers on page wrappers, such as a form enclosing the whole page, are ignored. A nested
    ``article`` is treated as a user comment.
    """
    wrappers = _find_page_wrappers(page, non_link_counts)
    marks = {None: frozenset()}
    in_article = {None: False}
    for element in page.elements:
        is_article = element.tag == "article"
        is_side_section = (
            is_article and in_article[element.parent]
        ) or _has_side_heading(page, element)
        own_marks = {"beside"} if is_side_section else element.marks
        parent_marks = marks[element.parent]
        marks[element] = (
            parent_marks | own_marks
            if own_marks and element not in wrappers
            else parent_marks
        )
        in_article[element] = is_article or in_article[element.parent]
    return marks


def find_article(
    page: Page, non_link_counts: list[float], marks: Marks
) -> tuple[Element, int | None]:
    """Return the article's container element and the block index of its headline, if any.

    Prefers an ``article`` element that contains the headline or enough body text. Falls back to the
    nearest ancestor with enough body text, searching from the headline and then the longest block.
    """
    content_counts = [
        0 if marks[block.element] else n
        for n, block in zip(non_link_counts, page.blocks)
    ]
    body_counts = [
        0 if block.element.tag in HEADINGS else n
        for n, block in zip(content_counts, page.blocks)
    ]
    prefix_sums = list(accumulate(body_counts, initial=0))
    word_counts = {
        element: prefix_sums[element.end] - prefix_sums[element.first]
        for element in page.elements
    }
    # An h1 inside a header is often the article's headline, but it may also be the site name.
    headline_indices = [
        i
        for i, (_, element, _) in enumerate(page.blocks)
        if element.tag == "h1" and marks[element] <= {"header"}
    ]

    def find_headline(element: Element) -> int | None:
        candidates = [i for i in headline_indices if element.first <= i < element.end]
        return max(candidates, key=lambda i: (content_counts[i], i), default=None)

    headline_idx = find_headline(page.elements[0])
    min_words = _ARTICLE_SHARE * prefix_sums[-1]
    has_reliable_headline = (
        headline_idx is not None and content_counts[headline_idx] > 0
    )
    articles = [
        elem
        for elem in page.elements
        if elem.tag == "article" and word_counts[elem] > 0
    ]
    if articles:
        best = max(
            articles,
            key=lambda elem: (
                headline_idx in range(elem.first, elem.end),
                word_counts[elem],
            ),
        )
        if (
            find_headline(best) is not None
            or word_counts[best] > min_words
            or not has_reliable_headline
        ):
            return best, find_headline(best)
    if headline_idx is not None:
        container = _find_content_ancestor(
            page.blocks[headline_idx].element, word_counts, min_words
        )
        if container.end - container.first < len(page.blocks):
            return container, headline_idx
    container = _find_content_ancestor(
        page.blocks[body_counts.index(max(body_counts))].element,
        word_counts,
        2 * min_words,
    )
    return container, headline_idx if has_reliable_headline else None


def _find_content_ancestor(
    element: Element, word_counts: dict[Element, float], min_words: float
) -> Element:
    """Walk up to the nearest element with multiple blocks and at least ``min_words`` of body text.

    Skips elements that are one of several sibling sections. Stops at ``main`` or the root.
    """
    sibling_counts = Counter(
        (elem.parent, elem.kind) for elem, n_words in word_counts.items() if n_words > 0
    )
    while element.parent and element.tag != "main":
        is_fragment = (
            sibling_counts[element.parent, element.kind] > 1
            and element.kind not in _GENERIC_CONTAINERS
        )
        if (
            word_counts[element] >= min_words
            and element.end - element.first > 1
            and not is_fragment
        ):
            break
        element = element.parent
    return element


def _find_page_wrappers(page: Page, non_link_counts: list[float]) -> set[Element]:
    """Return the elements that enclose ``main``, or a headline and most of the page's words."""
    prefix_sums = list(accumulate(non_link_counts, initial=0))
    n_headlines = list(
        accumulate((block.element.tag == "h1" for block in page.blocks), initial=0)
    )
    wrappers = {page.elements[0]}
    for element in reversed(page.elements):
        has_headline = n_headlines[element.end] > n_headlines[element.first]
        has_most_words = (
            2 * (prefix_sums[element.end] - prefix_sums[element.first])
            > prefix_sums[-1]
        )
        is_wrapper = has_headline and has_most_words and element.end - element.first > 1
        if (
            (is_wrapper and element.tag != "header")
            or element.tag == "main"
            or element in wrappers
        ):
            wrappers.update((element, element.parent))
    return wrappers


def _has_side_heading(page: Page, element: Element) -> bool:
    if element.end - element.first < 2:
        return False
    text, heading, _ = page.blocks[element.first]
    is_child_heading = heading.parent is element and heading.tag in HEADINGS
    return is_child_heading and bool(_SIDE_HEADING.fullmatch(text))
