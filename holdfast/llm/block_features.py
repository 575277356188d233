"""Block features for the content extraction model: ancestor tags and names, text statistics and page position."""

from __future__ import annotations

import re
from collections.abc import Sequence

from holdfast.llm.html_blocks import Block, Page

N_LINK_TYPES = 5

# Page section types, matched against tag names and tokens from class, id and role attributes.
_SECTION_PATTERNS = {
    "menu": r"\w*nav|nav\w*|\w*menu\w*|breadcrumbs?|crumbs|pagination|pager|toolbar|tabs|skip",
    "header": r"\w*header|masthead|topbar|top|hdr|logo|brand\w*",
    "footer": r"\w*footer|foot|ftr|contentinfo|copyright|legal|colophon|imprint|bottom",
    "sidebar": r"aside|\w*sidebar|side|rail|widgets?|complementary|related|recommend\w*|popular|trending|teasers?",
    "notice": r"cookies?\w*|consent|gdpr|notices?|notification|alert\w*|dialog|modal|popup|overlay|paywall|disclaimer",
    "advert": r"ads?|adv|advert\w*|adsbygoogle|ad(?:box|slot|unit)|sponsor\w*|promo\w*|banner",
    "form": r"form|button|label|fieldset|newsletter|subscribe|subscription|signup|login|search",
    "comment": r"comment(?!ary)\w*|cmts?|repl(?:y|ies)|respon(?:d|ses?)|discussion|disqus|thread|reactions?|feedback",
    "extra": r"share|sharing|social|tags|byline|meta|author|dateline",
    "content": r"article\w*|main\w*|content|post|entry|story|text|prose",
}
_SECTION_RE = re.compile(
    "|".join(
        f"(?P<{section}>{pattern})" for section, pattern in _SECTION_PATTERNS.items()
    )
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STRUCTURAL_TAGS = frozenset(
    "article main nav header footer aside form section ul ol dl table blockquote figure".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li ul ol dl dt dd blockquote".split()
)
_HEADING_TAGS = ("h1", "h2", "h3")


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and link type (its structural relation to the previous block)."""
    parents = [element.parent for element in page.elements]
    non_link_chars = _sum_by_element(
        page, [len(block.text) - block.link_chars for block in page.blocks]
    )
    link_chars = _sum_by_element(page, [block.link_chars for block in page.blocks])
    ancestor_features, is_boilerplate = _ancestor_features(page, non_link_chars)

    containers: list[int] = []
    for i, element in enumerate(page.elements):
        containers.append(
            containers[element.parent] if element.tag in _PARAGRAPH_TAGS else i
        )
    headline_idx = _find_headline(page, is_boilerplate)
    main_container = _find_main_container(
        page, containers, is_boilerplate, headline_idx
    )
    in_main_container: list[bool] = []
    for i, parent in enumerate(parents):
        in_main_container.append(
            i == main_container or (i > 0 and in_main_container[parent])
        )

    features = []
    link_types = []
    prev_element_idx = None
    for i, block in enumerate(page.blocks):
        element_idx = block.element
        container = containers[block.element]
        tag = page.elements[element_idx].tag
        region = (
            "aside"
            if is_boilerplate[element_idx]
            else "core" if in_main_container[element_idx] else "elsewhere"
        )
        position = (
            "untitled"
            if headline_idx is None
            else (
                "before"
                if i < headline_idx
                else "after" if i > headline_idx else "title"
            )
        )
        features.append(
            [
                *ancestor_features[element_idx],
                *_text_features(block),
                f"tag:{tag}",
                f"{region}:{tag}",
                f"{region}:{position}",
                f"{region}:direct:{main_container in (container, parents[element_idx])}",
                f"container_links:{4 * link_chars[container] // (link_chars[container] + non_link_chars[container])}",
            ]
        )
        if prev_element_idx is None:
            link_types.append(0)
        elif is_boilerplate[prev_element_idx] != is_boilerplate[element_idx]:
            link_types.append(1)
        elif containers[prev_element_idx] == container:
            link_types.append(2)
        else:
            link_types.append(
                3 if parents[containers[prev_element_idx]] == parents[container] else 4
            )
        prev_element_idx = element_idx
    return features, link_types


def _text_features(block: Block) -> list[str]:
    text = block.text
    return [
        f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
        f"links:{(4 * block.link_chars + len(text) // 2) // len(text)}",
        f"sentence:{text[-1] in '.!?。'}",
        f"copyright:{'©' in text}",
    ]


def _sum_by_element(page: Page, block_values: Sequence[int]) -> list[int]:
    """Sum the per-block values over each element's subtree."""
    totals = [0] * len(page.elements)
    for block, value in zip(page.blocks, block_values, strict=True):
        totals[block.element] += value
    for i in range(len(totals) - 1, 0, -1):
        totals[page.elements[i].parent] += totals[i]
    return totals


def _ancestor_features(
    page: Page, non_link_chars: list[int]
) -> tuple[list[tuple[str, ...]], list[bool]]:
    """Return each element's own and inherited features, and whether it or an ancestor has a boilerplate name.

    Names on an article wrapper, such as 'has-sidebar', describe the layout rather than the content.
    """
    n_h1_blocks = _sum_by_element(
        page, [page.elements[block.element].tag == "h1" for block in page.blocks]
    )
    n_blocks = _sum_by_element(page, [1] * len(page.blocks))
    features, is_boilerplate = [()], [False]
    for i, element in enumerate(page.elements[1:], 1):
        tokens = (
            [element.tag, *_NAME_TOKEN_RE.findall(element.names)]
            if element.tag not in ("html", "body")
            else []
        )
        sections = {
            match.lastgroup
            for token in tokens
            if (match := _SECTION_RE.fullmatch(token.lower()))
        }
        contains_article = (
            n_h1_blocks[i]
            and 2 * non_link_chars[i] > non_link_chars[0]
            and element.tag != "header"
        )
        is_wrapper = contains_article or n_blocks[i] == n_blocks[0]
        own_features = [
            f"{'wrapper' if is_wrapper else 'part'}:{section}"
            for section in sorted(sections)
        ]
        own_features += [f"in:{element.tag}"] if element.tag in _STRUCTURAL_TAGS else []
        inherited = features[element.parent]
        features.append(
            tuple(dict.fromkeys([*inherited, *own_features]))
            if own_features
            else inherited
        )
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or (not is_wrapper and bool(sections - {"content"}))
        )
    return features, is_boilerplate


def _find_headline(page: Page, is_boilerplate: list[bool]) -> int | None:
    """Return the index of the most likely headline block, if any. Ties go to the earliest block."""
    scores = {}
    for i, block in enumerate(page.blocks):
        tag = page.elements[block.element].tag
        matches_title = len(block.text) > 8 and page.title.startswith(block.text)
        if (
            (matches_title and tag in _HEADING_TAGS)
            or tag == "h1"
            or (matches_title and not block.link_chars)
        ):
            scores[i] = (
                2 * matches_title
                + (tag in _HEADING_TAGS)
                + 2 * (not is_boilerplate[block.element])
            )
    return max(scores, key=scores.get, default=None)


def _find_main_container(
    page: Page,
    containers: list[int],
    is_boilerplate: list[bool],
    headline_idx: int | None,
) -> int:
    """Return the index of the innermost container with the most non-link text, favouring text just after the headline."""
    scores = [0.0] * len(page.elements)
    n_after_headline = 0
    for i, block in enumerate(page.blocks):
        if is_boilerplate[block.element]:
            continue
        is_after_headline = headline_idx is not None and i > headline_idx
        n_after_headline += is_after_headline
        score = (len(block.text) - block.link_chars) ** 0.5 * (
            1 + 8 / n_after_headline if is_after_headline else 1
        )
        container = containers[block.element]
        if container == block.element and container > 0:
            scores[page.elements[container].parent] += score
        scores[container] += score
    return max(reversed(range(len(scores))), key=scores.__getitem__)
