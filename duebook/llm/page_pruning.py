"""Select a page's main content blocks using its site's style tree.

Importance scores come from the tree, and markup only reweights them. Boilerplate-like names lower an element's score
unless the tree shows that it wraps the page's novel text. If a declared article (an article or main element) has
enough novel text, the output is truncated at the end of that article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from duebook.llm.page_outline import HEADING_TAGS, Element, BoilerplateHint, PageOutline

# Below this entropy, an element has the same style on about 19 in 20 pages.
FIXED_STYLE_THRESHOLD = 0.2

# Minimum characters of novel text for a branch to be a candidate article rather than a teaser or label.
MIN_CONTENT_CHARS = 200

# Importance multipliers for explicit boilerplate and for weak hints (outside the article, inside the article).
BOILERPLATE_WEIGHT = 0.1
HINT_WEIGHTS = (0.5, 0.9)


@dataclass(frozen=True)
class PruningConfig:
    """Pruning settings. A branch is dropped if its importance is below `threshold` times the mean for the site's text.

    Importance is based on the content score. Style variation adds at most `presentation_weight` of the gap to 1.
    A template slot is down-weighted proportionally when its novel text per page is below `slot_share` times that of
    the page's element with the most. Elements with a headline or inside the declared main content are not slots.
    Text outside the declared content is likewise down-weighted when it is below `slot_share` times the text inside.

    The tree gets full weight once a site has `evidence_pages` pages, and less weight with fewer pages.
    An element whose link density exceeds `max_link_share` is treated as a menu. If `use_markup` is false, tag and
    class name hints are ignored and only the tree is used.
    """

    threshold: float = 0.8
    presentation_weight: float = 0.1
    slot_share: float = 0.2
    evidence_pages: int = 8
    max_link_share: float = 0.7
    use_markup: bool = True

    def __post_init__(self) -> None:
        if self.evidence_pages < 2:
            raise ValueError("it takes two pages for anything to recur")


class BranchStats(NamedTuple):
    """Style tree statistics for an element. The defaults describe an element that appears on only one page."""

    pages: int = 1
    style_entropy: float = 0.0
    text_entropy: float = 0.0
    new_chars: float = 0.0


def get_content_blocks(
    outline: PageOutline, config: PruningConfig
) -> list[tuple[Element, str]]:
    """Return the page's text blocks, filtering out menus by link density."""
    max_link_share = config.max_link_share
    return [
        (element, text)
        for element, text in outline.blocks
        if (element.declared and not element.doubted)
        or element.link_chars <= max_link_share * element.chars
    ]


def select_main_text(
    outline: PageOutline,
    branches: Mapping[int, BranchStats],
    site_entropy: float,
    config: PruningConfig,
) -> str:
    """Return the blocks of the important branches, one per line. `site_entropy` is the mean over the site's text."""
    tree = defaultdict(BranchStats, branches)
    blocks = get_content_blocks(outline, config)
    max_entropy = log(max(tree[outline.elements[0].key].pages, config.evidence_pages))
    cutoff = config.threshold * (1 - site_entropy / max_entropy) - 1e-9

    def compute_importance(key: int, content_score: float) -> float:
        return (
            content_score
            + (1 - content_score)
            * config.presentation_weight
            * tree[key].style_entropy
            / max_entropy
        )

    slot_weights = _compute_template_weights(outline, tree, config)
    scores = {
        e: (1 - tree[e.key].text_entropy / max_entropy) * slot_weights.get(e.key, 1.0)
        for e, _ in blocks
    }
    name_weights = _compute_name_weights(
        outline, {e: e.chars * score for e, score in scores.items()}, config
    )
    trusted_chars = {
        e: e.chars * score
        for e, score in scores.items()
        if name_weights[e] >= config.threshold
    }
    outside_weight = _compute_outside_content_weight(trusted_chars, config)

    chars = defaultdict(float)
    score_sums = defaultdict(float)
    penalized_keys = set()
    for element, score in scores.items():
        weight = name_weights[element] * (1.0 if element.declared else outside_weight)
        if weight < config.threshold:
            # Cap likely boilerplate at the site-level cutoff so it cannot outscore articles duplicated across the site.
            score = min(score, cutoff)
            penalized_keys.add(element.key)
        chars[element.key] += element.chars * name_weights[element]
        score_sums[element.key] += (
            element.chars * name_weights[element] * weight * score
        )
    selected = {
        key
        for key, size in chars.items()
        if size and compute_importance(key, score_sums[key] / size) >= cutoff
    }
    # Score each branch bottom-up as the weighted mean of its contents. Static text in an important branch is kept.
    parents = {element.key: element.parent.key for element in outline.elements[1:]}
    for key, parent in reversed(parents.items()):
        if chars[key]:
            branch_score = compute_importance(key, score_sums[key] / chars[key])
            chars[parent] += chars[key]
            score_sums[parent] += chars[key] * branch_score
            if branch_score >= cutoff and key not in penalized_keys:
                selected.add(key)
    return "\n".join(
        text
        for element, text in blocks[: _find_article_end(blocks, trusted_chars)]
        if element.key in selected
    )


def _compute_template_weights(
    outline: PageOutline, tree: Mapping[int, BranchStats], config: PruningConfig
) -> dict[int, float]:
    """Return importance multipliers, by element key, for site template elements with little novel text."""
    root, *elements = outline.elements
    if tree[root.key].style_entropy >= FIXED_STYLE_THRESHOLD:
        return {}
    template_keys = {root.key}
    for element in elements:
        stats = tree[element.key]
        parent = element.parent.key
        is_fixed = (
            stats.style_entropy < FIXED_STYLE_THRESHOLD
            and 2 * stats.pages > tree[parent].pages
        )
        is_content_heading = (
            element.tag in HEADING_TAGS and tree[parent].new_chars >= MIN_CONTENT_CHARS
        )
        if (
            is_fixed
            and parent in template_keys
            and not (element.declared or element.headlined or is_content_heading)
        ):
            template_keys.add(element.key)
    min_chars = config.slot_share * max(
        tree[e.key].new_chars
        for e in outline.elements
        if e.mark < BoilerplateHint.FURNITURE
    )
    confidence = min((tree[root.key].pages - 1) / (config.evidence_pages - 1), 1.0) ** 2
    slot_chars = ((key, tree[key].new_chars) for key in template_keys - {root.key})
    return {
        key: 1 - confidence * (1 - chars / min_chars)
        for key, chars in slot_chars
        if chars < min_chars
    }


def _compute_name_weights(
    outline: PageOutline, novel_chars: Mapping[Element, float], config: PruningConfig
) -> dict[Element, float]:
    """Return each element's importance multiplier, based on its own boilerplate hint and those of its ancestors."""
    wrappers = _find_content_wrappers(outline, novel_chars, config)
    inherited = {None: 1.0}
    weights = {}
    for element in outline.elements:
        in_article = (
            element.declared is not None
            or novel_chars.get(element.parent, 0.0) >= MIN_CONTENT_CHARS
        )
        hint_weight = (
            1.0,
            HINT_WEIGHTS[in_article],
            BOILERPLATE_WEIGHT,
            BOILERPLATE_WEIGHT,
        )[element.mark]
        inherited[element] = min(
            inherited[element.parent], 1.0 if element in wrappers else hint_weight
        )
        is_outer_wrapper = (
            element in wrappers
            and element.leads
            and not (element.declared or element.headlined)
        )
        weights[element] = hint_weight if is_outer_wrapper else inherited[element]
    return weights


def _find_content_wrappers(
    outline: PageOutline, novel_chars: Mapping[Element, float], config: PruningConfig
) -> set[Element]:
    """Find elements that have boilerplate-like names but wrap the page's novel text."""
    root = outline.elements[0]
    subtree_chars = defaultdict(float, novel_chars)
    for element in reversed(outline.elements[1:]):
        if not element.mark:
            subtree_chars[element.parent] += subtree_chars[element]
    # Comments can be longer than their article, so override an explicit hint only if the page has no other content.
    lacks_content = subtree_chars[root] < MIN_CONTENT_CHARS / 2 and not any(
        e.declared or e.headlined for e in outline.elements if not e.doubted
    )

    def is_candidate(element: Element) -> bool:
        if element.doubted == BoilerplateHint.FURNITURE:
            return lacks_content and element.leads
        return element.leads or subtree_chars[element] >= MIN_CONTENT_CHARS

    wrapper = max(
        (e for e in outline.elements if e.mark and is_candidate(e)),
        key=subtree_chars.__getitem__,
        default=root,
    )
    wrappers = set()
    if subtree_chars[root] < config.slot_share * subtree_chars[wrapper]:
        while wrapper is not root:
            wrappers.add(wrapper)
            wrapper = wrapper.parent
    return wrappers


def _compute_outside_content_weight(
    novel_chars: Mapping[Element, float], config: PruningConfig
) -> float:
    """Return the multiplier for text outside the declared content, which is below 1 if that text is relatively short."""
    min_chars = config.slot_share * sum(
        size for element, size in novel_chars.items() if element.declared
    )
    outside_chars = sum(
        size for element, size in novel_chars.items() if not element.declared
    )
    return min(outside_chars / min_chars, 1.0) if min_chars > 0 else 1.0


def _find_article_end(
    blocks: Sequence[tuple[Element, str]], novel_chars: Mapping[Element, float]
) -> int:
    """Return the exclusive end index of a declared article with enough novel text, or `len(blocks)` to keep all."""
    article_chars = defaultdict(float)
    for element, size in novel_chars.items():
        article_chars[element.declared] += size
    with_headline = {element.declared for element in novel_chars if element.headlined}
    candidates = [
        e
        for e, size in article_chars.items()
        if e and size * (1 + (e in with_headline)) >= MIN_CONTENT_CHARS
    ]
    if not candidates:
        return len(blocks)
    primary = min(
        candidates, key=lambda e: (e.tag != "article", e not in with_headline)
    )
    # Treat sibling articles as one. If the headline only appears later, the main content is still ahead.
    end = max(
        count
        for count, (e, _) in enumerate(blocks, 1)
        if e.declared and e.declared.parent is primary.parent
    )
    trailing = {e for e, _ in blocks[end:]} - {e for e, _ in blocks[:end]}
    return (
        end
        if primary in with_headline
        or not any(e.headlined and e in novel_chars for e in trailing)
        else len(blocks)
    )
