"""Parse a page's DOM into layout elements and the text blocks they contain. Malformed HTML is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape

from xxhash import xxh3_64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
LAYOUT_TAGS = _word_set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td th tr ul"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (
    LAYOUT_TAGS
    | HEADING_TAGS
    | _word_set("address body br caption dd dt figcaption hr li p pre summary")
)
VOID_TAGS = _word_set(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
CONTROL_TAGS = _word_set("button select svg")
UNRENDERED_TAGS_PATTERN = "iframe|noscript|script|style|template|textarea|title"

# Maps each start tag to the tags it implicitly closes when they are the innermost open element.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate indicators: tag names, and keywords in a class, id or role attribute.
BOILERPLATE_TAGS = _word_set("aside dialog footer header menu nav")
BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe"
)
# A header inside an article contains the headline, so it is not boilerplate.
INNER_TAGS = BOILERPLATE_TAGS - {"header"}
INNER_WORDS = BOILERPLATE_WORDS - {"header"}
# A class such as `has-sidebar` or `category-social` describes the page, not the element.
STATE_WORDS = _word_set("category has no tag with")
# Words that describe an element's position or shape rather than its purpose.
STRUCTURAL_WORDS = _word_set(
    "area bar block bottom box button buttons container inner item items left link links list main outer panel post "
    "posts right section site slot top widget wrap wrapper"
)

MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<skipped>{UNRENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=skipped)\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python raises on parsing integers with thousands of digits, and no code point needs this many.
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates boilerplate. A name such as `market-share` is only a partial match."""

    NONE = 0
    HINT = 1
    FORM = 2
    FURNITURE = 3


@dataclass(slots=True, eq=False)
class Element:
    """A layout element. `key` is a hash of its DOM path, so it is stable across the pages of a site.

    `style` lists its children's tags and names. `mark` is its own boilerplate hint, and `doubted` is the strongest
    hint on it or any ancestor. `declared` is the outermost enclosing article, falling back to the main element.
    `headlined` is true for an h1 or the parent of one. `leads` is true if its subtree, including the element itself,
    contains an h1 or a declared article or main element.
    """

    key: int
    parent: Element | None
    mark: BoilerplateHint = BoilerplateHint.NONE
    doubted: BoilerplateHint = BoilerplateHint.NONE
    unseen: bool = False
    declared: Element | None = None
    tag: str = ""
    headlined: bool = False
    leads: bool = False
    style: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0


class PageOutline:
    """A parsed page: `elements` with parents before children, and (element, text) `blocks` in document order."""

    def __init__(self, html: str, site: int, use_markup: bool = True):
        self.elements = [Element(hash_key("", site), None)]
        self.blocks: list[tuple[Element, str]] = []
        self._use_markup = use_markup
        self._stack: list[tuple[str, Element]] = [("", self.elements[0])]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False

        parts = iter(
            MARKUP_PATTERN.split(OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html))
        )
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.leads |= element.headlined or element.declared is element
            element.parent.leads |= element.leads

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._stack[-1][0] == "p" or self._stack[-1][
                0
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return

        element = self._stack[-1][1]
        names, hint, is_hidden, is_main = _classify_element(
            tag, attributes, element.declared is not None
        )
        if not self._use_markup:
            hint = BoilerplateHint.NONE
            is_hidden = False
            is_main = False
        if tag in BLOCK_TAGS and not element.unseen:
            signature = f"{tag} {names}"
            element.style.append(signature)
            element.headlined |= tag == "h1"
            if tag in LAYOUT_TAGS or names or is_hidden:
                occurrence = element.seen[signature] = element.seen.get(
                    signature, 0
                ) + (tag in LAYOUT_TAGS)
                key = hash_key(f"{signature} {occurrence}", element.key)
                content_root = element.declared
                element = Element(
                    key,
                    element,
                    hint,
                    max(hint, element.doubted),
                    is_hidden,
                    content_root,
                    tag,
                )
                element.headlined = tag == "h1"
                if (
                    is_main
                    and not is_hidden
                    and not (content_root and content_root.tag == "article")
                ):
                    element.declared = element
                self.elements.append(element)
        elif is_hidden or hint == BoilerplateHint.FURNITURE:
            # Inline elements are not tree nodes and cannot be scored, so drop their text outright.
            element = Element(0, None, unseen=True)
        elif tag not in BLOCK_TAGS and not self._open[tag]:
            return
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in LAYOUT_TAGS:
            self._in_link = False
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _add_text(self, text: str) -> None:
        element = self._stack[-1][1]
        if not element.unseen:
            self._pieces.append(text := unescape(text))
            self._holder = element
            if self._in_link:
                element.link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._holder.chars += len(text)
                self.blocks.append((self._holder, text))
            self._pieces.clear()


def hash_key(text: str, parent_key: int) -> int:
    """Return a 63-bit hash of `text`, seeded with `parent_key`."""
    return xxh3_64_intdigest(text.encode(), parent_key & (1 << 63) - 1) >> 1


def _classify_element(
    tag: str, attributes: str, in_main: bool
) -> tuple[str, BoilerplateHint, bool, bool]:
    """Return an element's names without digits, its boilerplate hint, and its hidden and main-content flags."""
    attrs = (
        {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    tags, keywords = (
        (INNER_TAGS, INNER_WORDS) if in_main else (BOILERPLATE_TAGS, BOILERPLATE_WORDS)
    )
    hint = (
        BoilerplateHint.FURNITURE
        if tag in tags
        else BoilerplateHint.FORM if tag == "form" else BoilerplateHint.NONE
    )
    words = set()
    for name in " ".join(
        attrs.get(attr, "") for attr in ("class", "id", "role")
    ).split():
        parts = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        if parts and parts[0] not in STATE_WORDS:
            words.update(parts, ["".join(parts)])
            if "".join(parts) in keywords or (
                keywords & set(parts) and set(parts) - STRUCTURAL_WORDS <= keywords
            ):
                hint = BoilerplateHint.FURNITURE
            elif keywords & set(parts):
                hint = max(hint, BoilerplateHint.HINT)
    is_hidden = (
        tag in CONTROL_TAGS
        or "hidden" in attrs
        or "style" in attrs
        and HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return (
        " ".join(sorted(words)),
        hint,
        bool(is_hidden),
        tag in ("article", "main") or attrs.get("role") == "main",
    )
