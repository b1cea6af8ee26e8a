"""Split HTML pages into text blocks and extract numeric features for each block."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "paragraph",
    "in_furniture",
    "in_body",
    "group_link_density",
)

# Tags that do not interrupt the flow of text.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr"
    " picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Tags without an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags that wrap a single unit of text instead of acting as containers.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set("p li dd dt pre blockquote figcaption caption address".split())
_WRAPPER_TAGS = (
    _HEADING_TAGS
    | _PARAGRAPH_TAGS
    | _INLINE_TAGS
    | set("ul ol dl figure hgroup".split())
)
# Tags whose content is not rendered as text.
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo rail recommended related"
    " replies reply respond responses search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
# Tags and keywords that indicate the article body. A higher weight is a stronger signal.
_BODY_KEYWORD_WEIGHTS = {
    "article": 3,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_][\w-]*")


@dataclass(eq=False, repr=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    furniture: bool = False
    body_sign: int = 0
    # Aggregated over the element and all of its ancestors.
    surest_sign: int = 0
    unseen: bool = False
    link: bool = False
    title: bool = False
    heading: bool = False
    paragraph: bool = False
    # The nearest non-inline ancestor and the nearest non-wrapper ancestor.
    outer_block: "_Element | None" = None
    outer_group: "_Element | None" = None


class Block(NamedTuple):
    text: str
    words: int
    link_words: int
    holder: _Element


def split_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, in document order. Malformed HTML is tolerated."""
    blocks, parts, link_parts = [], [], []
    block_element = current = _Element("")
    open_tags = Counter()

    def flush() -> None:
        if words := "".join(parts).split():
            n_link_words = min(len(" ".join(link_parts).split()), len(words))
            blocks.append(
                Block(" ".join(words), len(words), n_link_words, block_element)
            )
        parts.clear()
        link_parts.clear()

    for token in _TOKEN_PATTERN.finditer(html):
        text, tag, attributes = token.group("text", "tag", "attributes")
        if text:
            if not current.unseen and (parts or not text.isspace()):
                block_element = (
                    block_element
                    if parts and block_element.depth <= current.depth
                    else current
                )
                parts.append(_unescape_text(text))
                if current.link:
                    link_parts.append(parts[-1])
        elif tag:
            tag = tag.lower()
            if (
                parts
                and tag not in _INLINE_TAGS
                and tag not in _HIDDEN_TAGS
                and not current.unseen
            ):
                flush()
            if token["closes"]:
                current = _close_tag(current, open_tags, tag)
            else:
                current = _open(current, open_tags, tag, attributes)
    flush()
    return blocks


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` for each block of a page."""
    if not blocks:
        return np.empty((0, len(FEATURES)))
    elements = _collect_elements(blocks)
    boilerplate = _find_descendants(elements, _find_boilerplate(blocks, elements))
    boilerplate_mask = [block.holder in boilerplate for block in blocks]
    containers = [_find_container(block) for block in blocks]
    body = _find_article_body(
        [
            pair
            for pair, is_boilerplate in zip(zip(blocks, containers), boilerplate_mask)
            if not is_boilerplate
        ]
    )
    body_elements = _find_descendants(elements, {body})
    container_words = Counter()
    container_link_words = Counter()
    for block, container in zip(blocks, containers):
        container_words[container] += block.words
        container_link_words[container] += block.link_words

    text_features = np.array(
        [(block.words, block.link_words / block.words) for block in blocks]
    )
    padded = np.vstack([(0, 0), text_features, (0, 0)])
    structural_features = [
        (
            block.holder.heading,
            block.holder.paragraph,
            is_boilerplate,
            block.holder in body_elements,
            container_link_words[container] / container_words[container],
        )
        for block, container, is_boilerplate in zip(
            blocks, containers, boilerplate_mask
        )
    ]
    return np.hstack([text_features, padded[:-2], padded[2:], structural_features])


def _unescape_text(text: str) -> str:
    # Python rejects very long integer strings, which are not valid code points anyway.
    return unescape(re.sub(r"&#[0-9]{99,};?", "\ufffd", text)) if "&" in text else text


def _open(current: _Element, open_tags: Counter, tag: str, attributes: str) -> _Element:
    if (
        tag in _VOID_TAGS
        or attributes.endswith(('"/', "'/", " /"))
        or attributes == "/"
    ):
        return current
    if tag == "a":
        current = _close_tag(current, open_tags, "a")
    elif tag in _INLINE_TAGS and not attributes:
        return current
    elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS and not current.unseen:
        # Implied end tags: a block closes an open <p>, and an item or cell closes the previous one.
        enclosing_tag = _nearest_block_element(current).tag
        if enclosing_tag == "p" or (
            enclosing_tag == tag and tag in ("li", "td", "th", "dd", "dt")
        ):
            current = _close_tag(current, open_tags, enclosing_tag)
    open_tags[tag] += 1
    return _create_element(current, tag, attributes)


def _close_tag(current: _Element, open_tags: Counter, tag: str) -> _Element:
    n_open = open_tags[tag]
    while n_open and open_tags[tag] == n_open:
        open_tags[current.tag] -= 1
        current = current.parent
    return current


def _create_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hints = _STATE_CLASS_PATTERN.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", hints).lower()
    )
    keywords = set() if tag in ("html", "body") else set(re.findall("[a-z]+", hints))
    boilerplate_hints = (keywords & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    if boilerplate_hints == {"header"} and parent.surest_sign > 1:
        boilerplate_hints = set()
    hidden = "hidden" in attrs or re.search(r"display:\s*none", attrs.get("style", ""))
    body_weight = min(
        max((_BODY_KEYWORD_WEIGHTS.get(word, 0) for word in keywords), default=0), 2
    )
    body_weight = (
        0
        if tag in _WRAPPER_TAGS
        else max(body_weight, _BODY_KEYWORD_WEIGHTS.get(tag, 0))
    )
    return _Element(
        tag,
        parent,
        depth=parent.depth + 1,
        furniture=bool(boilerplate_hints),
        body_sign=body_weight,
        surest_sign=max(parent.surest_sign, body_weight),
        unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(hidden),
        link=parent.link or (tag == "a" and "href" in attrs),
        title=parent.title or tag == "h1",
        heading=parent.heading or tag in _HEADING_TAGS,
        paragraph=parent.paragraph or tag in _PARAGRAPH_TAGS,
        outer_block=_nearest_block_element(parent),
        outer_group=parent.outer_group if parent.tag in _WRAPPER_TAGS else parent,
    )


def _nearest_block_element(element: _Element) -> _Element:
    return element.outer_block if element.tag in _INLINE_TAGS else element


def _ancestor_path(
    element: _Element | None, visited: Container[_Element] = ()
) -> list[_Element]:
    """Return the path to ``element`` from the root, or from below its nearest visited ancestor."""
    path = []
    while element and element not in visited:
        path.append(element)
        element = element.parent
    return path[::-1]


def _collect_elements(blocks: list[Block]) -> list[_Element]:
    """Return all elements that enclose the blocks, with parents before their children."""
    visited = {}
    for block in blocks:
        visited |= dict.fromkeys(_ancestor_path(block.holder, visited))
    return list(visited)


def _find_descendants(
    elements: list[_Element], roots: set[_Element | None]
) -> set[_Element]:
    descendants = set()
    for element in elements:
        if element in roots or element.parent in descendants:
            descendants.add(element)
    return descendants


def _find_boilerplate(blocks: list[Block], elements: list[_Element]) -> set[_Element]:
    """Return elements flagged as boilerplate, except those with the title and most of the text."""
    word_counts = dict.fromkeys([None, *elements], 0)
    title_ancestors = set()
    for block in blocks:
        word_counts[block.holder] += block.words - block.link_words
    with_body_hint = {block.holder for block in blocks if block.holder.surest_sign}
    for element in reversed(elements):
        word_counts[element.parent] += word_counts[element]
        if has_body_hint := element in with_body_hint:
            with_body_hint.add(element.parent)
        if (
            element in title_ancestors
            or element.tag == "main"
            or (element.tag == "h1" and has_body_hint)
        ):
            title_ancestors.add(element.parent)
    flagged = (element for element in elements if element.furniture)
    total_words = word_counts[elements[0]]
    return {
        element
        for element in flagged
        if element not in title_ancestors or 2 * word_counts[element] < total_words
    }


def _find_container(block: Block) -> _Element:
    """Return the element that contains a block and its siblings."""
    element = _nearest_block_element(block.holder)
    return (
        element
        if element.body_sign or element.tag in ("", "td")
        else element.outer_group
    )


def _find_article_body(candidates: list[tuple[Block, _Element]]) -> _Element | None:
    """Return the element most likely to be the article body.

    Containers are scored by non-link word count, with a boost for titles and body keywords. The
    top container is then expanded to the ancestor with the highest body weight, or else to one
    that includes the title.
    """
    scores, title = Counter(), None
    for block, container in candidates:
        is_title = not block.link_words and block.holder.title
        title = title or (block if is_title else None)
        weight = block.holder.surest_sign
        scores[container] += (block.words - block.link_words + 25 * is_title) * (
            1 + weight * weight
        )
    if not scores:
        return None
    path = _ancestor_path(scores.most_common(1)[0][0])
    best_match = max(path, key=lambda element: element.body_sign)
    if best_match.body_sign < 3 and title:
        depth = path.index(best_match) if best_match.body_sign == 2 else len(path) - 1
        for element in reversed(path[max(depth - 1, 0) : depth + 1]):
            if element in _ancestor_path(title.holder) and element.tag not in (
                "",
                "html",
                "body",
            ):
                return element
    return best_match if best_match.body_sign > 1 else path[-1]
