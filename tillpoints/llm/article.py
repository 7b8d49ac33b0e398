"""Select the slots of a site's wrapper that contain a page's article.

A slot's weight is its average non-link text length per page. Constant text counts once for the
whole site, so template text has negligible weight, and record lists are down-weighted. The article
is the innermost element that holds most of the weight, excluding any boilerplate, link lists and
constant parts inside it, and any comments or teasers that the template appends to it. A constant
heading is kept if the text that it introduces is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tillpoints.llm.html_tokens import (
    FURNITURE_MARK,
    HEADINGS,
    HINT_MARK,
    Text,
    tokenize_html,
)
from tillpoints.llm.wrappers import (
    GROUP,
    TEMPLATE_PAGES,
    TEXT,
    Node,
    align,
    count_constant_pages,
    build_page_wrapper,
)

_MAIN_SHARE = 2 / 3
_LANDMARK_SHARE = 1 / 4
_MAX_LINK_SHARE = 2 / 3

# A repeated element with several fields is a record, such as a comment or a teaser.
_RECORD_TAGS = frozenset(["article", "div", "li"])
_RECORD_FACTOR = 1 / 8

# Pseudo-tag added to a part's tags if it contains repeated paragraphs.
_PARAGRAPH_RUN = "p+"

_HEADLINE_TAGS = ("h1", "h2")
_LANDMARK_TAGS = frozenset(["article", "main"])
_BODY_TEXT_TAGS = frozenset([TEXT, "p"])
_PROSE_TAGS = HEADINGS.union(
    _BODY_TEXT_TAGS, "blockquote dd dl dt li ol pre ul".split()
)
_HEADING_LIKE_TAGS = HEADINGS.union("caption dt summary th thead".split())

# Text of up to this many characters is treated as a field or label rather than prose.
_FIELD_CHARS = 60

# Patterns that identify user-generated records by their short fields or section heading.
_BYLINE_PATTERN = re.compile(
    r"\d+[./-]\d+[./-]\d+|\d\d?\W+\w*\W*(?:19|20)\d\d\b|(?<!\w)@\w|^by\s"
    r"|\b(?:ago|yesterday|posted|reply|said|says|wrote)\b",
    re.IGNORECASE,
)
_DISCUSSION_PATTERN = re.compile(
    r"\b(?:comments?|discussion|feedback|reactions|readers?|replies|responses|reviews|thoughts)\b",
    re.IGNORECASE,
)


class _Part(NamedTuple):
    """A wrapper node populated by the page, with its total weight and its slot-only weight."""

    node: Node
    parts: list[_Part]
    weight: float
    slot_weight: float
    link_share: float
    chars: int
    tags: frozenset[str]


def _is_slot(text_node: Node) -> bool:
    """Return whether a text node varies, or appears on too few pages to be considered constant."""
    return text_node.checksum is None or text_node.pages < 2


def _build_parts(node: Node) -> list[_Part]:
    """Build the part for a node if the page populates it. Groups are flattened to their members."""
    if node.label == TEXT:
        if not node.blocks:
            return []
        page_count = max(node.pages, 1)
        is_slot = _is_slot(node)
        weight = (node.chars - node.link_chars) / (
            page_count if is_slot else page_count**2
        )
        link_share = node.link_chars / node.chars
        return [
            _Part(
                node, [], weight, weight * is_slot, link_share, node.chars, frozenset()
            )
        ]
    parts = [part for child in node.children for part in _build_parts(child)]
    if node.label == GROUP or not parts:
        return [part._replace(node=part.node._replace(repeated=True)) for part in parts]
    return [_assemble_part(node, parts)]


def _count_unfilled_prose_chars(node: Node) -> int:
    """Count other pages' non-link characters in the prose slots that this page leaves empty."""
    if node.label == TEXT:
        return node.chars - node.link_chars if _is_slot(node) and not node.blocks else 0
    prose = (
        child
        for child in node.children
        if child.label in _PROSE_TAGS or child.label == GROUP
    )
    return sum(map(_count_unfilled_prose_chars, prose))


def _is_record(node: Node, parts: list[_Part]) -> bool:
    if not (node.repeated and len(parts) > 1 and node.tag in _RECORD_TAGS):
        return False
    return all(part.tags.isdisjoint(_HEADLINE_TAGS) for part in parts)


def _assemble_part(node: Node, parts: list[_Part]) -> _Part:
    tag = node.tag
    node_tags = {tag, _PARAGRAPH_RUN} if tag == "p" and node.repeated else {tag}
    if len(parts) == len(node.children) == 1:
        return _Part(node, parts, *parts[0][2:-1], parts[0].tags | node_tags)
    chars = sum(part.chars for part in parts)
    tags = frozenset(node_tags).union(*(part.tags for part in parts))
    factor = _RECORD_FACTOR if _is_record(node, parts) else 1
    unfilled_weight = _count_unfilled_prose_chars(node) / max(node.pages, 1)
    return _Part(
        node,
        parts,
        factor * (unfilled_weight + sum(part.weight for part in parts)),
        factor * (unfilled_weight + sum(part.slot_weight for part in parts)),
        sum(part.link_share * part.chars for part in parts) / chars,
        chars,
        tags,
    )


def _wraps_article(part: _Part, page_weight: float) -> bool:
    """Return whether a part marked as boilerplate clearly contains the article itself."""
    has_headline = "h1" in part.tags or (part.node.tag == "form" and "h2" in part.tags)
    has_article = (
        has_headline and "p" in part.tags and part.weight > _MAIN_SHARE * page_weight
    )
    return has_article or "main" in part.tags


def _is_varying_prose(part: _Part) -> bool:
    """Return whether a part contains page-specific prose rather than links or records."""
    is_prose = part.slot_weight > _FIELD_CHARS and part.link_share < 1 - _MAX_LINK_SHARE
    return is_prose and not _varies_only_in_records(part)


def _remove_boilerplate(
    part: _Part,
    page_weight: float,
    in_landmark: bool = False,
    after_headline: bool = False,
) -> list[_Part]:
    """Remove boilerplate from a part, preserving the page's own headline from any header.

    A boilerplate hint in an element's name is ignored when the wrapper shows varying prose where
    the article is expected.
    """
    node = part.node
    is_boilerplate = node.label.endswith(FURNITURE_MARK)
    if node.label.endswith(HINT_MARK):
        in_content_area = in_landmark or after_headline or node.tag in _LANDMARK_TAGS
        is_boilerplate = not (
            in_content_area and (_is_varying_prose(part) or "h1" in part.tags)
        )
    if is_boilerplate and not _wraps_article(part, page_weight):
        if "header" not in node.label:
            return []
        headlines = _find_headlines(part, "h1" if "h1" in part.tags else "h2")
        return [
            headline
            for headline in headlines
            if in_landmark or _varies_across_pages(headline)
        ]
    if not part.parts:
        return [part]
    in_landmark, content_parts = in_landmark or node.tag in _LANDMARK_TAGS, []
    for child in part.parts:
        content_parts += _remove_boilerplate(
            child, page_weight, in_landmark, after_headline
        )
        after_headline = after_headline or child.node.tag == "h1"
    return [_assemble_part(node, content_parts)] if content_parts else []


def _varies_across_pages(part: _Part) -> bool:
    """Return whether a part differs between any two observed pages."""
    return part.node.checksum is None or any(map(_varies_across_pages, part.parts))


def _find_headlines(part: _Part, tag: str) -> Iterator[_Part]:
    if part.node.tag == tag:
        yield part
    elif tag in part.tags:
        for child in part.parts:
            yield from _find_headlines(child, tag)


def _is_landmark(part: _Part, parent_weight: float) -> bool:
    """Return whether a part has at least two of: a landmark tag, an h1, substantial body text."""
    has_landmark_tag = bool(part.tags & _LANDMARK_TAGS)
    has_headline = "h1" in part.tags
    is_substantial = part.weight >= _LANDMARK_SHARE * parent_weight
    return (
        has_landmark_tag
        + has_headline
        + (is_substantial and (has_landmark_tag or _PARAGRAPH_RUN in part.tags))
        >= 2
    )


def _find_main_part(part: _Part) -> _Part:
    """Descend into the highest-weight child until its siblings appear to belong to the article."""
    while part.node.tag != "article":
        landmarks = [child for child in part.parts if _is_landmark(child, part.weight)]
        best = max(landmarks or part.parts, key=lambda child: child.weight)
        siblings = [
            child.node
            for child in part.parts
            if child is not best and child.slot_weight
        ]
        if best.node.tag in _PROSE_TAGS or any(
            node.outline == best.node.outline for node in siblings
        ):
            break
        spans_siblings = any(
            node.label in _BODY_TEXT_TAGS or node.repeated
            for node in [best.node, *siblings]
        )
        if not landmarks and (
            spans_siblings or best.weight < _MAIN_SHARE * part.weight
        ):
            break
        part = best
    return part


def _varies_only_in_records(part: _Part) -> bool:
    if _is_record(part.node, part.parts):
        return True
    varying_parts = [child for child in part.parts if child.slot_weight]
    return bool(varying_parts) and all(map(_varies_only_in_records, varying_parts))


def _has_link_field(part: _Part) -> bool:
    return part.link_share > _MAX_LINK_SHARE or any(map(_has_link_field, part.parts))


def _is_thread(part: _Part, texts: Sequence[str]) -> bool:
    """Return whether a part lists records that look like comments or teasers.

    The signals are nested article elements, a discussion heading, byline or date fields, and link
    fields. Lists of steps, questions and similar content have none of these.
    """
    if not _varies_only_in_records(part):
        return False
    first_child = part.parts[0]
    if "article" in part.tags or first_child.node.tag not in HEADINGS:
        return "article" in part.tags
    heading, *fields = (texts[position] for position in sorted(_iter_blocks(part)))
    if not _is_record(part.node, part.parts) and _DISCUSSION_PATTERN.search(heading):
        return True
    bylines = [
        text
        for text in fields
        if len(text) <= _FIELD_CHARS and _BYLINE_PATTERN.search(text)
    ]
    return not first_child.slot_weight and (bool(bylines) or _has_link_field(part))


def _remove_trailing_threads(parts: list[_Part], texts: Sequence[str]) -> list[_Part]:
    """Remove comment and teaser threads that follow the article's last paragraph."""
    is_thread = [_is_thread(part, texts) for part in parts]
    prose_indices = (
        i for i, part in enumerate(parts) if part.slot_weight and "p" in part.tags
    )
    last_prose_index = max(
        (i for i in prose_indices if not is_thread[i]), default=len(parts)
    )
    return [
        part
        for i, part in enumerate(parts)
        if i <= last_prose_index or not is_thread[i]
    ]


def _is_heading_only(part: _Part, texts: Sequence[str]) -> bool:
    """Return whether a part contains only headings, header cells and table labels."""
    if part.node.tag == "td":
        return all(
            len(texts[position]) <= _FIELD_CHARS for position in _iter_blocks(part)
        )
    if part.node.tag in _HEADING_LIKE_TAGS:
        return True
    return bool(part.parts) and all(
        _is_heading_only(child, texts) for child in part.parts
    )


def _article_blocks(
    main_part: _Part, texts: Sequence[str], constant_page_counts: Sequence[int]
) -> set[int]:
    """Return the positions of the article's text blocks, given `count_constant_pages` for each."""
    # If nearly all text is constant, the pages are duplicates, so constant text is not a signal.
    pages_differ = main_part.slot_weight > main_part.weight / 2
    selected_blocks, constant_headings = set(), []
    pending = [
        (part, False) for part in _remove_trailing_threads(main_part.parts, texts)
    ]
    while pending:
        part, in_heading = pending.pop()
        node = part.node
        min_pages = max(
            TEMPLATE_PAGES if node.label in _PROSE_TAGS else 2, main_part.node.pages / 2
        )
        allow_links = node.label in _BODY_TEXT_TAGS or node.tag in HEADINGS
        if node.tag == "h1":
            selected_blocks.update(_iter_blocks(part))
        elif part.link_share > _MAX_LINK_SHARE and not allow_links:
            continue
        elif pages_differ and not part.slot_weight and node.pages >= min_pages:
            constant_headings += (
                _iter_blocks(part)
                if in_heading or _is_heading_only(part, texts)
                else ()
            )
        elif node.label == TEXT:
            constant_blocks = {
                i
                for i in node.blocks
                if pages_differ and constant_page_counts[i] >= min_pages
            }
            selected_blocks.update(set(node.blocks) - constant_blocks)
            constant_headings += constant_blocks if in_heading else ()
        else:
            in_heading = in_heading or _is_heading_only(part, texts)
            pending += ((child, in_heading) for child in part.parts)
    for position in sorted(constant_headings, reverse=True):
        if position + 1 in selected_blocks:
            selected_blocks.add(position)
    return selected_blocks


def _iter_blocks(part: _Part) -> Iterator[int]:
    yield from part.node.blocks
    for child in part.parts:
        yield from _iter_blocks(child)


def _find_outer_headline(content: _Part, first_block: int) -> list[int]:
    """Find headline blocks outside the article: an h1 slot, or else an h2 slot just before it."""
    h1_blocks, h2_blocks = (
        [
            list(_iter_blocks(headline))
            for headline in _find_headlines(content, tag)
            if headline.slot_weight
        ]
        for tag in _HEADLINE_TAGS
    )
    headline_blocks = h1_blocks or [
        blocks for blocks in h2_blocks if first_block - 1 in blocks
    ]
    return [position for blocks in headline_blocks for position in blocks]


def extract_main_text(page: str, wrapper: Node | None) -> str:
    """Extract a page's article text using its site's wrapper, falling back to the page alone."""
    tokens = tokenize_html(page)
    probe = build_page_wrapper(tokens, probe=True)
    parts = _build_parts(align(wrapper, probe) if wrapper else probe)
    content = _remove_boilerplate(parts[0], parts[0].weight) if parts else []
    if not content:
        return ""
    main_part = _find_main_part(content[0])
    texts = [token.text for token in tokens if isinstance(token, Text)]
    positions = _article_blocks(
        main_part, texts, list(count_constant_pages(wrapper or probe, tokens))
    )
    if "h1" not in main_part.tags and main_part.node.tag != "article":
        positions.update(_find_outer_headline(content[0], min(positions, default=0)))
    return " ".join(texts[position] for position in sorted(positions))
