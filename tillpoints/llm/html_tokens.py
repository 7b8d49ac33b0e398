"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

# Number of nesting levels preserved from both the root and the leaves, regardless of page depth.
# Only the levels in between are flattened. In practice, they are long runs of unclosed containers.
_MAX_RETAINED_LEVELS = 32
# Extra levels kept in that middle range for elements that locate the article, then for boilerplate.
_CONTENT_SIGNAL_LEVELS = 16

# Label suffixes for elements whose markup indicates definite or possible boilerplate, respectively.
FURNITURE_MARK, HINT_MARK = "!", "?"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_SIGNAL_TAGS = HEADINGS.union(["article", "main", "p"])
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header iframe menu nav noscript object select svg "
    "template video".split()
)
_BLOCK_TAGS = HEADINGS.union(
    _BOILERPLATE_TAGS,
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
# Boilerplate tags that can appear inside a paragraph without closing it.
_PHRASING_TAGS = frozenset(
    "audio button iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes and the elements that limit its scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Words that sites commonly use to name ads and other boilerplate.
_ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement adverts".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "breadcrumb breadcrumbs comment comments contentinfo disqus footer header masthead nav navbar "
    "newsletter pagination popup sidebar".split()
)
# Ambiguous words that can also name boilerplate. Combined with a non-filler word they are only a
# hint: related-posts is boilerplate, but related-work may be a section of the article.
_BOILERPLATE_HINT_WORDS = frozenset(
    "alert banner complementary consent cookie cookies menu modal navigation notice promo related "
    "replies reply share social sponsor sponsored subscribe widget".split()
)
_FILLER_WORDS = frozenset(
    "area articles bar block bottom box buttons container content item items left links list main "
    "page panel post posts right section site stories top wrap wrapper".split()
)
# Words that follow one of these describe layout or topic, as in has-sidebar or tag-cookies.
_QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())
# Tags for which "header" in a name means a section or table header, not the page header.
_HEADER_TAGS = HEADINGS.union(["caption", "th", "thead", "tr"])

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
      | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
      | [!?/][^>]* (?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PLAIN_CLASS = re.compile(r"(?<!\S)[A-Za-z_-]{1,40}(?!\S)")
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    """A start tag. The label is the tag name, followed by ``.class`` if it has a plain class."""

    label: str


class EndTag(NamedTuple):
    """The end of the innermost open element."""


class Text(NamedTuple):
    """A block of decoded, whitespace-normalized text and its number of link characters."""

    text: str
    link_chars: int


Token = StartTag | EndTag | Text


def _split_name_words(name: str) -> set[str]:
    words = map(str.lower, _NAME_WORD.findall(name))
    return set(takewhile(lambda word: word not in _QUALIFIER_WORDS, words))


def _classify_element(tag: str, attributes: dict[str, str]) -> str:
    """Return an element's boilerplate or hint marker, if any, from its visibility, tag and names."""
    if tag in ("html", "body"):
        return ""
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    is_advert = attributes.get("aria-label", "").lower() in _ADVERT_WORDS
    if is_hidden or is_advert or tag in _BOILERPLATE_TAGS:
        return FURNITURE_MARK
    # Skip a heading's id, which is derived from its text. A custom element's tag counts as a name.
    name_attrs = ("class",) if tag in HEADINGS else ("class", "id", "role")
    is_custom = "-" in tag
    raw_names = [attributes[name] for name in name_attrs if name in attributes] + [
        tag
    ] * is_custom
    names = list(map(_split_name_words, " ".join(raw_names).split()))
    words = set().union(*names) - ({"header"} if tag in _HEADER_TAGS else set())
    if tag not in _BLOCK_TAGS and not is_custom:
        # Only ad words are reliable on inline elements: "comment" could mean a code comment.
        return FURNITURE_MARK if words & _ADVERT_WORDS else ""
    hint_names = [name for name in names if name & _BOILERPLATE_HINT_WORDS]
    if words & _BOILERPLATE_WORDS or any(
        name - _BOILERPLATE_HINT_WORDS <= _FILLER_WORDS for name in hint_names
    ):
        return FURNITURE_MARK
    return HINT_MARK if hint_names else ""


def _build_block_label(tag: str, attribute_text: str) -> str | None:
    """Return the label for a block element, or None for inline markup."""
    pairs = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
    marker = _classify_element(tag, attributes)
    if tag not in _BLOCK_TAGS:
        return tag + marker if marker else None
    return (
        ".".join([tag, *_PLAIN_CLASS.findall(attributes.get("class", ""))[:1]]) + marker
    )


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight digits (beyond any code point)."""
    return html.unescape(
        _LONG_REFERENCE.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


class _OpenTagStack:
    """A stack of open elements with constant-time lookup of the innermost element for a tag."""

    def __init__(self) -> None:
        self.stack: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.deepest = 0

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or -1 if none."""
        return max(
            (self.places[tag][-1] for tag in tags if tag in self.places), default=-1
        )

    def push(self, tag: str) -> None:
        """Open an element."""
        self.places.setdefault(tag, []).append(len(self.stack))
        self.stack.append(tag)
        self.deepest = max(self.deepest, len(self.stack))

    def pop(self) -> None:
        """Close the innermost element."""
        tag = self.stack.pop()
        self.places[tag].pop()
        if not self.places[tag]:
            del self.places[tag]


def _depth_before_start_tag(tag: str, open_tags: _OpenTagStack) -> int:
    """Return how many elements stay open after applying the end tags that a start tag implies."""
    depth = len(open_tags.stack)
    if tag in _IMPLIED_END_TAGS:
        close_depth, scope_depth = map(open_tags.innermost, _IMPLIED_END_TAGS[tag])
        if close_depth > scope_depth:
            return close_depth
    ends_paragraph = tag in _BLOCK_TAGS and tag not in _PHRASING_TAGS
    return (
        depth - 1 if ends_paragraph and depth and open_tags.stack[-1] == "p" else depth
    )


def _depth_after_end_tag(tag: str, open_tags: _OpenTagStack) -> int:
    """Return how many elements stay open after an end tag. An unmatched end tag closes nothing."""
    return (
        open_tags.places[tag][-1] if tag in open_tags.places else len(open_tags.stack)
    )


def _iter_tokens(page: str, open_tags: _OpenTagStack) -> Iterator[Token]:
    label_cache: dict[tuple[str, str], str | None] = {}
    fragments, link_chars, in_link = [], 0, False
    # Each text is followed by the next markup's capture groups. A sentinel pads the final text.
    parts = iter([*_MARKUP.split(page), None, "/", "", ""])
    for raw_text, _, slash, name, attributes in zip(*[parts] * 5):
        if raw_text:
            fragments.append(_decode_entities(raw_text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if name is None:
            continue
        tag, label = name.lower(), None
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            fragments.append(" " if tag in ("br", "hr") else "")
            continue
        if not slash:
            if (tag, attributes) not in label_cache:
                label_cache[tag, attributes] = _build_block_label(tag, attributes)
            label = label_cache[tag, attributes] or (
                tag if tag in open_tags.places else None
            )
        if label:
            depth = _depth_before_start_tag(tag, open_tags)
        elif not tag:
            depth = 0
        elif slash and (tag in _BLOCK_TAGS or tag in open_tags.places):
            depth = _depth_after_end_tag(tag, open_tags)
        else:
            continue

        if fragments:
            if text := " ".join("".join(fragments).split()):
                yield Text(text, min(link_chars, len(text)))
            fragments, link_chars = [], 0
        while len(open_tags.stack) > depth:
            in_link = False
            open_tags.pop()
            yield EndTag()
        if label:
            open_tags.push(tag)
            yield StartTag(label)


def _compute_element_extents(tokens: Sequence[Token]) -> dict[int, tuple[int, int]]:
    """Map each start tag's index to its end tag's index and the height of its subtree."""
    extents, starts, heights = {}, [], [0]
    for i, token in enumerate(tokens):
        if isinstance(token, StartTag):
            starts.append(i)
            heights.append(1)
        elif isinstance(token, EndTag):
            height = heights.pop()
            extents[starts.pop()] = i, height
            heights[-1] = max(heights[-1], height + 1)
    return extents


def _limit_nesting_depth(tokens: Sequence[Token]) -> Iterator[Token]:
    """Flatten intermediate levels to a recursion-safe depth, preserving their shallow subtrees.

    A container is also unwrapped if it is the only child of an unwrapped element or one with the
    same label. This puts matching parts of two pages at the same depth, however deep their content.
    """
    extents = _compute_element_extents(tokens)
    retained_stack = []
    depth = 0
    for i, token in enumerate(tokens):
        if isinstance(token, StartTag):
            end, height = extents[i]
            if token.label.endswith(FURNITURE_MARK):
                is_retained = (
                    height <= _MAX_RETAINED_LEVELS
                    or depth <= _MAX_RETAINED_LEVELS + _CONTENT_SIGNAL_LEVELS
                )
            elif token.label.partition(".")[
                0
            ] in _CONTENT_SIGNAL_TAGS or token.label.endswith(HINT_MARK):
                is_retained = (
                    height <= _MAX_RETAINED_LEVELS
                    or depth < _MAX_RETAINED_LEVELS + _CONTENT_SIGNAL_LEVELS
                )
            else:
                is_only_child = i - 1 in extents and extents[i - 1][0] == end + 1
                is_redundant = is_only_child and (
                    not retained_stack[-1] or tokens[i - 1] == token
                )
                is_retained = depth < _MAX_RETAINED_LEVELS or (
                    height <= _MAX_RETAINED_LEVELS and not is_redundant
                )
            retained_stack.append(is_retained)
            depth += is_retained
        elif isinstance(token, EndTag):
            is_retained = retained_stack.pop()
            depth -= is_retained
        if isinstance(token, Text) or is_retained:
            yield token


def tokenize_html(page: str) -> list[Token]:
    """Return a page's block tokens in order, omitting comments, scripts, styles and inline tags."""
    open_tags = _OpenTagStack()
    tokens = list(_iter_tokens(page, open_tags))
    return (
        tokens
        if open_tags.deepest <= _MAX_RETAINED_LEVELS
        else list(_limit_nesting_depth(tokens))
    )
