"""Infer a *wrapper*, a union-free regular expression, from the pages of one site.

The method follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as a wrapper
that matches only itself, and `align` generalises two wrappers into one. A text mismatch becomes a
slot. A tag mismatch becomes a repeated group if it repeats the preceding or following siblings;
otherwise the unmatched part becomes optional.

Token streams are balanced, so an expression is stored as a tree with one node per element.
A repetition merges its occurrences, so a wrapper also tracks *constants*: texts that appear on every
page under the same label path. These identify a boilerplate notice among any number of paragraphs.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash

from tillpoints.llm.html_tokens import (
    FURNITURE_MARK,
    HEADINGS,
    HINT_MARK,
    EndTag,
    StartTag,
    Token,
)

TEXT, GROUP, PAGE = "#text", "#group", "#page"

# Maximum number of siblings to align individually. Longer lists collapse into one repeated group,
# which bounds the wrapper size for freely mixed blocks. Their fixed texts remain in the constants.
MAX_SIBLINGS = 64
_MAX_REPEAT_WIDTH = 4

# Fixed text on fewer pages than this is more likely a duplicated article than a template.
TEMPLATE_PAGES = 4

# Adjacent siblings with these tags are collapsed into a repetition even without a mismatch.
_LIST_ITEMS = frozenset([TEXT, "p", "li"])

# Without a class, these tags vary with the page content and carry no layout information.
_CONTENT = HEADINGS.union(
    _LIST_ITEMS,
    "blockquote caption dd dl dt figcaption figure ol pre ul".split(),
    "table tbody td tfoot th thead tr".split(),
)


Constants = Mapping[int, tuple[int, frozenset[int]]]


class Node(NamedTuple):
    """An element, group or text node, with statistics from the pages seen so far.

    A text node's ``checksum`` is None once its text differs between two pages, making it a slot.
    ``blocks`` holds the positions of this node's texts in the page being extracted.
    The root's ``constants`` maps each path to its page count and the checksums those pages share.
    """

    label: str
    children: tuple[Node, ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = 0
    blocks: tuple[int, ...] = ()
    constants: Constants | None = None

    @property
    def tag(self) -> str:
        """The label without its class and marker."""
        return self.label.partition(".")[0].rstrip(FURNITURE_MARK + HINT_MARK)

    @property
    def outline(self) -> tuple[str, frozenset[str]]:
        """The label and the set of child labels, used for shallow structural comparison."""
        return self.label, frozenset(child.label for child in self.children)


def expression(node: Node) -> str:
    """Render a wrapper as a string, such as ``<h1>#slot</h1>(<p>#slot</p>)+``."""
    body = "".join(map(expression, node.children))
    if node.label == TEXT:
        body = "#slot" if node.checksum is None else "#fixed"
    elif node.label not in (GROUP, PAGE):
        body = f"<{node.label}>{body}</{node.label}>"
    if node.repeated:
        return f"({body})*" if node.optional else f"({body})+"
    return f"({body})?" if node.optional else body


def to_json(wrapper: Node) -> str:
    """Serialise a wrapper to JSON for storage in a table."""
    entries = sorted(
        (path, pages, sorted(checksums))
        for path, (pages, checksums) in wrapper.constants.items()
    )
    return json.dumps(
        [wrapper._replace(constants=None), entries], separators=(",", ":")
    )


def from_json(payload: str) -> Node:
    """Deserialise a wrapper written by `to_json`."""

    def parse_node(fields: list) -> Node:
        label, children, *values, _, _ = fields
        return Node(label, tuple(map(parse_node, children)), *values)

    root, entries = json.loads(payload)
    constants = {
        path: (pages, frozenset(checksums)) for path, pages, checksums in entries
    }
    return parse_node(root)._replace(constants=constants)


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def _iter_text_checksums(tokens: Iterable[Token]) -> Iterator[tuple[int, int]]:
    """Yield the path hash and checksum of each text in a page."""
    path_stack = [_path_hash(0, PAGE)]
    for token in tokens:
        if isinstance(token, StartTag):
            path_stack.append(_path_hash(path_stack[-1], token.label))
        elif isinstance(token, EndTag):
            path_stack.pop()
        else:
            yield path_stack[-1], _checksum(token.text)


def count_constant_pages(wrapper: Node, tokens: Iterable[Token]) -> Iterator[int]:
    """For each text in a page, yield the page count of the matching wrapper constant, or 0."""
    for path, checksum in _iter_text_checksums(tokens):
        pages, checksums = wrapper.constants.get(path, (0, ()))
        yield pages if checksum in checksums else 0


def build_page_wrapper(tokens: Sequence[Token], probe: bool = False) -> Node:
    """Build the wrapper for a single page.

    A ``probe`` has a page count of zero and records its text positions, so aligning it with the
    site's wrapper shows which slot each text fills.
    """
    pages, position = int(not probe), 0
    stack: list[tuple[str, list[Node]]] = [(PAGE, [])]

    def pop_element() -> Node:
        label, children = stack.pop()
        return Node(label, _collapse_repeats(children), False, False, pages)

    for token in tokens:
        if isinstance(token, StartTag):
            stack.append((token.label, []))
        elif isinstance(token, EndTag):
            element = pop_element()
            if element.children:
                stack[-1][1].append(element)
        else:
            stats = pages, len(token.text), token.link_chars, _checksum(token.text)
            stack[-1][1].append(
                Node(TEXT, (), False, False, *stats, (position,) * probe)
            )
            position += 1
    by_path = groupby(
        sorted(() if probe else _iter_text_checksums(tokens)), itemgetter(0)
    )
    constants = {
        path: (1, frozenset(checksum for _, checksum in pairs))
        for path, pairs in by_path
    }
    return pop_element()._replace(constants=constants)


def _collapse_repeats(siblings: list[Node]) -> tuple[Node, ...]:
    if len(siblings) < 2:
        return tuple(siblings)
    collapsed: list[Node] = []
    for _, group in groupby(siblings, lambda node: node.label):
        run = list(group)
        collapsed += (
            [_merge_repeats(run)] if len(run) > 1 and run[0].tag in _LIST_ITEMS else run
        )
    return _limit_siblings(collapsed)


def _merge_repeats(nodes: Sequence[Node]) -> Node:
    return _merge_nodes(nodes)._replace(
        repeated=True, optional=all(node.optional for node in nodes)
    )


def _merge_nodes(nodes: Sequence[Node]) -> Node:
    """Align nodes from the same pages by divide and conquer, so long lists cost O(n log n)."""
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    return align(
        _merge_nodes(nodes[:middle]), _merge_nodes(nodes[middle:]), same_pages=True
    )


def _limit_siblings(siblings: Sequence[Node]) -> tuple[Node, ...]:
    return (
        tuple(siblings)
        if len(siblings) <= MAX_SIBLINGS
        else (_build_repeated_group(siblings),)
    )


def _build_repeated_group(run: Sequence[Node]) -> Node:
    """One repeated group that matches a whole run, with a member for each label in it."""
    nodes = [
        member
        for node in run
        for member in (node.children if node.label == GROUP else [node])
    ]
    by_label: dict[str, list[Node]] = {}
    for node in nodes:
        by_label.setdefault(node.label, []).append(node)
    is_periodic = [node.label for node in nodes] == [*by_label] * (
        len(nodes) // len(by_label)
    )
    members = [_merge_nodes(label_nodes) for label_nodes in by_label.values()]
    return Node(
        GROUP,
        tuple(members if is_periodic else map(_mark_optional, members)),
        optional=all(node.optional for node in run),
        repeated=True,
        pages=max(node.pages for node in run),
    )


def _mark_optional(node: Node) -> Node:
    return node if node.optional else node._replace(optional=True)


def align(first: Node, second: Node, same_pages: bool = False) -> Node:
    """Merge two wrappers with the same label into one that matches anything either matches.

    Set ``same_pages`` when they are occurrences of one repetition rather than from different pages.
    """
    if first.checksum is None or second.checksum is None:
        checksum = None
    elif same_pages:
        checksum = (first.checksum + second.checksum) % 2**32
    else:
        checksum = first.checksum if first.checksum == second.checksum else None
    return Node(
        first.label,
        _align_children(first, second, same_pages) if first.label != TEXT else (),
        first.optional or second.optional,
        first.repeated or second.repeated,
        max(first.pages, second.pages) if same_pages else first.pages + second.pages,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        checksum,
        first.blocks + second.blocks,
        (
            _merge_constants(first.constants, second.constants)
            if second.constants
            else first.constants
        ),
    )


def _merge_constants(left: Constants, right: Constants) -> Constants:
    merged = dict(left)
    for path, (pages, checksums) in right.items():
        left_pages, left_checksums = left.get(path, (0, checksums))
        merged[path] = left_pages + pages, left_checksums & checksums
    return merged


def _align_children(first: Node, second: Node, same_pages: bool) -> tuple[Node, ...]:
    left, right = first.children, second.children
    if [node.label for node in left] == [node.label for node in right]:
        return tuple([align(a, b, same_pages) for a, b in zip(left, right)])
    if first.label == GROUP:
        members = {node.label: node for node in left}
        for node in right:
            existing = members.get(node.label)
            members[node.label] = (
                align(existing, node, same_pages) if existing else node
            )
        return tuple(map(_mark_optional, members.values()))
    alignment = [
        (align(a, b, same_pages), True) if a and b else (a or b, False)
        for a, b in _pair_siblings(
            _match_existing_groups(left, right), _match_existing_groups(right, left)
        )
    ]
    return _limit_siblings(_extend_repeats(_resolve_mismatches(alignment)))


def _match_existing_groups(
    siblings: Sequence[Node], other_siblings: Sequence[Node]
) -> list[Node]:
    """Group consecutive siblings that match a repeated group in ``other_siblings``."""
    top_level_labels = {node.label for node in other_siblings}
    group_by_label = {
        member.label: position
        for position, node in enumerate(other_siblings)
        if node.label == GROUP
        for member in node.children
        if member.label not in top_level_labels
    }
    grouped: list[Node] = []
    for position, run in groupby(siblings, lambda node: group_by_label.get(node.label)):
        grouped += run if position is None else [_build_repeated_group(list(run))]
    return grouped


def _pair_siblings(
    left: Sequence[Node],
    right: Sequence[Node],
    keys: Sequence[str] = ("outline", "label"),
) -> Iterator[tuple[Node | None, Node | None]]:
    """Pair siblings in order by outline, then by label in the gaps; pad unmatched ones with None."""
    if not (keys and left and right):
        yield from ((node, None) for node in left)
        yield from ((None, node) for node in right)
        return
    left_keys, right_keys = (
        [getattr(node, keys[0]) for node in side] for side in (left, right)
    )
    matcher = SequenceMatcher(None, left_keys, right_keys, autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        slices = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*slices) if opcode == "equal" else _pair_siblings(*slices, keys[1:])
        )


def _resolve_mismatches(alignment: list[tuple[Node, bool]]) -> list[Node]:
    """Merge each unmatched node into a repetition if possible; otherwise mark it optional."""
    resolved: list[Node] = []
    i = 0
    while i < len(alignment):
        node, is_matched = alignment[i]
        width = (
            0
            if is_matched
            else _repeat_width(resolved, alignment[i : i + _MAX_REPEAT_WIDTH])
        )
        next_node = alignment[i + 1][0] if i + 1 < len(alignment) else None
        if is_matched:
            resolved.append(node)
        elif (
            resolved
            and resolved[-1].label == GROUP
            and node.label in resolved[-1].outline[1]
        ):
            resolved[-1] = _build_repeated_group([resolved[-1], node])
        elif width:
            run = [
                *resolved[-width:],
                *(sibling for sibling, _ in alignment[i : i + width]),
            ]
            repeated = _merge_repeats(run) if width == 1 else _build_repeated_group(run)
            resolved[-width:] = [
                repeated._replace(optional=all(n.optional for n in run[:width]))
            ]
            i += width - 1
        elif next_node and next_node.outline == node.outline:
            repeated = _merge_repeats([node, next_node])._replace(
                optional=next_node.optional
            )
            alignment[i + 1] = repeated, alignment[i + 1][1]
        else:
            resolved.append(_mark_optional(node))
        i += 1
    return resolved


def _extend_repeats(siblings: Sequence[Node]) -> list[Node]:
    """Merge each repetition with adjacent same-outline siblings that had matched one-to-one."""
    extended: list[Node] = []
    for _, group in groupby(siblings, lambda node: node.outline):
        run = list(group)
        extended += [_merge_repeats(run)] if any(node.repeated for node in run) else run
    return extended


def _repeat_width(
    resolved: Sequence[Node], lookahead: Sequence[tuple[Node, bool]]
) -> int:
    """Return how many upcoming unmatched nodes repeat the tail of ``resolved``, or 0 if none do."""
    outlines = []
    for node, is_matched in lookahead:
        if is_matched:
            break
        outlines.append(node.outline)
        if outlines == [previous.outline for previous in resolved[-len(outlines) :]]:
            return len(outlines)
    return 0


def _walk(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        stack += node.children
        yield node


def node_count(wrapper: Node) -> int:
    """Count the element, group and text nodes in a wrapper."""
    return sum(1 for _ in _walk(wrapper))


def _path_hash(parent_path: int, label: str) -> int:
    """Hash the label path from the root to an element, ignoring group and text nodes."""
    return (
        parent_path
        if label in (GROUP, TEXT)
        else xxhash.xxh64_intdigest(label.encode(), parent_path) >> 1
    )


def _walk_with_paths(wrapper: Node) -> Iterator[tuple[int, Node]]:
    stack = [(_path_hash(0, wrapper.label), wrapper)]
    while stack:
        path, node = stack.pop()
        stack += ((_path_hash(path, child.label), child) for child in node.children)
        yield path, node


def layout_hash(page: Node) -> int:
    """Hash how a page's containers are nested, ignoring their count and content."""
    paths = {
        path
        for path, node in _walk_with_paths(page)
        if node.label != GROUP and node.label not in _CONTENT
    }
    return xxhash.xxh64_intdigest(repr(sorted(paths)).encode()) >> 1


def collect_text_counts(wrapper: Node) -> list[tuple[int, int | None, int]]:
    """Return (path, checksum, page count) per fixed text, plus a path total with checksum None."""
    constants = wrapper.constants.items()
    return [
        (path, checksum, pages)
        for path, (pages, checksums) in constants
        for checksum in (None, *checksums)
    ]


def with_text_counts(wrapper: Node, page_counts: Mapping[tuple[int, int], int]) -> Node:
    """Return the wrapper with total page counts for its fixed texts, keyed by path and checksum."""
    constants = dict(wrapper.constants)
    for path, (pages, checksums) in wrapper.constants.items():
        # Prefer host-wide constants when the layout has too few pages for its own to be reliable.
        if pages < TEMPLATE_PAGES and (
            confirmed := [c for c in checksums if (path, c) in page_counts]
        ):
            constants[path] = page_counts[path, confirmed[0]], frozenset(confirmed)
    return _apply_text_counts(wrapper, page_counts, 0)._replace(constants=constants)


def _apply_text_counts(
    node: Node, page_counts: Mapping[tuple[int, int], int], parent_path: int
) -> Node:
    path = _path_hash(parent_path, node.label)
    children = tuple(
        _apply_text_counts(child, page_counts, path) for child in node.children
    )
    min_pages = min(
        (child.pages for child in children),
        default=page_counts.get((path, node.checksum), 0),
    )
    pages = max(node.pages, min_pages)
    chars, link_chars = (
        count * pages // node.pages for count in (node.chars, node.link_chars)
    )
    return node._replace(
        children=children, pages=pages, chars=chars, link_chars=link_chars
    )


def prune_wrapper(wrapper: Node, max_nodes: int) -> Node:
    """Prune the wrapper to ``max_nodes`` by dropping the nodes that appear on the fewest pages."""
    nodes_by_pages = Counter(node.pages for node in _walk(wrapper))
    min_pages = 0
    while nodes_by_pages.total() > max_nodes:
        min_pages = min(nodes_by_pages) + 1
        del nodes_by_pages[min_pages - 1]

    def prune_node(node: Node) -> Node:
        children = (
            prune_node(child) for child in node.children if child.pages >= min_pages
        )
        return node._replace(
            children=tuple(c for c in children if c.children or c.label == TEXT)
        )

    constants = {
        path: entry
        for path, entry in wrapper.constants.items()
        if entry[0] >= min_pages
    }
    return prune_node(wrapper)._replace(constants=constants) if min_pages else wrapper
