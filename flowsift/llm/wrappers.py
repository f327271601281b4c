"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

Each page is parsed into an expression matching only that page, with consecutive repeats collapsed into repeated
groups. A wrapper is built by merging in pages or other wrappers one at a time. Structural mismatches make the
unmatched nodes optional, and text mismatches become slots.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from flowsift.llm.html_tokens import TextBlock, contains_main_content, tokens

SLOT, GROUP, PAGE = "#text", "#group", "#page"
MAX_GROUP_LENGTH = 4
# Text is treated as part of the template once it appears in the same slot in this many distinct articles.
WITNESSES = 5
# Pages that differ only in shorter blocks, such as dates and counters, are treated as duplicates of one article.
MIN_PROSE_CHARS = 80
MAX_LINK_SHARE = 0.7
# Above this size, the least frequent nodes are pruned. Page nodes missing from a wrapper are classified on their own.
MAX_PARTS = 1000

# Without a name, these tags are too generic to identify an element, so their children must also match.
_GENERIC_TAGS = frozenset(("div", "section", "td", GROUP))
_DIGEST_BITS = 64


def text_key(text: str) -> int:
    """Pack the text's length and 64-bit digest into one integer."""
    return len(text) << _DIGEST_BITS | xxh3_64_intdigest(text.encode())


def text_length(key: int) -> int:
    return key >> _DIGEST_BITS


@dataclass
class WrapperNode:
    """An element, group or text slot, with statistics from the pages that matched it.

    ``fixed`` holds the ``text_key`` of each text found in the slot on all of its ``pages``, and ``witnesses``
    holds their article fingerprints. ``blocks`` holds a single page's texts with their token positions and is
    not part of a wrapper.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    parts: list[WrapperNode] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    fixed: list[int] = field(default_factory=list)
    witnesses: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str, bool]:
        return self.tag, self.name, self.is_furniture

    @property
    def template_keys(self) -> set[int]:
        return set(self.fixed) if len(self.witnesses) >= WITNESSES else set()

    def is_like(self, other: WrapperNode) -> bool:
        if self.label != other.label:
            return False
        if self.name or self.tag not in _GENERIC_TAGS:
            return True
        labels, other_labels = (
            {child.label for child in node.parts} for node in (self, other)
        )
        return 2 * len(labels & other_labels) > min(len(labels), len(other_labels))

    def align(
        self, other: WrapperNode
    ) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
        """Align both nodes' children in order. On a mismatch, skip to this node's next matching child, if any."""
        if len(self.parts) == len(other.parts) and all(
            map(WrapperNode.is_like, self.parts, other.parts)
        ):
            yield from zip(self.parts, other.parts, strict=True)
            return
        positions_by_label, cursor = defaultdict(list), 0
        for position, child in enumerate(self.parts):
            positions_by_label[child.label].append(position)
        for other_child in other.parts:
            positions = positions_by_label[other_child.label]
            candidates = (
                positions[index]
                for index in range(bisect_left(positions, cursor), len(positions))
            )
            position = next(
                (
                    position
                    for position in candidates
                    if self.parts[position].is_like(other_child)
                ),
                None,
            )
            if position is None:
                yield None, other_child
            else:
                yield from ((skipped, None) for skipped in self.parts[cursor:position])
                yield self.parts[position], other_child
                cursor = position + 1
        yield from ((skipped, None) for skipped in self.parts[cursor:])

    def absorb(self, other: WrapperNode, same_page: bool = False) -> None:
        """Merge ``other`` into this expression, generalising it to match both. ``other`` must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.chars += other.chars
        self.link_chars += other.link_chars
        if same_page:
            self.fixed += other.fixed
            self.blocks += other.blocks
        else:
            self.pages += other.pages
            self.fixed = self.fixed and sorted(
                set(self.fixed).intersection(other.fixed)
            )
            self.witnesses = (
                sorted({*self.witnesses, *other.witnesses})[:WITNESSES]
                if self.fixed
                else []
            )
        if self.tag != SLOT:
            merged = []
            for child, other_child in self.align(other):
                if child and other_child:
                    child.absorb(other_child, same_page)
                else:
                    (child or other_child).optional = True
                merged.append(child or other_child)
            self.parts = merged

    def walk(self) -> list[WrapperNode]:
        """Return this node and all its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.parts
        return nodes

    def prune(self) -> None:
        """Keep the ``MAX_PARTS`` nodes that occur on the most pages."""
        nodes = self.walk()
        if len(nodes) > MAX_PARTS:
            retained_ids = {
                id(node)
                for node in sorted(nodes, key=lambda node: -node.pages)[:MAX_PARTS]
            }
            for node in nodes:
                node.parts = [
                    child for child in node.parts if id(child) in retained_ids
                ]

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda node: {key: x for key, x in vars(node).items() if x},
            separators=",:",
        )

    @classmethod
    def from_json(cls, text: str) -> WrapperNode:
        return json.loads(text, object_hook=lambda fields: cls(**fields))

    def __str__(self) -> str:
        """Format the expression in regular expression notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
        text = "".join(map(str, self.parts))
        if self.tag == SLOT:
            text = SLOT
        elif self.tag not in (GROUP, PAGE):
            text = f"<{self.tag}{'.' * bool(self.name)}{self.name}>{text}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text


def _collapse_repeats(nodes: list[WrapperNode], period: int) -> list[WrapperNode]:
    collapsed, start = [], 0
    while start < len(nodes):
        unit = nodes[start : start + period]
        end = start + period
        while len(next_unit := nodes[end : end + period]) == period and all(
            map(WrapperNode.is_like, unit, next_unit)
        ):
            for node, other in zip(unit, next_unit, strict=True):
                node.absorb(other, same_page=True)
            end += period
        if end == start + period:
            collapsed.append(nodes[start])
            start += 1
        else:
            collapsed.append(unit[0] if period == 1 else WrapperNode(GROUP, parts=unit))
            collapsed[-1].repeated, start = True, end
    return collapsed


def _iter_content_keys(
    element: WrapperNode, in_title: bool = False
) -> Iterator[tuple[int, bool]]:
    """Yield ``(key, is_title)`` for each text outside boilerplate elements and link lists."""
    for child in element.parts:
        if child.tag != SLOT and not child.is_furniture:
            yield from _iter_content_keys(child, child.tag == "h1")
        elif child.tag == SLOT and (
            in_title or child.link_chars <= MAX_LINK_SHARE * child.chars
        ):
            yield from ((key, in_title) for key in child.fixed)


def _article_fingerprint(page: WrapperNode) -> int:
    """Hash a page's title, prose and longest text. The longest text alone could be a site-wide notice."""
    content = sorted(_iter_content_keys(page))
    keys = [
        key
        for key, is_title in content
        if is_title or text_length(key) >= MIN_PROSE_CHARS or key == content[-1][0]
    ]
    return zlib.crc32(repr(keys).encode())


def parse_page_expression(html: str, with_blocks: bool = False) -> WrapperNode:
    """Parse a page into an expression tree, omitting elements without text."""
    fingerprints, stack = [], [WrapperNode(PAGE)]
    for position, token in enumerate(tokens(html)):
        if isinstance(token, TextBlock):
            slot = WrapperNode(
                SLOT,
                chars=len(token.text),
                link_chars=token.link_chars,
                witnesses=fingerprints,
            )
            slot.fixed = [text_key(token.text)]
            slot.blocks = [(position, token.text)] if with_blocks else []
            stack[-1].parts.append(slot)
        elif token:
            stack.append(WrapperNode(*token))
        elif (element := stack.pop()).parts:
            stack[-1].parts.append(_finalise_element(element))
    page = _finalise_element(stack[0])
    # All slots of the page share this list, so one append updates them all.
    fingerprints.append(_article_fingerprint(page))
    return page


def _finalise_element(element: WrapperNode) -> WrapperNode:
    for period in range(1, MAX_GROUP_LENGTH + 1):
        if len(element.parts) < 2 * period:
            break
        element.parts = _collapse_repeats(element.parts, period)
    if element.is_furniture:
        element.is_furniture = not contains_main_content(
            element.tag, {node.tag for node in element.walk()[1:]}
        )
    return element
