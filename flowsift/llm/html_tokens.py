"""HTML tokeniser that emits a balanced stream of block-level start tags, end tags and the text blocks between them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple

# Deeper elements still split text blocks and suppress boilerplate, but only landmarks add a nesting level.
MAX_DEPTH = 48

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
LANDMARKS = frozenset(("article", "h1", "main"))
# Tags, and keywords in a class, id or role attribute, that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe topbar".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | BOILERPLATE_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary tfoot th".split()
    )
    | {"thead", "ul"}
)
_BREAK_TAGS = frozenset("body head hr html".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
# Elements whose content is skipped because it is not readable page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Classes such as 'has-sidebar' or 'tag-social' are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class StartTag(NamedTuple):
    tag: str
    name: str
    is_furniture: bool


class TextBlock(NamedTuple):
    text: str
    link_chars: int


def _parse_start_tag(tag: str, attribute_text: str, in_article: bool) -> StartTag:
    boilerplate_markers, names = {tag} & (BOILERPLATE_TAGS | {"button"}), []
    if attribute_text:
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        }
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        names = [
            name for name in names if not name.startswith(_DESCRIPTIVE_CLASS_PREFIXES)
        ]
        if tag not in HEADINGS:
            boilerplate_markers |= BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", " ".join(names))
            )
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            boilerplate_markers.add("hidden")
    if in_article:
        boilerplate_markers.discard("header")
    return StartTag(
        tag,
        re.sub(r"\d+", "", names[0])[:40] if names else "",
        bool(boilerplate_markers),
    )


def _scan(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag. Comments have an empty tag name."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _SKIPPED_TAG_END_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield html[position:], True, "html", ""


def contains_main_content(tag: str, descendant_tags: set[str]) -> bool:
    """Return whether an element flagged as boilerplate contains main content, based on its ``descendant_tags``.

    Some sites wrap the whole page in a form, leave a menu unclosed, or name a layout after its sidebar.
    """
    return "main" in descendant_tags or (
        "h1" in descendant_tags and (tag == "form" or "article" in descendant_tags)
    )


def _iter_nested_tokens(html: str) -> Iterator[StartTag | TextBlock | None]:
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    text_buffer: list[str] = []
    skip_stack: list[str] = []
    link_chars, in_link = 0, False
    for text, is_end_tag, tag, attributes in _scan(html):
        if text and not skip_stack:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text_buffer[-1].strip())
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            if tag == "br":
                text_buffer.append(" ")
            elif skip_stack and tag == skip_stack[-1]:
                skip_stack = (
                    skip_stack[:-1] if is_end_tag else [*skip_stack[-MAX_DEPTH:], tag]
                )
            elif (
                tag
                and not (skip_stack or is_end_tag or tag in _VOID_TAGS)
                and _parse_start_tag(tag, attributes, True).is_furniture
            ):
                skip_stack = [tag]
            continue

        if block := " ".join("".join(text_buffer).split()):
            yield TextBlock(block, min(link_chars, len(block)))
        text_buffer = []
        skip_stack = []
        link_chars = 0
        in_link = in_link and not is_end_tag
        if is_end_tag:
            while open_counts[tag]:
                yield None
                open_counts[closed_tag := open_tags.pop()] -= 1
                if closed_tag == tag:
                    break
        elif tag in _BLOCK_TAGS:
            while open_tags and (
                open_tags[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                or open_tags[-1] in HEADINGS
            ):
                open_counts[open_tags.pop()] -= 1
                yield None
            yield _parse_start_tag(tag, attributes, open_counts["article"] > 0)
            open_tags.append(tag)
            open_counts[tag] += 1
    yield from [None] * len(open_tags)


def _flatten_element(
    element: StartTag, stream: Iterator[StartTag | TextBlock | None]
) -> list[StartTag | TextBlock | None]:
    """Consume a just-opened element and return its text blocks and outermost landmarks, excluding boilerplate."""
    output, stack = [], []
    for token in chain([element], stream):
        if isinstance(token, TextBlock):
            output.append(token)
        elif token:
            available_landmarks = (
                stack[-1][2] - {stack[-1][0].tag} if stack else LANDMARKS
            )
            stack.append((token, len(output), available_landmarks, set()))
            output += [token._replace(is_furniture=False)] * (
                token.tag in available_landmarks
            )
        else:
            closed, start, available_landmarks, descendant_tags = stack.pop()
            tag_emitted = closed.tag in available_landmarks
            if len(output) == start + tag_emitted or (
                closed.is_furniture
                and not contains_main_content(closed.tag, descendant_tags)
            ):
                del output[start:]
            else:
                output += [None] * tag_emitted
                if stack:
                    stack[-1][3].update(descendant_tags, LANDMARKS & {closed.tag})
            if not stack:
                break
    return output


def tokens(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the page's tokens, with None as an end tag. Missing end tags are inserted and unmatched ones skipped."""
    stream, depth = _iter_nested_tokens(html), 0
    for token in stream:
        is_start_tag = isinstance(token, StartTag)
        if is_start_tag and depth == MAX_DEPTH:
            yield from _flatten_element(token, stream)
        else:
            depth += is_start_tag - (token is None)
            yield token
