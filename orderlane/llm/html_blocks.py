"""Text blocks of an HTML page, each with the containers around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript iframe svg canvas object textarea select title".split())
#: Of these, the ones that hide all that follows if they are never closed.
RAW_TEXT = frozenset("script style iframe textarea title".split())
NESTING = frozenset("template object svg".split())
#: Where a browser, or a reader, takes up a page again whose hidden element was never closed.
GOES_ON = re.compile(r"</?(?:p|div|ul|ol|dl|li|table|h[1-6]|blockquote|pre|section|article|main|aside|header|footer|nav|form|figure|body)\b", re.I)
#: A new element of the first kind ends an open one of these, up to the nearest element that bounds it.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BOUNDS = frozenset("ul ol dl table article section div body".split())
#: A quote opens a value only after an equals sign, and closes it only where the value can end.
MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+)>|<[!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


def _names(attributes: str) -> tuple[str, ...]:
    found = NAMES.findall(attributes) if "=" in attributes else ()
    return tuple(dict.fromkeys(f"name:{part.lower()}" for groups in found for part in NAME_PART.findall(" ".join(groups))))


def _hidden_end(page: str, at: int, tag: str) -> int:
    """Where the hidden element ``tag`` that opened before ``at`` ends.

    One that is not closed before the next of its kind opens was forgotten: it ends where the page goes on.
    """
    found = re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
    if tag in RAW_TEXT:
        while found and not found[1]:
            found = found.re.search(page, found.end())
        return found.end() if found else len(page)
    depth = 1
    while found and tag in NESTING:
        depth += -1 if found[1] else 1
        if not depth:
            break
        found = found.re.search(page, found.end())
    if found and found[1]:
        return found.end()
    on = GOES_ON.search(page, at)
    return on.start() if on else len(page)


def blocks(page: str) -> list[Block]:
    """The page's blocks in order: character references decoded, white space made single spaces, empty ones left out.

    ``path`` lists the tags and the words in class, id and role of all elements around the block, outermost
    first; ``linked`` counts the characters within links.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = 0
    path: tuple[str, ...] = ()
    at, end = 0, len(page)

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            parts.append(piece)
            linked += len(piece) if links else 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                out.append(Block(text, path, linked))
            parts.clear()
        linked = 0

    while at < end:
        found = MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in HIDDEN and not ends:
            if not found[3].rstrip().endswith("/"):
                at = _hidden_end(page, at, tag)
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if ends else 1
            elif tag == "br":
                add(" ")
            continue
        close()
        if tag in VOID:
            continue
        if ends:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            if stack and stack[-1][0] == "p":
                stack.pop()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in IMPLIED_END.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i][0] in BOUNDS:
                    break
            stack.append((tag, (f"in:{tag}", *_names(found[3]))))
        path = tuple(name for _, names in stack for name in names)
    close()
    return out
