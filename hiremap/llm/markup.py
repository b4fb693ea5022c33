"""Reading HTML as a tree of blocks, tolerant of missing and crossed tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one, up to the nearest of the containers.
_SIBLINGS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": set()}


class Block(NamedTuple):
    """A run of text and the elements around it, outermost first, such as ``body/div.story/p``."""

    path: tuple[str, ...]
    text: str


def _label(name: str, attributes: str) -> str:
    """The element's name with the words of its class, id and role, numbers left out."""
    words = []
    for key, value in _ATTRIBUTE.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        if key.lower() in ("hidden", "aria-hidden"):
            words += ["hidden"] if value.strip("\"'").lower() != "false" else []
        else:
            words += re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)
    return ".".join([name, *(w.lower() for w in words)])


def blocks(page: str) -> Iterator[Block]:
    """All text of a page by blocks, with character references decoded and white space made single.

    Comments, scripts, styles, the title and markup cut off at the end of the page are no text.
    """
    path: list[str] = []
    text: list[str] = []
    at = 0

    def finished() -> Iterator[Block]:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield Block(tuple(path), found)

    for match in _MARKUP.finditer(page):
        text.append(page[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in INLINE:
            if match[1]:
                yield from finished()
            continue
        yield from finished()
        if name in VOID:
            continue
        names = [label.split(".", 1)[0] for label in path]
        if match[2]:
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name) :]
            continue
        if "p" in names:  # a block ends an open paragraph
            del path[names.index("p") :]
        elif name in _SIBLINGS:
            for i in range(len(names) - 1, -1, -1):
                if names[i] in _SIBLINGS[name]:
                    break
                if names[i] == name or {names[i], name} == {"dt", "dd"} or {names[i], name} == {"td", "th"}:
                    del path[i:]
                    break
        path.append(_label(name, match[4]))
    text.append(page[at:])
    yield from finished()


def visible_text(page: str | None) -> str:
    """The text of all blocks, one a line."""
    return "\n".join(block.text for block in blocks(page or ""))
