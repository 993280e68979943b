"""Cut a web page into text blocks, each with the path of tags around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# The rest of a tag after its name: quoted values may hold ">"; with a quote missing, the next ">" ends the tag.
_TAG_END = r"(?:(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*>)"
# Comments and declarations, elements whose content is no markup and no text of the page, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|iframe)\b{_TAG_END}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>{_TAG_END})",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")

# Elements that stand inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the next one of the same kind starts, or the element around them ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    """A block's text, the tags and names (class, id, role) around it, outermost first, and its share of link text."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order.

    Character references are decoded and white space inside a block becomes
    one space. Blocks without text are left out; a null or empty page has none.
    Unclosed and wrongly nested tags are tolerated.
    """
    html = html or ""
    out: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    links, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            path = tuple(part for tag, names in open_tags for part in (tag, *names))
            out.append(Block(text, path, min(1.0, links / len(text))))
        pieces.clear()
        links = 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            piece = html[at : found.start()]
            pieces.append(piece)
            links += len(piece) if in_link else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag == "a":
            in_link = 0 if found["close"] else 1
        if tag in INLINE:
            continue
        end_block()
        if tag in VOID:
            continue
        if found["close"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        if tag in SELF_ENDING and open_tags and open_tags[-1][0] == tag:
            open_tags.pop()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found["attributes"])) if len(found["attributes"]) > 1 else ""
        open_tags.append((tag, tuple(_NAME_PARTS.findall(names.lower()))))
    pieces.append(html[at:])
    end_block()
    return out
