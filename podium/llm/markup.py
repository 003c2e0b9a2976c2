"""Text blocks of web pages, read with a tolerant scan over the tags."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is never page text.
HIDDEN = "script style noscript template title textarea select svg math iframe object canvas audio video"
#: Elements around the main text that are not part of it.
ASIDE = "nav footer aside form button dialog menu header"
#: Inline elements; every other tag starts a new block.
INLINE = ("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
          "span strike strong sub sup time tt u var wbr")
VOID = "area base br col embed hr img input link meta param source track wbr"
#: Words in class, id or role attributes that mark menus, adverts, notices, forms and comments.
ASIDE_NAMES = ("ad ads advert adverts advertisement sponsor sponsored promo promotion banner comment comments reply replies "
               "discussion cookie cookies consent notice notices notification alert newsletter subscribe subscription sidebar "
               "menu menubar nav navbar navigation breadcrumb breadcrumbs footer header masthead contentinfo complementary "
               "share sharing social related recommended popup modal overlay widget pagination pager login signup search toolbar")

#: Those of them that never stand for the layout of a page, as ``no-sidebar`` on an element around the article does.
OTHER_TEXT_NAMES = "comment comments reply replies discussion related recommended"

_HIDDEN, _ASIDE, _INLINE, _VOID, _NAMES, _OTHER = (
    frozenset(x.split()) for x in (HIDDEN, ASIDE, INLINE, VOID, ASIDE_NAMES, OTHER_TEXT_NAMES))
_MAIN = re.compile(r"<(article|main)\b", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ENDS = {name: re.compile(rf"</{name}\b[^>]*>|\Z", re.I) for name in _HIDDEN}


def _names(attributes: str) -> set[str]:
    if "=" not in attributes:
        return set()
    return {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}


def page_blocks(html: str | None) -> list[tuple[bool, str]]:
    """Blocks in page order without hidden parts and marked surroundings, each with whether the page marks it as main text.

    If ``article`` and ``main`` elements only stand inside elements that are named
    like surroundings, the names of those are ignored. Character references are
    decoded, white space is one space.
    """
    html = html or ""
    blocks = _scan(html, _NAMES)
    if not any(inside for inside, _ in blocks) and _MAIN.search(html):
        # Outside the main text everything is dropped anyway, if there turns out to be one.
        again = _scan(html, _OTHER)
        blocks = again if any(inside for inside, _ in again) else blocks
    return blocks


def text_blocks(html: str | None, marks: bool = True) -> tuple[list[str], bool]:
    """The texts of ``page_blocks``, and whether the page marks its main text.

    If it does, only that is returned, unless ``marks`` is false.
    """
    blocks = page_blocks(html)
    marked = marks and any(inside for inside, _ in blocks)
    return [text for inside, text in blocks if inside or not marked], marked


def _scan(html: str, outside: frozenset[str]) -> list[tuple[bool, str]]:
    """Text blocks, and whether each is part of the main text. ``outside`` names the surroundings outside of it."""
    blocks: list[tuple[bool, str]] = []
    piece: list[str] = []
    skipped, depth, main, at = "", 0, 0, 0

    def close() -> None:
        text = " ".join(unescape("".join(piece)).split())
        if text:
            blocks.append((main > 0, text))
        piece.clear()

    while True:
        tag = _TAG.search(html, at)
        if not skipped:
            piece.append(html[at:tag.start() if tag else len(html)])
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, ends = tag[2].lower(), tag[1] == "/"
        if name in _HIDDEN and not ends and not tag[3].endswith("/"):
            at = _ENDS[name].search(html, at).end()
            continue
        if skipped:
            if name == skipped:
                depth += -1 if ends or name in ("p", "li") else 1
            if depth <= 0 or skipped == "p" and name not in _INLINE:
                skipped = ""
                if ends or name not in ("p", "li"):
                    continue
            else:
                continue
        if name not in _INLINE:
            close()
        elif name == "br":
            piece.append(" ")
        if name in _VOID:
            continue
        if not ends and (name in _ASIDE and not (name == "header" and main) or name not in ("html", "body") and _names(tag[3]) & (_NAMES if main else outside)):
            skipped, depth = name, 1
        elif name in ("article", "main"):
            main = max(0, main + (-1 if ends else 1))
    close()
    return blocks
