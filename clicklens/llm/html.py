"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page is a line. Blocks that their tag or
their class names as menus, adverts, forms, comments and the like are blank lines, and
so are lines that are mostly links. The lengths of neighbouring lines are summed over
a sliding window. Where the sum surges, main text begins; where it dives to nothing,
main text ends. All text between is kept.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3  # lines
SURGE = 80  # characters in a window, on pages that don't mark their article

# A tag ends at the next one if it has no end of its own, so broken markup is read only once.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)"
    r"(?P<rest>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>?",
    re.DOTALL,
)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Elements whose content is never text of the page.
_RAW = frozenset("script style noscript template textarea title svg iframe object".split())
# Elements that hold no main text.
_ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
# Names in a class, id or role that mark such content: "menu", "site-footer", "adSlot".
_ASIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form login masthead menu nav
    navbar navigation newsletter notice popup promo promotion related respond search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
# Words that may follow such a name: "sidebar-left", "comments-area".
_PLACES = frozenset(
    """area bar block body bottom box container content form inner item items left link links list
    panel post posts right section slot top unit wrap wrapper""".split()
)
# Words that make a name tell about the page: "no-sidebar", "has-comments".
_STATES = frozenset("has hide is no not show with without".split())
_COMMENTS = frozenset("comment comments disqus respond".split())
# Elements that don't end a line.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _Tag(NamedTuple):
    start: int
    end: int
    name: str  # empty for comments and for elements without text of the page
    closes: bool
    attributes: str


def _tags(page: str) -> Iterator[_Tag]:
    at, never_closed = 0, set()
    while tag := _TAG.search(page, at):
        at = tag.end()
        name, closes, attributes = (tag["name"] or "").lower(), bool(tag["end"]), tag["rest"] or ""
        if name in _RAW and not closes and name not in never_closed and not (name == "svg" and attributes.endswith("/")):
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I).search(page, at)
            if close:
                name, at = "", close.end()
            elif name in ("script", "style"):
                name, at = "", len(page)
            else:
                never_closed.add(name)
        yield _Tag(tag.start(), at, name, closes, attributes)


def _aside_name(attributes: str) -> str:
    """The word that names an element as no main text; empty if none does."""
    for found in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(found).split():
            words = [word.lower() for word in _WORDS.findall(name)]
            while len(words) > 1 and words[-1] in _PLACES and words[-1] not in _ASIDE_NAMES:
                words.pop()
            if words and words[-1] in _ASIDE_NAMES and _STATES.isdisjoint(words):
                return words[-1]
    return ""


def _asides(page: str, tags: list[_Tag]) -> dict[int, int]:
    """The place in ``tags`` of each aside's end, by the place of its start.

    An element that never ends is none. Nor is one that holds most of the page's text
    while no article lies outside it, whatever its name, or a form around an article.
    """
    texts, articles = [0], [0]  # characters and articles before each tag
    opened: dict[str, list[int]] = defaultdict(list)
    ends: dict[int, int] = {}
    at = 0
    for n, tag in enumerate(tags):
        texts.append(texts[-1] + len(page[at : tag.start].strip()))
        begins = tag.name in ("article", "main") and not tag.closes and not _aside_name(tag.attributes)
        articles.append(articles[-1] + begins)
        at = tag.end
        if tag.closes:
            if opened[tag.name]:
                ends[opened[tag.name].pop()] = n
        elif tag.name and tag.name not in _EMPTY:
            opened[tag.name].append(n)
    everything = texts[-1] + len(page[at:].strip())
    asides = {}
    for n, end in ends.items():
        name = tags[n].name
        if name in ("html", "body", "main", "article"):
            continue
        if name not in _ASIDE or name == "form":
            named = _aside_name(tags[n].attributes)
            if not named and name not in ("form", "header"):
                continue
            own = articles[end] - articles[n]
            most = 2 * (texts[end + 1] - texts[n + 1]) > everything and own == articles[-1]
            if named not in _COMMENTS and (most or (name == "form" and own)):
                continue
        asides[n] = end
    return asides


def _lines(page: str) -> Iterator[tuple[str, int, bool]]:
    """Text, length outside links, and whether it lies in an article, of each line.

    An aside gives one blank line of length -1.
    """
    tags = list(_tags(page))
    asides = _asides(page, tags)
    parts: list[str] = []
    plain = article = link = at = 0
    aside_end = -1
    for n, tag in enumerate(tags):
        if n <= aside_end:
            at = tag.end
            if n == aside_end:
                yield "", -1, article > 0
            continue
        if tag.start > at:
            piece = page[at : tag.start]
            parts.append(piece)
            if not link:
                plain += len(piece.strip())
        at = tag.end
        name = tag.name
        if not name:
            continue
        # The header of an article holds its title.
        if n in asides and (name != "header" or not article or _aside_name(tag.attributes)):
            if name not in _INLINE:
                yield "".join(parts), plain, article > 0
                parts, plain = [], 0
            aside_end = asides[n]
            continue
        if name == "a":
            link = 0 if tag.closes else 1
        if name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            yield "".join(parts), plain, article > 0
            parts, plain, link = [], 0, 0
            if name in ("article", "main"):
                article = max(0, article + (-1 if tag.closes else 1))
    piece = page[at:]
    yield "".join([*parts, piece]), plain + len(piece.strip()), article > 0


def main_text(page: str | None) -> str:
    """The main text of an HTML page, a line for each block; empty if there is none."""
    lines, marked = [], []
    for text, plain, in_article in _lines(page or ""):
        text = _SPACE.sub(" ", html.unescape(text)).strip()
        if not text and plain >= 0:
            continue
        mostly_links = text and 2 * plain < len(text) and not in_article
        lines.append("" if mostly_links else text)
        marked.append(in_article)
    if any(text for text, own in zip(lines, marked) if own):
        lines = [text if own else "" for text, own in zip(lines, marked)]
        surge = 1
    else:
        surge = min(SURGE, max(map(len, lines), default=0))
    sizes = [len(text) for text in lines]
    kept, inside = [], False
    for n, text in enumerate(lines):
        ahead = sum(sizes[n : n + WINDOW])
        if not inside:
            inside = bool(text) and ahead >= surge
        elif not ahead:
            inside = False
        if inside and text:
            kept.append(text)
    return "\n".join(kept)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract(page: Column) -> Column:
    """The main text of an HTML column. Null, empty and text-free pages give an empty string."""
    return _main_text(page)
