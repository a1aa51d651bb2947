"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes one line.  Lines in
menus, adverts, forms, reader comments and similar parts, and lines outside an
article that are mostly links, count as empty.  The text lengths in a window
sliding over the lines surge where the article starts and dive where it ends, and
all counted lines from the first surge to the last dive are kept, whatever
stands between them.

Where a page marks its article, nothing else counts, and any text at all is a
surge.  On other pages a surge takes a fifth of the fullest window, which leaves
out the short lines that stand around an article.

Defined results: a null or empty page, or one with nothing but such parts, has
an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 0.2  # share of the fullest window
MOSTLY_LINKS = 0.5

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
# Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object"}
# Elements that hold menus, notices and forms.
ASIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Words in the names of such parts.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|share|sharing|sidebar|social|"
    r"sponsored|subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
# Words that add nothing to such a name: "related-posts" is an aside of an article, "related-work" a part of its text.
HOLDER_NAME = re.compile(r"area|articles?|bar|block|box|buttons?|container|form|inline|links?|list|posts?|section|signup|slot|stories|"
                         r"unit|wrap|wrapper", re.I)
# Reader comments, wherever they stand and whatever element holds them.
COMMENTS_NAME = re.compile(r"(?:^|\s)(?:(?:reader|user|post|article)[_-]?)?(?:comments?|replies|responses|disqus)(?:[_-]?(?:thread|section|list|area|wrap|wrapper|container))?(?:$|\s)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}


def names_aside(element: str, attributes: str, within: bool) -> bool:
    """Whether the names of an element mark it as no part of the text.

    Within an article only a whole name does.  Headings are text there, and the
    id of a section or table is the subject it is about.
    """
    found = [(x[0].lower(), "".join(x[1:])) for x in NAMED.findall(attributes)]
    if element not in HEADINGS and any(COMMENTS_NAME.search(value) for _, value in found):
        return True
    if not within:
        return bool(ASIDE_NAME.search(" ".join(value for _, value in found)))
    if element in HEADINGS:
        return False
    names = [name for kind, value in found if kind != "id" or element not in {"section", "table"} for name in value.split()]
    return any(ASIDE_NAME.search(name) and all(ASIDE_NAME.search(x) or HOLDER_NAME.fullmatch(x) for x in re.split("[_-]+", name) if x)
               for name in names)


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """Each block's text, how much of it counts, whether it is in an article or main element, and whether it is a heading."""
    lines: list[tuple[str, int, bool, bool]] = []
    open_: list[tuple[str, bool]] = []  # elements that end by their own tag, and whether they are set aside
    depth: Counter[str] = Counter()     # how many of each are open
    words: list[str] = []
    linked = at = asides = 0

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(words)).split()):
            within = depth["article"] + depth["main"] > 0
            away = asides or not within and linked > MOSTLY_LINKS * len(text)
            lines.append((text, 0 if away else len(text), within, any(depth[x] for x in HEADINGS)))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        words.append(text)
        linked += len(text.strip()) if depth["a"] else 0

    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in {"br", "td", "th"}:
                words.append(" ")
        else:
            end_line()
        if tag[1]:
            while depth[name]:
                closed, aside = open_.pop()
                depth[closed] -= 1
                asides -= aside
                if closed == name:
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a" or name not in INLINE and name not in VOID and name not in {"p", "li"}:
            within = depth["article"] + depth["main"] > 0
            aside = (name in ASIDE or name == "header" and not within
                     or name not in {"a", "html", "body", "main", "article"} and names_aside(name, tag[3], within))
            open_.append((name, aside))
            depth[name] += 1
            asides += aside
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The counted lines from the first surge to the last dive."""
    lines = page_lines(page or "")
    marked = any(length and within for _, length, within, _ in lines)
    lengths = [length if within or not marked else 0 for _, length, within, _ in lines]
    windows = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))]
    level = 0 if marked else SURGE * max(windows, default=0)
    full = [i for i, window in enumerate(windows) if window > level]
    if not full:
        return ""
    # The window surges up to two lines before the text does; of those only headings belong to it.
    own = lambda i: lengths[i] > level / WINDOW or lengths[i] and lines[i][3]
    start = next(i for i in range(full[0], len(lines)) if own(i))
    end = next(i for i in range(min(full[-1] + WINDOW, len(lines)) - 1, -1, -1) if own(i))
    return "\n".join(lines[i][0] for i in range(start, end + 1) if lengths[i])


def main_text_column(page: Column) -> Column:
    """``main_text`` of a column of web pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
