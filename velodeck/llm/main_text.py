"""The main text of web pages, found where text is dense.

Markup is stripped block by block. Blocks inside navigation, adverts, forms and the like keep
their line but lose their text. The text lengths of the lines, summed over a sliding window,
then rise where the article starts and fall to nothing where it ends; what lies between the first
surge and the last dive is kept whole, short paragraphs included. A page that marks its article by
an article or main element with dense text in it has nothing else kept.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame

from velodeck.llm.batches import texts, with_text_columns

#: Elements whose content is never shown as text of the page.
_HIDDEN = "script|style|title|noscript|template|textarea|iframe|object|svg|select|canvas|audio|video"
#: What a tag holds besides its name. It ends at the next tag's start, so broken markup is read once.
_REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_RAW = re.compile(rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b{_REST}>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*+>", re.I | re.S)
_TAG = re.compile(rf"<(/?)([a-z][a-z0-9:-]*+)({_REST})>", re.I)
_NAMES = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements around text that is not the article's own.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Class names, ids and roles of such elements, each as a whole: has-sidebar is no sidebar.
_ASIDE_WORD = (
    r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"nav[^\W_]*|menu|breadcrumbs?|sidebar|footer|masthead|social|share|sharing|related|recommend[^\W_]*|comments?|"
    r"disqus|respond|pagination|pager|search|login|toolbar|complementary|contentinfo)"
)
_ASIDE_NAME = re.compile(
    rf"(?:(?:site|page|main|top|bottom|primary|secondary|global|header|post|entry|article|blog|user|mobile|google|{_ASIDE_WORD})[_-]+)*{_ASIDE_WORD}"
    r"(?:[_-]+(?:container|wrap|wrapper|box|bar|area|section|block|list|links?|items?|icons?|buttons?|form|inner|widget|slot|unit|posts?|articles?|top|bottom|\d+))*",
    re.I,
)
#: Elements inside a line of text; every other element ends the line.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr math mi mn mo ms mrow msup msub msubsup mfrac msqrt mroot mtext mover munder".split()
)
_SINGLE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def text_lines(html: str) -> tuple[list[str], list[bool]]:
    """The text of each block in page order, and whether it lies in an article or main element.

    Blocks that are not the article's are empty.
    """
    page = _RAW.sub(" ", html)
    lines: list[str] = []
    marked: list[bool] = []
    parts: list[str] = []
    inside, depth, at, articles = "", 0, 0, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append("" if inside else text)
            marked.append(articles > 0)
        parts.clear()

    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _INLINE and not (inside and name == inside):
            if name == "br":
                parts.append(" ")
            if closing or name in _VOID or inside or not _is_aside(name, tag[3], articles):
                continue
        end_line()
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
        if inside:
            if name == inside:
                depth += -1 if closing else 1
                inside = inside if depth else ""
        elif not closing and name not in _VOID and _is_aside(name, tag[3], articles):
            inside, depth = name, 1
    parts.append(page[at:])
    end_line()
    return lines, marked


def _is_aside(name: str, attributes: str, articles: int) -> bool:
    if name in ("html", "body", "article", "main"):
        return False
    if name in _ASIDE or name == "header" and not articles:
        return True
    # An id names a single paragraph or heading for links to it, whatever it says.
    values = [value for kind, value in _NAMES.findall(attributes) if kind.lower() != "id" or name not in _SINGLE]
    return any(_ASIDE_NAME.fullmatch(word) for value in values for word in value.strip("\"'").split())


def dense_lines(lengths: list[int], marked: list[bool], window: int = 3, surge: int = 80) -> list[bool]:
    """Which lines lie between the first surge and the last dive, or are ``marked`` as the article's.

    If the marked lines are dense themselves, they are all there is. A stretch ends where ``window`` lines in a row have no text. It counts if the text of
    some window in it reaches ``surge`` characters; if none does, the one with most text.
    """
    stretches, start = [], None
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            stretches.append((start, i))
            start = None
    own = [n for n, inside in zip(lengths, marked, strict=True) if inside]
    if any(sum(own[i : i + window]) >= surge for i in range(len(own))):
        return marked
    risen = [s for s in stretches if max(sums[s[0] : s[1]]) >= surge]
    dense = risen or sorted(stretches, key=lambda s: -sum(lengths[s[0] : s[1]]))[:1]
    return [own or dense != [] and dense[0][0] <= i < dense[-1][1] for i, own in enumerate(marked)]


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """The article of a page: its blocks in page order, one a line; empty if there is none."""
    lines, marked = text_lines(html)
    return "\n".join(x for x, dense in zip(lines, dense_lines([len(x) for x in lines], marked, window, surge), strict=True) if dense and x)


def extract_main_text(pages: DataFrame, html: str = "html", window: int = 3, surge: int = 80) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the markup.

    A null or empty page gives an empty text and 0. Markup that breaks off or is never closed is
    read as far as it goes. Repeated rows are read each for themselves; columns named like the
    results are replaced.
    """

    def start():
        def columns(part):
            found = [main_text(page, window, surge) for page in texts(part, html)]
            return [found, [len(x) for x in found]]

        return columns

    return with_text_columns(pages, html, {"text": "string", "n_chars": "bigint"}, start)
