"""The main text of web pages, found by the tag paths under which text lies.

A page is cut into blocks of text, each with the path of tags from the root to
its element. Menus and notices gather many short texts with little punctuation
under their paths, articles gather long sentences. Length and punctuation are
added up by path, smoothed over neighbouring blocks and fused into one figure;
paths above a share of the page's mean hold the article.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from punctual.llm.words import slices
from punctual.session import read_table, ship_package

#: Share of the page's mean figure that a path must reach, and of the longest
#: article's text that further articles must have; shorter ones are teasers.
THRESHOLD = 0.25
ARTICLE_WEIGHT = 10
#: Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template svg iframe object canvas button select textarea "
    "nav footer aside menu dialog annotation annotation-xml".split()
)
#: Words in a class, id or role that mark what stands around an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie "
    "cookies consent disqus footer header masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Those of them that stand for what readers add, which may be longer than the article.
REPLIES = frozenset("comment comments disqus replies reply respond".split())
#: Shares of the text from which an element is no surrounding, whatever its class.
MOST, NEARLY_ALL = 0.5, 0.9
#: Words that make a header that of an article.
_HEADED = frozenset("article entry post story".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends open elements of the second, up to their list or table.
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
_LISTS = ("ul", "ol", "dl", "table", "body", "html", "article", "main")
_ARTICLE = ("article", "main")
#: Text itself rather than what holds it: of their classes, only whole names count.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption dt dd".split())
_SECTIONS = ("body", "section", "div", "td")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：]")


def _surrounds(name: str, attributes: str, in_article: bool) -> float:
    """The share of the text below which an element is left out for its class, id or role; or 0.

    A form is left out whatever its class, but some pages are one form from top to bottom.
    """
    parts = str.split if name in _TEXT else _NAME.findall
    words = {word.lower() for value in _MARKS.findall(attributes) for word in parts("".join(value))}
    found = words & SURROUNDINGS
    if name == "form":
        return NEARLY_ALL if found & REPLIES else MOST
    if not found or (found == {"header"} and (in_article or words & _HEADED)):
        return 0
    return NEARLY_ALL if found & REPLIES else MOST


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, int, int]]:
    """Blocks of text in page order: path, text, how many characters are links, and the article.

    The outermost ``article`` elements are numbered from 1; text outside them has 0.

    Text under skipped elements and surroundings is left out. A form, or an element whose
    class marks a surrounding, is kept if it holds an ``article`` or ``main`` element, or
    most of the text: that of these elements, or of a page without them.
    Unclosed and misplaced tags are read as browsers do in the common cases.
    """
    found_blocks: list[tuple[tuple[str, ...], list[tuple[str, int, bool]], int]] = []
    # Names, whether their text is left out, and the innermost marked element.
    open_tags: list[tuple[str, bool, int]] = []
    parts: list[tuple[str, int, bool]] = []
    # Marked elements: the one around each, the share of text that keeps it, its text. The first is the page.
    around, least, held = [0], [0.0], [0]
    inside = [False]  # whether they lie in an article
    has_article, n_articles = False, 0

    def flush() -> None:
        if parts:
            path = tuple(n for n, *_ in open_tags if n not in INLINE)
            found_blocks.append((path, parts.copy(), n_articles if "article" in path else 0))
            parts.clear()

    def close(k: int) -> None:
        if any(n not in INLINE for n, *_ in open_tags[k:]):
            flush()
        del open_tags[k:]

    def add(text: str) -> None:
        if text and not (open_tags and open_tags[-1][1]):
            mark = open_tags[-1][2] if open_tags else 0
            parts.append((text, mark, any(n == "a" for n, *_ in open_tags)))
            held[mark] += len(text) if not text.isspace() else 0

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    close(k)
                    break
                if name in INLINE and open_tags[k][0] not in INLINE:
                    break
            continue
        if name == "br":
            add(" ")
        if name in VOID:
            if name not in INLINE:
                flush()
            continue
        if name not in INLINE:
            flush()
            ends = IMPLIED_ENDS.get(name, ())
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == "p" or open_tags[k][0] in ends:
                    close(k)
                    if not ends:
                        break
                elif open_tags[k][0] in _LISTS:
                    break
        in_article = any(n in _ARTICLE for n, *_ in open_tags)
        out = bool(open_tags and open_tags[-1][1]) or name in SKIPPED or (name == "header" and not in_article)
        mark = open_tags[-1][2] if open_tags else 0
        if name in _ARTICLE and not out:
            has_article = True
            inner = mark
            while least[inner]:
                least[inner] = 0.0
                inner = around[inner]
        elif not out and name not in ("html", "body") and (share := _surrounds(name, found[4], in_article)):
            around.append(mark)
            least.append(share)
            held.append(0)
            inside.append(in_article)
            mark = len(held) - 1
        n_articles += name == "article" and not any(n == "article" for n, *_ in open_tags)
        open_tags.append((name, out, mark))
    add(html[at:])
    flush()

    for k in range(len(held) - 1, 0, -1):
        held[around[k]] += held[k]
    whole = held[0]
    if has_article:
        whole = sum(len(t) for path, pieces, _ in found_blocks if any(n in _ARTICLE for n in path) for t, *_ in pieces if not t.isspace())
    kept = [True]
    for k in range(1, len(held)):
        most = held[k] >= least[k] * whole and (inside[k] or not has_article)
        kept.append(kept[around[k]] and (most or not least[k]))
    blocks = []
    for path, pieces, article in found_blocks:
        pieces = [(text, link) for text, mark, link in pieces if kept[mark]]
        text = " ".join(entities.unescape("".join(t for t, _ in pieces)).split())
        if text:
            blocks.append((path, text, sum(len(t) for t, link in pieces if link), article))
    return blocks


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The element whose text belongs together: the article, or else the nearest section."""
    for k, name in enumerate(path):
        if name in _ARTICLE:
            return path[: k + 1]
    return path[: max((k + 1 for k, name in enumerate(path) if name in _SECTIONS), default=0)]


def _without_teasers(blocks: list[tuple]) -> list[tuple[tuple[str, ...], str, int]]:
    """Leave out articles that are short beside the longest, or beside the text around them in ``main``."""
    held: dict[int, int] = defaultdict(int)
    for path, text, linked, article in blocks:
        if article or "main" in path:
            held[article] += max(0, len(text) - linked)
    least = THRESHOLD * max(held.values(), default=0)
    return [block for *block, article in blocks if not article or held[article] >= least]


def _belongs(container: tuple[str, ...], content: set[tuple[str, ...]]) -> bool:
    """Whether a container is content or a ``section`` of one that is."""
    while container not in content and container and container[-1] == "section":
        container = container[:-1]
    return container in content


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, with an empty line between them.

    A path's figure is its characters outside links per block, times one plus its
    punctuation marks per block. The figures of neighbouring blocks are averaged,
    and those in an ``article`` or ``main`` element count ``ARTICLE_WEIGHT`` times. A
    path that reaches ``THRESHOLD`` of the page's mean brings in the other paths of
    its container, such as headings, and the container's ``section`` elements. Paths that hold links alone come in only within
    an ``article`` or ``main`` element or between other text of the container. Of
    several articles, those much shorter than the longest are teasers and stay out. Null and
    empty pages, and pages without text, give an empty string.
    """
    blocks = _without_teasers(text_blocks(html or ""))
    length, marks, number = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, linked in blocks:
        length[path] += max(0, len(text) - linked)
        marks[path] += len(_PUNCTUATION.findall(text)) if linked < len(text) else 0
        number[path] += 1
    figures = [
        length[p] / number[p] * (1 + marks[p] / number[p]) * (ARTICLE_WEIGHT if any(n in _ARTICLE for n in p) else 1)
        for p, _, _ in blocks
    ]
    by_path: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for i, (path, _, _) in enumerate(blocks):
        near = figures[max(0, i - 1) : i + 2]
        by_path[path].append(sum(near) / len(near))
    least = THRESHOLD * sum(figures) / max(1, len(figures))
    content = {
        _container(path) for path, values in by_path.items() if length[path] and sum(values) / len(values) >= least
    }
    last = {_container(path): i for i, (path, _, _) in enumerate(blocks) if length[path]}
    begun, texts = set(), []
    for i, (path, text, _) in enumerate(blocks):
        container = _container(path)
        if length[path]:
            begun.add(container)
        within = any(n in _ARTICLE for n in path) or (container in begun and i < last[container])
        if _belongs(container, content) and (length[path] or within):
            texts.append(text)
    return "\n\n".join(texts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page.

    Reads the whole ``html``; see ``main_text``. One row comes out for each that
    came in; ids and addresses may be null or repeated; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
