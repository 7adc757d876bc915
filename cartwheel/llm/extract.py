"""Find the main text of web pages as a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score above zero and tags below,
by how much more often they stand inside the main text of labelled pages than
outside, and one linear scan finds the contiguous stretch with the largest sum.
Pages that mark their main text with an ``article`` element are the labelled
ones.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import hash_sample

# As in browsers, quotes hold a value only after "=", and a tag that never ends takes the rest of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that hold no main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: Elements that stand in a line of text and so don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
#: Elements that pages without those hold their main text in.
BOXES = {"div", "section", "td"}
#: Their ids are link targets made from their titles (``related-work``).
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}

#: How surely a token is no main text: free text, an article in a box with a listed name,
#: a box with a listed word in its name, one with a listed name, and an element of ASIDE.
FREE, HELD, WORD, NAMED, ELEMENT = range(5)

#: (is a tag, name) to score. Words are named by what holds them.
Weights = dict[tuple[bool, str], float]
#: No tag counts against more words than this: main texts have links and lists too.
LEAST = -4.0
#: Without labelled pages: words outside links count for main text.
DEFAULT: Weights = {(False, "text"): 1.0, (False, "link"): 0.1}


class Token:
    """A tag or a run of text, with what holds it."""

    __slots__ = ("aside", "box", "main", "name", "tag", "text", "words")

    def __init__(self, tag: bool, name: str, text: str, aside: int, main: int, box: int) -> None:
        self.tag, self.name, self.text, self.aside, self.main, self.box = tag, name, text, aside, main, box
        self.words = 1 if tag else len(text.split())


def _named_aside(name: str, attributes: str, inside: bool) -> int:
    """How surely an element's class, id or role marks it as no main text: FREE, WORD or NAMED.

    Articles carry their topics as classes (``tag-search``), so only whole names count
    for them and ``inside`` them. There, only the id of a ``div`` is more than a link target.
    """
    mark = FREE
    for kind, *values in _NAMES.findall(attributes):
        names, is_id = "".join(values), kind.lower() == "id"
        if is_id and (name in TITLED - {"section"} or (inside and name != "div")):
            continue
        if any(x.lower() in ASIDE_NAMES and x.lower() != name for x in names.split()):
            return NAMED
        if name in MAIN or inside or (is_id and name in TITLED):
            continue
        if any(x.lower() in ASIDE_NAMES and x.lower() != name for x in _PARTS.findall(names)):
            mark = WORD
    return mark


def tokens(page: str, around: list[int] | None = None) -> Iterator[Token]:
    """Tags and decoded texts of a page in order; comments, scripts and styles are left out.

    An end tag closes everything opened since its start tag, and one without a
    start tag closes nothing, so unclosed elements do no harm. Boxes are numbered
    from 1 in page order, and ``around`` takes the number of the box around each.

    A name such as ``has-sidebar`` on a box does not speak for an article in it.
    """
    around = [] if around is None else around
    around.append(0)
    held: list[tuple[str, int, int, int]] = [("", FREE, 0, 0)]
    opened: Counter = Counter()
    mains = at = 0

    def text(part: str) -> Iterator[Token]:
        if part:
            link = any(h[0] == "a" for h in held[-4:])
            yield Token(False, "link" if link else "text", html.unescape(part), *held[-1][1:])

    for found in _MARKUP.finditer(page):
        yield from text(page[at : found.start()])
        at = found.end()
        if not found[3]:
            continue
        name, (_, aside, main, box) = found[3].lower(), held[-1]
        if found[2]:
            last = ""
            while opened[name] and last != name:
                last = held.pop()[0]
                opened[last] -= 1
        elif name not in VOID and name not in ("p", "b", "i", "li"):
            mark = _named_aside(name, found[4], main > 0) if found[4] else FREE
            if name in MAIN and not main and aside < ELEMENT and not mark:
                mains += 1
                main = mains
                aside = HELD if aside == NAMED and name == "article" else FREE
            aside = max(aside, ELEMENT if name in ASIDE or (name == "header" and not main) else mark)
            if name in BOXES:
                around.append(box)
                box = len(around) - 1
            if name not in ("html", "body"):
                held.append((name, aside, main, box))
                opened[name] += 1
        yield Token(True, name, "", aside, main, box)
    yield from text(page[at:])


def _common_box(boxes: set[int], around: list[int]) -> set[int]:
    """The smallest box that holds all of ``boxes``, and all boxes in it; none if only the page does."""
    boxes = set(boxes)
    for inner in range(max(boxes, default=0), 0, -1):
        if inner in boxes and len(boxes) > 1:
            boxes.remove(inner)
            boxes.add(around[inner])
    outer = boxes.pop() if boxes else 0
    found = {outer} if outer else set()
    for box in range(outer + 1, len(around) if outer else 0):
        if around[box] in found:
            found.add(box)
    return found


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; (0, 0) if none is above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """Blocks of a page's main text, joined by empty lines.

    The best stretch decides where the main text is. If it lies in an
    ``article`` or ``main`` element, or else in a box, the whole element is taken,
    so its first and last lines are not lost. Menus, notices and comments within
    are left out; a ``header`` within stays, as it holds the title. Articles in a box named like those (``comments``) count only if there is
    no other, and boxes with such a word in their names only if they hold all text.
    """
    around: list[int] = []
    parts = list(tokens(page, around))
    marks = {(t.main > 0, t.aside) for t in parts if t.words and not t.tag}
    most = FREE if (True, FREE) in marks else HELD if any(m <= HELD for _, m in marks) else WORD
    scores = [0.0 if t.aside > most else weights.get((t.tag, t.name), -0.5 if t.tag else 0.1) * t.words for t in parts]
    start, end = best_stretch(scores)
    best = [t for t in parts[start:end] if t.words and not t.tag and t.aside <= most]
    mains = {t.main for t in best}
    if len(mains) == 1 and (main := mains.pop()):
        inside = [t for t in parts if t.main == main]
    elif boxes := _common_box({t.box for t in best}, around):
        inside = [t for t in parts if t.box in boxes]
    else:
        inside = parts[start:end]
    blocks, line = [], []
    for t in inside:
        if t.tag and t.name not in INLINE:
            blocks.append("".join(line))
            line = []
        elif t.aside <= most:
            line.append(" " if t.name == "br" else t.text)
    blocks.append("".join(line))
    return "\n\n".join(b for b in (" ".join(x.split()) for x in blocks) if b)


def fit_weights(pages: DataFrame, most: int = 2000) -> Weights:
    """Log-odds of words and tags for main text, from at most ``most`` pages with an ``article``.

    The pages are drawn by a hash of their content. Words never score below zero
    and tags never above it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for t in tokens(page):
                    seen[t.tag, t.name[:20], t.main > 0 and t.aside != HELD] += t.words
        rows = [{"tag": t, "name": n, "main": m, "n": c} for (t, n, m), c in seen.items()]
        yield pa.RecordBatch.from_pylist(
            rows, schema=pa.schema([("tag", pa.bool_()), ("name", pa.string()), ("main", pa.bool_()), ("n", pa.int64())])
        )

    labelled = hash_sample(
        pages.select("html").where(F.col("html").contains("<article")), F.col("html"), most
    )
    counts = (
        labelled.mapInArrow(count, "tag boolean, name string, main boolean, n long")
        .groupBy("tag", "name")
        .agg(F.sum(F.when(F.col("main"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "name")
        .limit(200)
        .collect()
    )
    if not counts:
        return DEFAULT
    inside, everywhere = sum(r.inside for r in counts), sum(r.n for r in counts)
    weights: Weights = {}
    for r in counts:
        odds = log((r.inside + 1) / (inside + 1)) - log((r.n - r.inside + 1) / (everywhere - inside + 1))
        weights[r.tag, r.name] = max(min(odds, -0.01), LEAST) if r.tag else max(odds, 0.01)
    return weights


def main_text_of(page: Column, weights: Weights) -> Column:
    """Main text of a column of HTML; empty for NULL, empty pages and pages without one."""

    def run(values: pa.Array) -> pa.Array:
        return pa.array([main_text(x or "", weights) for x in values.to_pylist()], type=pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(page.cast("string"))


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, from its whole HTML.

    Repeated rows are read each; an empty table gives no rows.
    """
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", main_text_of(F.col("html"), weights).alias("text")
    )
