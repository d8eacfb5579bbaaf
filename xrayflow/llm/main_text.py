"""Main text of web pages by a maximum-scoring run of words and tags.

Words score positive, tags negative, and elements that hold menus, adverts, forms and the
like score nothing and give no text. One linear scan finds the best contiguous run. Tag costs
and silent elements are learned from pages whose markup names the article itself.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.word_hashes import text_slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?/][^>]*>""",
    re.DOTALL)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is not page text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in RAW}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that never belong to an article, and the class, id and role words that say the same.
SILENT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
SILENT_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing",
                "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
ARTICLE = {"article", "main"}
CONTAINERS = ARTICLE | {"section", "div", "td"}


class Weights:
    """Cost of each tag against one word, and learned silent elements (``name.class``)."""

    def __init__(self, costs: dict[str, float] | None = None, silent: frozenset[str] = frozenset()):
        self.costs, self.silent = costs or {}, silent


def _labels(name: str, attributes: str) -> list[str]:
    if not attributes.strip():
        return []
    return [w for m in ATTRIBUTES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()]


def _is_silent(name: str, labels: list[str], in_article: bool, weights: Weights) -> bool:
    if name in SILENT or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("body", "html"):
        return False
    return any(f"{name}.{label}" in weights.silent or not SILENT_WORDS.isdisjoint(re.split(r"[-_]", label)) for label in labels)


def parse(page: str, weights: Weights) -> Iterator[tuple[str, object, tuple, bool]]:
    """``(kind, value, path, silent)`` in page order, where ``kind`` is ``text``, ``tag`` or
    ``block`` (a block boundary) and ``path`` holds the open elements as ``(name, number)``."""
    path: list[tuple[str, int, bool, tuple[str, ...]]] = []
    at, number = 0, 0
    while True:
        found = MARKUP.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at:
            yield "text", page[at:stop], tuple(path), bool(path) and path[-1][2]
        if not found:
            return
        at = found.end()
        closing, name, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not name:
            continue
        name = name.lower()
        if name in RAW and not closing:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        silent = bool(path) and path[-1][2]
        yield "tag", name, tuple(path), silent
        if name == "br":
            yield "text", " ", tuple(path), silent
        if name not in BLOCKS:
            continue
        yield "block", None, (), silent
        if closing:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if depth is not None:
                del path[depth:]
        elif name not in VOID:
            if path and path[-1][0] == "p" or name == "li" and path and path[-1][0] == "li":
                path.pop()
            number += 1
            labels = _labels(name, attributes)
            quiet = bool(path) and path[-1][2] or _is_silent(name, labels, any(p[0] in ARTICLE for p in path), weights)
            path.append((name, number, quiet, tuple(labels)))


def main_text(page: str, weights: Weights) -> str:
    """Blocks of the best-scoring region, joined by an empty line.

    The scan finds the best run; the region is then widened to the article element around it,
    or else to the innermost container, so that short first and last paragraphs stay."""
    blocks: list[tuple[tuple, str, int, int]] = []
    pieces: list[str] = []
    where: tuple = ()
    best, best_from, best_to, score, start, step = 0.0, 0, -1, 0.0, 0, 0
    first = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((where, text, first, step))
        pieces.clear()

    for kind, value, path, silent in parse(page, weights):
        if kind == "block":
            close()
        elif silent:
            continue
        else:
            step += 1
            if score <= 0:
                score, start = 0.0, step
            if kind == "tag":
                score -= weights.costs.get(value, 1.0)
                continue
            if not pieces:
                where, first = path, step
            pieces.append(value)
            score += len(value.split())
            if score > best:
                best, best_from, best_to = score, start, step
    close()
    inside = [b for b in blocks if b[3] >= best_from and b[2] <= best_to]
    if not inside:
        return ""
    shared = 0
    while all(len(b[0]) > shared and b[0][shared][1] == inside[0][0][shared][1] for b in inside if len(inside[0][0]) > shared):
        if len(inside[0][0]) <= shared:
            break
        shared += 1
    around = inside[0][0][:shared]
    root = (next((e for e in around if e[0] in ARTICLE), None)
            or next((e for e in reversed(around) if e[0] in CONTAINERS), None))
    if root:
        inside = [b for b in blocks if any(e[1] == root[1] for e in b[0])]
    return "\n\n".join(b[1] for b in inside)


def learn_weights(pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Tag costs and silent elements from at most ``max_pages`` pages with an article element,
    chosen by a hash of the page. A tag costs more the more it outnumbers words outside the
    article compared with inside; an element class seen only outside is silent."""
    sample = (pages.where(F.col("html").rlike("(?i)<article[\\s>]")).select("html", F.xxhash64("html").alias("rank"))
              .orderBy("rank").limit(max_pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for kind, value, path, _ in parse(page, Weights()):
                    inside = any(e[0] in ARTICLE for e in path)
                    if kind == "tag" and value not in ARTICLE:
                        counts["tag", value, inside] += 1
                    elif kind == "text":
                        size = len(value.split())
                        counts["word", "", inside] += size
                        for element in {f"{e[0]}.{label}" for e in path for label in e[3]}:
                            counts["element", element, inside] += size
        yield {"kind": [k[0] for k in counts], "name": [k[1] for k in counts],
               "inside": [k[2] for k in counts], "n": list(counts.values())}

    # Bounded by the sample: one row per tag or class name in at most ``max_pages`` pages.
    rows = arrow_stage(sample, run, "kind string, name string, inside boolean, n long").groupBy("kind", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside")).collect()
    words = next(((r.within + 1, r.outside + 1) for r in rows if r.kind == "word"), (1, 1))
    costs = {r.name: min(10.0, max(0.1, math.log((r.outside + 1) / words[1] / ((r.within + 1) / words[0]))))
             for r in rows if r.kind == "tag"}
    silent = frozenset(r.name for r in rows if r.kind == "element" and r.outside >= 20 and not r.within)
    return Weights(costs, silent)


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page of ``pages
    (page_id, url, html)``, from its whole markup.

    Blocks are the article's headings, paragraphs, list items and so on in page order, white
    space inside them made one space, joined by an empty line. A null page, or one without
    words outside silent elements, gives an empty text. Rows are independent: repeated rows, null
    ids and further columns do no harm. Without ``weights`` they are learned from ``pages``."""
    weights = weights or learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row, part in text_slices(batch.column("html")):
                texts = [main_text(page, weights) for page in part.to_pylist()]
                yield {"page_id": batch.column("page_id").slice(row, len(texts)),
                       "url": batch.column("url").slice(row, len(texts)), "text": texts, "n_chars": list(map(len, texts))}

    return arrow_stage(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")
