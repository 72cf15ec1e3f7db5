"""Main-text extraction from web pages by the distribution of text over lines.

Markup is stripped into lines, one per block element. Elements that never hold
article text (menus, adverts, forms and the like) leave an empty line. The text
lengths summed over a sliding window of lines then rise from zero where an area of
text begins (the surge) and fall back to zero where it ends (the dive). The
heaviest area is the main text, and every line between its surge and dive is kept.
An article or main element is one area, whatever was removed inside it; a page with
several of them keeps them all.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3

_TAG = re.compile(r"""(?s)<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)"""
                  r"""((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z))""")
_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_RAW = {name: re.compile(rf"(?i)</{name}\b[^>]*(?:>|\Z)") for name in ("script", "style", "textarea", "title")}
_HIDDEN = {"noscript", "template", "iframe", "svg", "button", "select", "object", "dialog", "menu"}
_AROUND_TEXT = {"nav", "header", "footer", "aside"}
_NEVER_TEXT_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "sidebar", "menu", "nav", "navbar",
                     "navigation", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "cookie", "cookies",
                     "consent", "notice", "banner", "popup", "modal", "newsletter", "subscribe", "share", "social",
                     "related", "comment", "comments", "complementary", "contentinfo"}
# What names inside an article may add to one of those above.
_BOX_NAMES = {"area", "articles", "bar", "block", "box", "buttons", "container", "form", "icons", "links", "list",
              "posts", "section", "signup", "slot", "stories", "unit", "widget", "wrapper", ""}
_COMMENTS = re.compile(r"comments?(?![a-z])")
# Names that tell what a page or article has or allows, not what the element is.
_STATE = re.compile(r"(?:no|has|with|without)[-_]|.*[-_](?:open|opened|closed|enabled|disabled|allowed|on|off)$")
_ARTICLE = {"article", "main"}
_NO_CONTENT = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
_SPACE = {"br", "td", "th"}


# Why an element is removed: it never holds article text, its tag surrounds articles, or it only seems to hold none.
_NEVER, _AROUND, _SEEMS = 1, 2, 3


def _unwanted(name: str, attributes: str, in_article: bool) -> int:
    """The reason to remove the element that an opening tag begins, or 0."""
    if name in _HIDDEN:
        return _NEVER
    if name in _AROUND_TEXT:
        return _AROUND
    if name == "form":
        return _NEVER if in_article else _SEEMS
    if name in _NO_CONTENT or name in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6") or not attributes:
        return 0
    names = [n for m in _NAMES.finditer(attributes) for n in m[1].strip("\"'").lower().split() if not _STATE.match(n)]
    if any(map(_COMMENTS.match, names)):
        return _NEVER
    if name in _ARTICLE:
        return 0
    for words in (set(re.split(r"[^a-z]+", n)) for n in names):
        if words & _NEVER_TEXT_NAMES and (not in_article or words <= _NEVER_TEXT_NAMES | _BOX_NAMES):
            return _SEEMS
    return 0


def _wrappers(page: str) -> set[int]:
    """Where elements begin that look unwanted, but hold most of the text.

    That is most of the text in articles, or of all text outside links if there is no
    article. A menu, header, footer or sidebar counts only if it is never closed.
    """
    opened: dict[str, list[tuple[int, int, int, int]]] = {}
    held: list[tuple[int, int, int, int]] = []
    at = plain = inside = articles = depth = 0
    skipped, link = "", False
    while found := _TAG.search(page, at):
        if not skipped:
            size = len(page[at:found.start()].strip())
            plain += 0 if link else size
            inside += size if articles else 0
        at = found.end()
        if not found[2]:
            continue
        closes, name = bool(found[1]), found[2].lower()
        if name in _RAW and not closes:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            if name == skipped and not found[3].endswith("/"):
                depth += -1 if closes else 1
            if not depth:
                skipped = ""
            continue
        reason = 0 if closes else _unwanted(name, found[3], articles > 0)
        if reason == _NEVER:
            skipped, depth = name, 1
            continue
        if name == "a":
            link = not closes
        if closes and opened.get(name):
            start, why, plain_before, inside_before = opened[name].pop()
            if why == _AROUND:
                plain, inside = plain_before, inside_before
            elif why:
                held.append((start, why, plain - plain_before, inside - inside_before))
        elif not closes and name not in _NO_CONTENT:
            opened.setdefault(name, []).append((found.start(), reason, plain, inside))
        if name in _ARTICLE:
            articles = max(0, articles + (-1 if closes else 1))
    if not skipped:
        size = len(page[at:].strip())
        plain += 0 if link else size
        inside += size if articles else 0
    held += [(start, why, plain - p, inside - i) for left in opened.values() for start, why, p, i in left if why]
    return {start for start, why, p, i in held if (2 * i > inside if inside else why == _SEEMS and 2 * p > plain)}


def page_lines(page: str) -> list[tuple[str, int, int]]:
    """The page's blocks in order: text, weight, and the number of the outermost article it lies in, or 0.

    A block's weight is its text length, without link text outside articles. A run of
    removed elements leaves one empty line, an outermost article's edges leave WINDOW of them.
    """
    lines: list[tuple[str, int, int]] = []
    text: list[str] = []
    plain = at = articles = outermost = 0
    wrappers = _wrappers(page)
    skipped, depth, link = "", 0, False

    def end_block() -> None:
        nonlocal plain
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, len(line) if articles else min(plain, len(line)), outermost if articles else 0))
        text.clear()
        plain = 0

    while found := _TAG.search(page, at):
        if not skipped and found.start() > at:
            text.append(piece := page[at:found.start()])
            plain += 0 if link else len(piece.strip())
        at = found.end()
        if not found[2]:
            continue
        closes, name = bool(found[1]), found[2].lower()
        if name in _RAW and not closes:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
        elif skipped:
            if name == skipped and not found[3].endswith("/"):
                depth += -1 if closes else 1
            if not depth:
                skipped = ""
        elif not closes and _unwanted(name, found[3], articles > 0) and found.start() not in wrappers:
            end_block()
            if lines and lines[-1][0]:
                lines.append(("", 0, 0))
            skipped, depth = name, 1
        elif name in _ARTICLE:
            end_block()
            before, articles = articles, max(0, articles + (-1 if closes else 1))
            if not before or not articles:
                lines.extend([("", 0, 0)] * WINDOW)
                outermost += not closes
        elif name in _SPACE:
            text.append(" ")
        elif name == "a":
            link = not closes
        elif name not in _INLINE:
            end_block()
    if not skipped:
        text.append(page[at:])
        plain += len(page[at:].strip())
    end_block()
    return lines


def main_text(page: str) -> str:
    """The lines between the surge and the dive of every article, or of the heaviest area if there is no article."""
    lines = page_lines(page)
    areas: list[tuple[int, int]] = []
    for i, (_, weight, article) in enumerate(lines):
        if weight and areas and (i - areas[-1][1] < WINDOW or 0 < article == lines[areas[-1][0]][2]):
            areas[-1] = (areas[-1][0], i + 1)
        elif weight:
            areas.append((i, i + 1))
    if not areas:
        return ""
    kept = [a for a in areas if lines[a[0]][2]] or [max(areas, key=lambda a: sum(w for _, w, _ in lines[a[0]:a[1]]))]
    return "\n".join(line for start, end in kept for line, _, _ in lines[start:end] if line)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())


_main_texts.__annotations__ = {"pages": pa.Array, "return": pa.Array}


def extract_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Adds column ``text`` with the main text of each page; empty for a null page or one without text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by newlines. An existing column of that name is
    replaced; repeated pages each keep their row.
    """
    return pages.withColumn(text, F.arrow_udf(_main_texts, "string")(F.col(page)))


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its id, url, main text and the text's length in code points."""
    return extract_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
