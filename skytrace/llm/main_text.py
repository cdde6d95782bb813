"""Main text of web pages by scoring the element tree.

Every paragraph passes points to the elements around it, one for itself, one
per comma and up to three for its length; parents get all, grandparents half
and so on.  An element's points are discounted by the share of its text that
is links.  The best element, or the article or main element around it, and those
of its siblings that score well or are headings and paragraphs of prose are the
article; elements that by tag, role or name are something else never count,
unless the article lies in them.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.words import text_array

#: Elements that hold no article text.
SKIPPED_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "iframe", "object", "svg", "menu", "dialog"}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
#: Words in a class or id that mark something other than the article. After words like "has" they tell of another element.
SKIPPED_NAMES = re.compile(
    r"(?:^|\s)(?!(?:[^\s_-]*[_-])*(?:has|have|with|without|no|not|is|in|show|hide|hides)[_-])"
    r"(?:[^\s_-]*[_-])*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"side|footer|header|masthead|cookies?|consent|notice|notices|popup|modal|overlay|newsletter|subscribe|signup|"
    r"login|comments?|commentlist|replies|disqus|share|sharing|social|related|recommended|widget|pagination|pager)"
    r"(?=$|[\s_-])", re.IGNORECASE)
#: What is added to an article and can be longer than it.
ADDED_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|replies|disqus|cookies?|consent)(?=$|[\s_-])", re.IGNORECASE)

#: Elements that run on inside a line of text.
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
               "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
               "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: A start tag of these ends an open element of the same group.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
#: What a sentence ends in.
END_MARKS = set(".!?:\u2026\"'\u201d\u00bb)\u3002\uff01\uff1f")
PARAGRAPH_TAGS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}

_START = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*+)|[/!?])", re.IGNORECASE)
#: Elements whose content is no text of the page.
_RAW = re.compile(r"(?:script|style|noscript|template|textarea|title)\b", re.IGNORECASE)
_MARK = re.compile("[>\"']")
#: The rest of a tag without angle brackets in it, as nearly all are.
_PLAIN_REST = re.compile(r"""(?:[^<>"']++|"[^"<>]*+"|'[^'<>]*+')*+>""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

_HEADING = re.compile(r"h[1-6]")


def _tag_ends(page: str) -> tuple[list[int], list[int]]:
    """The places of all ``>`` and quotes, and for each where a tag ends that has it outside its quoted values (-1: nowhere)."""
    places = [m.start() for m in _MARK.finditer(page)]
    ends, after = [-1] * (len(places) + 1), {'"': -1, "'": -1}
    for k in range(len(places) - 1, -1, -1):
        mark = page[places[k]]
        if mark == ">":
            ends[k] = places[k]
        else:
            ends[k] = ends[after[mark] + 1] if after[mark] >= 0 else -1
            after[mark] = k
    return places, ends


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """All markup in page order: start, end, and for tags their name, whether they close it, and their attributes.

    Takes time in proportion to the page's length, however broken it is.
    """
    marks = None
    last, at = page.rfind(">"), 0
    while m := _START.search(page, at):
        start, at = m.start(), m.end()
        if m[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, "", False, ""
        elif start > last:
            continue
        elif m[3] and not m[2] and (raw := _RAW.match(page, m.start(3))):
            closing = re.compile(rf"</{raw[0]}\s*+>", re.IGNORECASE).search(page, page.find(">", at) + 1)
            at = closing.end() if closing else len(page)
            yield start, at, "", False, ""
        else:
            end = -1
            if m[3] and (rest := _PLAIN_REST.match(page, at)):
                end = rest.end() - 1
            elif m[3]:
                marks = marks or _tag_ends(page)
                end = marks[1][bisect_left(marks[0], at)]
            if end >= 0:
                yield start, end + 1, m[3].lower(), bool(m[2]), page[at: end]
            else:
                end = page.find(">", at)
                yield start, end + 1, "", False, ""
            at = end + 1


class _Tree:
    """Elements by number, parents before children, and the blocks of text in page order."""

    def __init__(self, page: str):
        self.tags, self.parents, self.marked, self.added = ["body"], [-1], [False], [False]
        self._stack, self._parts = [0], []
        self._runs: list[tuple[int, list[tuple[int, str, bool]]]] = []  # element, its texts: element, text, in a link
        self._owners, self._open = [0], Counter()  # the block around each element, and how many of each tag are open
        at = 0
        for start, end, tag, closes, attributes in _markup(page):
            if start > at:
                self._text(page[at: start])
            at = end
            if tag:
                self._tag(tag, closes, attributes)
        self._text(page[at:])
        self._end_block()
        self.skipped = self._skipped()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        for owner, parts in self._runs:
            parts = [p for p in parts if not self.skipped[p[0]]]
            text = " ".join("".join(p[1] for p in parts).split())
            if text:
                self.blocks.append((owner, text, sum(len(p[1]) for p in parts if p[2])))

    def _skipped(self) -> list[bool]:
        """Whether each element lies in a marked one; those around the article or most of its text do not count as marked."""
        n, parents = len(self.tags), self.parents
        if not any(self.marked):
            return self.marked
        titled = [tag in ("h1", "main") for tag in self.tags]
        for k in range(n - 1, 0, -1):
            titled[parents[k]] |= titled[k]
        added, inside = [False] * n, [False] * n
        for k in range(1, n):
            added[k] = added[parents[k]] or self.added[k] and not titled[k]
            inside[k] = inside[parents[k]] or self.marked[k]
        texts = [(k, len(text.strip())) for _, parts in self._runs for k, text, linked in parts if not linked]
        size, free = [0] * n, 0
        for k, length in texts:
            size[k] += length * (not added[k])
            free += length * (not inside[k])
        for k in range(n - 1, 0, -1):
            size[parents[k]] += size[k]
        # The article: the page's main element, or its largest article unless more text lies outside all marked elements.
        core = max((k for k in range(n) if self.tags[k] == "main"), key=lambda k: size[k], default=0)
        if not size[core] or not core:
            core = max((k for k in range(n) if self.tags[k] == "article"), key=lambda k: size[k], default=0)
            core = core if 2 * size[core] >= free else 0
        around, k = set(), core
        while k > 0:
            around.add(k)
            k = parents[k]
        within, skipped = [k == core for k in range(n)], [False] * n
        for k in range(1, n):
            within[k] |= within[parents[k]]
            holds = k in around or within[k] and 2 * size[k] > size[core]
            skipped[k] = skipped[parents[k]] or self.marked[k] and not holds
        return skipped

    def _text(self, text: str) -> None:
        linked = any(self.tags[k] == "a" for k in self._stack[-4:])
        self._parts.append((self._stack[-1], entities.unescape(text), linked))

    def _end_block(self) -> None:
        if self._parts:
            self._runs.append((self._owners[self._stack[-1]], self._parts))
        self._parts = []

    def _close(self, tags: set[str], until: set[str]) -> None:
        if not any(self._open[tag] for tag in tags):
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[depth]]
            if tag in tags:
                self._open.subtract(self.tags[k] for k in self._stack[depth:])
                del self._stack[depth:]
                return
            if tag in until:
                return

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        inline = tag in INLINE_TAGS
        if not inline:
            self._end_block()
        if end:
            self._close({tag}, {"td", "th", "table"} if inline or tag == "p" else set())
            return
        if tag in ("html", "body", "head") or tag in VOID_TAGS:
            return
        if not inline:
            self._close({"p"}, {"td", "th", "table", "button"})
        if tag in SELF_CLOSING:
            self._close(SELF_CLOSING[tag], {"ul", "ol", "dl", "table", "select"} - {tag})
        marked, added = tag in SKIPPED_TAGS, False
        for name, *values in _ATTRIBUTE.findall(attributes):
            value, name = "".join(values), name.lower()
            if name in ("class", "id") and SKIPPED_NAMES.search(value):
                marked, added = True, added or bool(ADDED_NAMES.search(value))
            marked |= (name == "hidden" or name == "aria-hidden" and value.lower() == "true"
                       or name == "role" and value.lower() in SKIPPED_ROLES)
        self._owners.append(self._owners[self._stack[-1]] if inline else len(self.tags))
        self._open[tag] += 1
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        self.marked.append(marked)
        self.added.append(added)
        self._stack.append(len(self.tags) - 1)


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line."""
    tree = _Tree(page)
    n = len(tree.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for owner, text, links in tree.blocks:
        length[owner] += len(text)
        linked[owner] += links
        worth, level = 1 + text.count(",") + min(len(text) // 100, 3), 1
        k = tree.parents[owner] if tree.tags[owner] in PARAGRAPH_TAGS and owner else owner
        while k >= 0 and level <= 5:
            points[k] += worth / level
            k, level = tree.parents[k], level * 2 if level < 2 else level + 2
    for k in range(n - 1, 0, -1):
        length[tree.parents[k]] += length[k]
        linked[tree.parents[k]] += linked[k]
    for k in range(n):
        if length[k]:
            points[k] += 25 * (tree.tags[k] in ("article", "main"))
            points[k] *= 1 - min(1, linked[k] / length[k])
    best = max(range(n), key=lambda k: (points[k], -k))
    around = [best]
    while around[-1] > 0:
        around.append(tree.parents[around[-1]])
    top = next((k for tag in ("article", "main") for k in reversed(around) if tree.tags[k] == tag), best)
    ends = {owner: text[-1] for owner, text, _ in tree.blocks}

    def belongs(k: int) -> bool:
        """Whether a sibling of the article's element is part of the article."""
        if points[k] >= max(10, points[best] / 5):
            return True
        if not length[k] or 4 * linked[k] > length[k]:
            return False
        if _HEADING.fullmatch(tree.tags[k]):
            return k < top  # a heading behind the article begins something else
        return tree.tags[k] in PARAGRAPH_TAGS and (length[k] >= 80 or not linked[k] and ends.get(k, "") in END_MARKS)

    chosen = [k == top or k > 0 and tree.parents[k] == tree.parents[top] and belongs(k) for k in range(n)]
    for k in range(1, n):
        chosen[k] |= chosen[tree.parents[k]]
    return "\n".join(text for owner, text, _ in tree.blocks if chosen[owner])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the page's main text in ``text_col``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.  A page that is NULL, empty or
    without text has the empty string.  Pages are read one by one, so repeated
    rows get equal texts, and an empty table gives no rows.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(html_col).cast("string").alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in text_array(batch.column(batch.num_columns - 1))], pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
