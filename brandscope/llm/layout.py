"""Visible text of HTML pages, laid out as a reader sees it.

The page is parsed into elements with the tags that HTML lets authors leave out, and every
visible character is written: blocks start new lines, paragraphs and headings stand apart,
list items carry their bullet or number at their depth, table cells are aligned in columns,
and preformatted text keeps its spaces. Drawings show their labels, formulas their symbols, and
selections what is chosen or, as a list box, all options, and buttons and text fields their value.
Scripts, styles, the head and elements that are hidden by attribute or inline style show nothing;
a visible element inside an invisible one is shown.

A null page stays null; an empty page or one that shows nothing gives an empty text. Broken
markup never fails: unclosed elements end with their parent or the page, stray end tags are
ignored, and a "<" that begins no tag is text. As in browsers, elements that are nested very deeply
stand beside each other at the greatest depth: they keep their text, order and lines.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>)""", re.S)
# For the rest of a page once a quoted attribute has no end.
_LOOSE_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# The greatest depth of the tree, and the calls that laying it out may take.
TREE_DEPTH = 512
_CALLS = 5 * TREE_DEPTH

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes datalist "
                   "object audio video canvas".split())
# Kinds of input that show their value.
SHOWS_VALUE = frozenset("submit reset button text search email url tel number".split())
# What drawings and formulas hold without showing it in place.
HIDDEN_IN = {"svg": frozenset("defs desc metadata symbol clippath mask marker pattern".split()),
             "math": frozenset("annotation annotation-xml mphantom".split())}
# A start tag of these ends an open drawing or formula, unless it is in a part that holds HTML.
_ENDS_FOREIGN = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img "
                          "li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul "
                          "var".split())
_FOREIGN = (frozenset(HIDDEN_IN), frozenset("foreignobject desc annotation-xml mi mo mn ms mtext".split()))
# Their parts stand above each other or in columns, so the words of one don't run into the next.
STACKED = frozenset("mfrac mroot munder mover munderover mtable mtr mlabeledtr".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCK = SPACED | frozenset("html body address article aside center dd details dialog dir div dt "
                           "fieldset figcaption footer form header hgroup legend li main menu nav "
                           "optgroup option search section summary caption tr thead tbody tfoot td th".split())
# A start tag of the key ends an open element of these, unless one of the barriers is nearer.
_ITEM = (frozenset(["li"]), frozenset("ul ol menu dir".split()))
_TERM = (frozenset("dt dd".split()), frozenset(["dl"]))
_CELL = (frozenset("td th caption".split()), frozenset(["table"]))
_ROW = (frozenset("tr td th caption".split()), frozenset(["table"]))
_OPTION = (frozenset(["option"]), frozenset("select datalist".split()))
_GROUP = (frozenset("option optgroup".split()), frozenset("select datalist".split()))
_SELECT = (frozenset(["select"]), frozenset())
_ROWS = (frozenset("thead tbody tfoot tr td th caption colgroup".split()), frozenset(["table"]))
IMPLIED_END = {"li": _ITEM, "dt": _TERM, "dd": _TERM, "td": _CELL, "th": _CELL, "tr": _ROW,
               "thead": _ROWS, "tbody": _ROWS, "tfoot": _ROWS, "caption": _ROWS, "colgroup": _ROWS,
               "option": _OPTION, "optgroup": _GROUP, "input": _SELECT, "textarea": _SELECT,
               "body": (frozenset(["head"]), frozenset())}
# An open element of the key ends at the first tag that isn't among these, and at the first text.
HOLDS_ONLY = {"head": frozenset("head title base basefont bgsound link meta script style template noscript noframes".split()),
              "colgroup": frozenset(["col", "template"])}
_PARAGRAPH = (frozenset(["p"]), frozenset("table td th caption button object".split()))
_ENDS_PARAGRAPH = BLOCK - frozenset("html body td th tr thead tbody tfoot caption option optgroup legend".split())
# An end tag doesn't reach beyond these.
_SCOPE = frozenset(["table"])


class Element:
    """One element: its name, attributes where they matter (all of selections'), and children (texts or elements)."""

    __slots__ = ("name", "hidden", "visible", "start", "span", "own", "children")

    def __init__(self, name: str, hidden: bool = False, own: dict[str, str] | None = None) -> None:
        self.name, self.hidden, self.own = name, hidden, own
        # Whether its own text is seen; None until it is known from the parent.
        self.visible: bool | None = None
        self.start, self.span = 1, (1, 1)
        self.children: list[str | Element] = []


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): unescape((m[2] or "").strip("\"'")) for m in _ATTRIBUTE.finditer(source)}


def _number(own: dict[str, str], name: str, least: int, most: int) -> int:
    value = own.get(name, "")
    return min(max(int(value), least), most) if re.fullmatch(r"-?[0-9]{1,9}", value) else 1


def _element(name: str, source: str) -> Element:
    selection = name in ("select", "optgroup", "option")
    if "=" not in source and "hidden" not in source.lower() and not selection:
        return Element(name, name in HIDDEN)
    own = _attributes(source)
    style = own.get("style", "")
    element = Element(name, name in HIDDEN or "hidden" in own or bool(_NO_DISPLAY.search(style)), own if selection else None)
    if found := _VISIBILITY.findall(style):
        element.visible = found[-1].lower() == "visible"
    if name == "ol":
        element.start = _number(own, "start", -10 ** 9, 10 ** 9)
    elif name in ("td", "th"):
        element.span = _number(own, "colspan", 1, 1000), _number(own, "rowspan", 1, 65534)
    elif name == "input" and own.get("value") and own.get("type", "text").lower() in SHOWS_VALUE:
        element.children = [" ", own["value"], " "]
    return element


class _Open:
    """The elements that are open, innermost last, and how many there are of each name."""

    def __init__(self, root: Element) -> None:
        self.stack, self.count = [root], Counter()
        root.visible = True

    def push(self, element: Element) -> None:
        self.stack.append(element)
        self.count[element.name] += 1

    def make_room(self, name: str = "") -> None:
        """End the innermost element if it can't hold such an element, or text without a name."""
        inner = self.stack[-1].name
        if inner in HOLDS_ONLY and name not in HOLDS_ONLY[inner]:
            self.close(frozenset([inner]), _SCOPE)

    def write(self, text: str) -> None:
        if self.stack[-1].name in HOLDS_ONLY and text.strip(" \t\n\r\f"):
            self.make_room()
        # A drawing shows only the text of its labels.
        if self.stack[-1].visible and (not self.count["svg"] or self.count["text"] or self.count["foreignobject"]):
            self.stack[-1].children.append(text)

    def foreign(self) -> bool:
        """Whether a drawing or formula is open."""
        return self.count["svg"] > 0 or self.count["math"] > 0

    def close(self, names: frozenset, barriers: frozenset, innermost: bool = False) -> None:
        """End the outermost (or innermost) open element among ``names`` within the nearest
        barrier, and all inside it."""
        if not any(self.count[name] for name in names):
            return
        found = None
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name in names:
                found = i
            elif self.stack[i].name in barriers:
                break
            if found and innermost:
                break
        if found:
            self.count.subtract(element.name for element in self.stack[found:])
            del self.stack[found:]


def parse(html: str) -> Element:
    """The page's elements under one root, with implied end tags put in."""
    root = Element("html")
    still_open, pattern, done = _Open(root), _TAG, 0
    at = html.find("<")
    while at >= 0:
        tag = pattern.match(html, at)
        if not tag and pattern is _TAG and (tag := _LOOSE_TAG.match(html, at)):
            pattern = _LOOSE_TAG
        if not tag:
            at = html.find("<", at + 1) if html.find(">", at) >= 0 else -1
            continue
        if still_open.foreign() and html.startswith("<![CDATA[", at):
            end = html.find("]]>", at)
            end = len(html) if end < 0 else end
            still_open.write(unescape(html[done:at]) + html[at + 9:end])
            done = end + 3
            at = html.find("<", done)
            continue
        if at > done:
            still_open.write(unescape(html[done:at]))
        done = tag.end()
        if tag[2]:
            done = _take_tag(html, done, tag[2].lower(), bool(tag[1]), tag[3], still_open)
        at = html.find("<", done)
    if done < len(html):
        still_open.write(unescape(html[done:]))
    return root


def _take_tag(html: str, at: int, name: str, ends: bool, attributes: str, still_open: _Open) -> int:
    """Apply one tag that ends at ``at``; where to read on."""
    if name in ("html", "body") and ends or name == "html":
        return at
    if ends:
        if name == "br":
            still_open.make_room(name)
            still_open.stack[-1].children.append(Element("br"))
        still_open.close(frozenset([name]), frozenset() if name in _SCOPE else _SCOPE, innermost=True)
        return at
    if name in _ENDS_FOREIGN and still_open.foreign():
        still_open.close(*_FOREIGN)
    if name == "select" and still_open.count[name]:
        still_open.close(*_SELECT)
        return at
    still_open.make_room(name)
    if name in _ENDS_PARAGRAPH:
        still_open.close(*_PARAGRAPH)
    if name in IMPLIED_END:
        still_open.close(*IMPLIED_END[name])
    if name in ("td", "th") and still_open.stack[-1].name in ("table", "thead", "tbody", "tfoot"):
        row = Element("tr")
        row.visible = still_open.stack[-1].visible
        still_open.stack[-1].children.append(row)
        still_open.push(row)
    element = _element(name, attributes)
    parent = still_open.stack[-1]
    if element.visible is None:
        element.visible = parent.visible
    if not element.visible:
        element.children = []
        if element.own:
            element.own.pop("label", None)
    if len(still_open.stack) > TREE_DEPTH:
        element.hidden |= parent.hidden
        parent = still_open.stack[TREE_DEPTH - 1]
    apart = parent.name in STACKED or name == "text" and still_open.count["svg"]
    parent.children += [" ", element, " "] if apart else [element]
    if still_open.foreign() or name in HIDDEN_IN:
        element.hidden |= any(still_open.count[kind] and name in parts for kind, parts in HIDDEN_IN.items())
        # Only here does a slash end an element, unless it belongs to a value without quotes.
        if attributes.endswith("/") and "=" not in re.split(r"[\s\"']", attributes)[-1]:
            return at
    if name in RAW:
        close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
        raw = html[at:close.start() if close else len(html)]
        if element.visible:
            element.children.append(unescape(raw) if name == "textarea" else raw)
        return close.end() if close else len(html)
    if name not in VOID:
        still_open.push(element)
    return at


def _width(text: str) -> int:
    """Columns that a text takes on a fixed grid: wide characters take two, marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Page:
    """Lines of text under construction, with white space collapsed as browsers do."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.space = self.apart = False

    def write(self, text: str) -> None:
        if not text:
            return
        words = _SPACE.sub(" ", text)
        if words[0] == " ":
            self.space = True
            words = words[1:]
        if words:
            if self.space and self.parts:
                self.parts.append(" ")
            self.space = words[-1] == " "
            self.parts.append(words[:-1] if self.space else words)

    def end_line(self, always: bool = False) -> None:
        if self.parts or always:
            self.add(["".join(self.parts)])
            self.parts = []
        self.space = False

    def add(self, lines: list[str]) -> None:
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        self.lines += lines

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


def _rows(table: Element) -> Iterator[list[Element]]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.name == "tr":
                yield [c for c in child.children if isinstance(c, Element) and not c.hidden and c.name in ("td", "th")]
            elif child.name in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _outside_cells(table: Element) -> Iterator[str | Element]:
    """What a table holds beside its cells: the caption and misplaced content."""
    for child in table.children:
        if isinstance(child, str):
            if child.strip():
                yield child
        elif child.name in ("thead", "tbody", "tfoot", "tr") and not child.hidden:
            yield from _outside_cells(child)
        elif child.name not in ("td", "th", "tr", "colgroup"):
            yield child


def _table(table: Element) -> list[str]:
    # Each cell goes to the first column that no earlier cell of its row or from above covers.
    rows, above = [], []
    for row in _rows(table):
        placed, column, at, below = [], 0, 0, [(start, end, left - 1) for start, end, left in above if left > 1]
        for cell in row:
            while at < len(above) and above[at][0] <= column:
                column = max(column, above[at][1])
                at += 1
            across, down = cell.span
            placed.append((column, column + across, _lines(cell.children) or [""]))
            if down > 1:
                below.append((column, column + across, down - 1))
            column += across
        rows.append(placed)
        above = sorted(below)
    # Only columns in which a cell begins take room.
    columns = sorted({start for row in rows for start, _, _ in row})
    rows = [[(bisect_left(columns, start), bisect_left(columns, end), lines) for start, end, lines in row] for row in rows]
    begins = [0] * (len(columns) + 1)
    cells = sorted(((end, start, max(map(_width, lines))) for row in rows for start, end, lines in row))
    at = 0
    for end in range(1, len(begins)):
        begins[end] = begins[end - 1] + 2
        while at < len(cells) and cells[at][0] == end:
            begins[end] = max(begins[end], begins[cells[at][1]] + cells[at][2] + 2)
            at += 1
    lines = []
    for row in rows:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            line, width = [], 0
            for start, _, cell in row:
                if k < len(cell) and cell[k]:
                    line += [" " * (begins[start] - width), cell[k]]
                    width = begins[start] + _width(cell[k])
            lines.append("".join(line).rstrip())
    return lines


def _shown(node: Element) -> list[str | Element]:
    """What an element shows inside: its children, or for a selection what is chosen."""
    if node.name == "option":
        return [node.own["label"]] if node.own.get("label") else node.children
    if node.name == "optgroup":
        return [node.own.get("label", ""), *node.children]
    if node.name != "select":
        return node.children
    size = node.own.get("size", "")
    if "multiple" in node.own or re.fullmatch("[0-9]{1,9}", size) and int(size) > 1:
        return [child for child in node.children if isinstance(child, Element)]
    chosen, first, stack = None, None, [(child, False) for child in reversed(node.children)]
    while stack:
        child, disabled = stack.pop()
        if isinstance(child, str):
            continue
        disabled |= child.name in ("option", "optgroup") and "disabled" in child.own
        if child.name != "option":
            stack += [(c, disabled) for c in reversed(child.children)]
        elif "selected" in child.own:
            chosen = child
        elif not first and not disabled:
            first = child
    # An option can be hidden in the list that opens and still be the one that is chosen.
    chosen = chosen or first
    return [" ", *_shown(chosen), " "] if chosen else []


def _preformatted(element: Element) -> str:
    """The text of an element that keeps its spaces; blocks in it have lines of their own."""
    parts: list[str] = []
    stack: list[str | Element | None] = [*reversed(element.children)]
    while stack:
        node = stack.pop()
        if node is None:
            if parts and not parts[-1].endswith("\n"):
                parts.append("\n")
        elif isinstance(node, str):
            parts += [node] if node else []
        elif node.name == "br":
            parts.append("\n")
        elif not node.hidden:
            edge = [None] if node.name in BLOCK else []
            stack += [*edge, *reversed(_shown(node)), *edge]
    return "".join(parts)


def _lay_out(page: _Page, nodes: list[str | Element]) -> None:
    for node in nodes:
        if isinstance(node, str):
            page.write(node)
            continue
        name = node.name
        if node.hidden:
            continue
        if name == "br":
            page.end_line(always=True)
        elif name not in BLOCK:
            _lay_out(page, _shown(node))
        else:
            page.end_line()
            page.apart |= name in SPACED
            if name == "pre":
                page.add(_preformatted(node).strip("\n").split("\n"))
            elif name in ("ul", "ol", "menu", "dir"):
                _list(page, node)
            elif name == "table":
                _lay_out(page, list(_outside_cells(node)))
                page.end_line()
                if lines := _table(node):
                    page.add(lines)
            elif name in ("dd", "blockquote"):
                if lines := _lines(node.children):
                    page.add(["  " + line if line else line for line in lines])
            else:
                _lay_out(page, _shown(node))
                page.end_line()
            page.apart |= name in SPACED


def _list(page: _Page, node: Element) -> None:
    number = node.start
    for child in node.children:
        if isinstance(child, Element) and child.name == "li" and not child.hidden:
            mark = f"{number}. " if node.name == "ol" else "* "
            number += 1
            if lines := _lines(child.children):
                page.end_line()
                page.add([mark + lines[0], *(" " * len(mark) + line if line else line for line in lines[1:])])
        else:
            _lay_out(page, [child])
    page.end_line()


def _lines(nodes: list[str | Element]) -> list[str]:
    page = _Page()
    _lay_out(page, nodes)
    return page.finish()


def visible_text(html: str) -> str:
    """All text that a page shows, with its layout."""
    before = sys.getrecursionlimit()
    sys.setrecursionlimit(before + _CALLS)
    try:
        return "\n".join(_lines(parse(html).children)).strip("\n")
    finally:
        sys.setrecursionlimit(before)


def render(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the visible text of each page; an existing column of that name is replaced."""
    @F.arrow_udf("string")
    def rendered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if page is None else visible_text(page) for page in batch.to_pylist()], pa.string())

    return pages.withColumn(column, rendered(F.col(html).cast("string")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return render(pages).select("page_id", "url", "text")
