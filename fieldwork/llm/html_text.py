"""Visible text of HTML pages, laid out as a reader sees it.

One pass over the tags keeps the stack of open elements, closing those whose end
tags HTML lets authors leave out.  Blocks stand on lines of their own,
paragraphs apart, and preformatted text as it is.  List items, cells, rows and
tables collect their content and hand it on, rendered, when they close: items
marked and indented, cells in aligned columns.  Hidden elements write nothing.
There is no recursion, so nesting depth does not matter.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = frozenset("head script style template noscript title meta link base iframe object svg math audio video canvas datalist".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: What can stand in a head; any other tag, and any text, ends a head that is still open.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption center dd details dialog div dt fieldset "
                                "figcaption footer form header hgroup hr html legend li main menu nav option section "
                                "summary tbody td tfoot th thead tr".split())
#: An opening tag closes these open elements, up to the nearest of the barriers.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS - frozenset("td th tr tbody thead tfoot li dt dd option body html".split()), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "body": ("head",),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ("td", "th", "tr", "tbody", "thead", "tfoot", "caption")),
}
BARRIERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",),
            "p": ("td", "th", "li", "button", "object"), **dict.fromkeys(("td", "th", "tr", "tbody", "thead", "tfoot"), ("table",))}

NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
ATTRIBUTE_STOP = re.compile(r""">|=\s*(["'])""")
#: A name, and its value in double quotes, in single quotes or bare.
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
WHOLE_NUMBER = re.compile(r"\s*[+-]?[0-9]{1,9}")
MAY_HIDE = re.compile("hidden|style", re.I)
HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
#: Marks inside collected text: line end, paragraph end, kept line end, kept space.
LINE, PARAGRAPH, BREAK, SPACE = "\x01", "\x02", "\x03", "\x04"
CONTROL = re.compile("[\x00-\x08\x0b\x0e-\x1f\x7f]+")
GAP = re.compile(" *[\t\n\r\f\x01\x02\x03][ \t\n\r\f\x01\x02\x03]*|  +")
#: Cells up to this width are padded to a common column width.
ALIGNED_WIDTH = 60
#: Elements that are laid out as a whole when they close; all others write straight into the one around them.
LAID_OUT = frozenset("li table tr td th".split())
#: Laid-out elements inside this many others become plain blocks.  Every level indents its content once more, so without
#: a bound the text would grow with the square of the page: 20,000 nested items in 0.2 MB of page would fill 0.4 GB.
LAYOUT_DEPTH = 64
#: The most columns that one cell spans, and the most cells that reach down into one row; a few characters of markup
#: must not move text aside without bound.
WIDEST_SPAN = REACHING_CELLS = 100
#: A cell that reaches down to its table's last row.
LAST_ROW = 1 << 30


def _decode(text: str) -> str:
    return CONTROL.sub("", html.unescape(text)) if "&" in text else text


def _settle(text: str) -> str:
    """Collapse white space and turn marks into line ends."""
    def gap(m: re.Match) -> str:
        run = m[0]
        if PARAGRAPH in run:
            return "\n\n"
        if BREAK in run:
            return "\n" * run.count(BREAK)
        return "\n" if LINE in run else " "

    return GAP.sub(gap, text).strip(" \n")


def _keep(text: str) -> str:
    """Protect settled text from being collapsed again."""
    return text.replace("\n", BREAK).replace(" ", SPACE)


def _hides(attributes: str) -> bool:
    """Whether a tag has the attribute ``hidden`` or a style that hides; values of other attributes do not count."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and HIDING_STYLE.search(_decode("".join(values))):
            return True
    return False


def _number(attributes: str, wanted: str) -> int | None:
    """The whole number that a tag gives for an attribute; null where it gives none."""
    for name, *values in ATTRIBUTE.findall(attributes) if wanted in attributes.lower() else ():
        if name.lower() == wanted:
            number = WHOLE_NUMBER.match("".join(values))
            return int(number[0]) if number else None
    return None


def _placed(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Rows of (text, first column, end column) from rows of (text, columns, rows); cells that reach down move others aside."""
    placed, reaching = [], []
    for row in rows:
        covered, column, cells, new = iter(sorted(reaching)), 0, [], []
        above = next(covered, None)
        for text, columns, down in row:
            while above and above[0] <= column:
                column, above = max(column, above[1]), next(covered, None)
            cells.append((text, column, column + columns))
            new.append((column, column + columns, down))
            column += columns
        placed.append(cells)
        reaching = [(first, end, left - 1) for first, end, left in reaching + new if left > 1][:REACHING_CELLS]
    return placed


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells in columns; a cell of several lines makes its row as many lines high."""
    placed = [row for row in _placed(rows) if any(text for text, _, _ in row)]
    starts = sorted({first for row in placed for _, first, _ in row})  # a column in which no cell starts takes no room
    split = [[(text.split("\n"), bisect_left(starts, first), bisect_left(starts, end)) for text, first, end in row] for row in placed]
    widths = [0] * len(starts)
    for cell, first, end in sorted((c for row in split for c in row), key=lambda c: c[2] - c[1]):
        width = max(len(x) if len(x) <= ALIGNED_WIDTH else 0 for x in cell)
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    lines = []
    for row in split:
        for k in range(max(len(cell) for cell, _, _ in row)):
            pieces, column = [], 0
            for cell, first, end in row:
                pieces += [" " * w for w in widths[column:first]]
                pieces.append((cell[k] if k < len(cell) else "").ljust(sum(widths[first:end]) + 2 * (end - first - 1)))
                column = end
            lines.append("  ".join(pieces).rstrip())
    return "\n".join(lines)


class _Element:
    """An open element.  It knows the list, row and table around it, so that none has to be searched for."""
    __slots__ = ("name", "hidden", "kept", "depth", "parts", "edge", "list", "row", "table", "number", "span", "cells", "rows")

    def __init__(self, name: str, attributes: str, parent: _Element | None, in_item: bool):
        self.name, self.cells, self.rows = name, [], []
        self.hidden = bool(parent and parent.hidden) or name in UNSEEN or _hides(attributes)
        self.kept = name == "pre" or bool(parent and parent.kept)
        self.edge = PARAGRAPH if name in PARAGRAPHS else LINE if name in BLOCKS else ""
        if name in ("ul", "ol") and in_item:
            self.edge = LINE
        self.depth = parent.depth + (name in LAID_OUT) if parent else 0
        self.parts = parent.parts if parent and not self.laid_out else []
        self.list = self.row = self.table = None
        if parent:
            self.list = parent if parent.name in ("ul", "ol", "menu") else parent.list
            self.row = parent if parent.name in ("tr", "table") and parent.laid_out else parent.row
            self.table = parent if parent.name == "table" and parent.laid_out else parent.table
        #: The number of an item, or of the last item of a list.
        self.number = _number(attributes, "value") if name == "li" else 0
        if name == "ol" and (start := _number(attributes, "start")) is not None:
            self.number = start - 1
        self.span = (1, 1)
        if name in ("td", "th"):
            down = _number(attributes, "rowspan")
            self.span = (min(max(_number(attributes, "colspan") or 1, 1), WIDEST_SPAN), LAST_ROW if down == 0 else max(down or 1, 1))

    @property
    def laid_out(self) -> bool:
        return self.name in LAID_OUT and self.depth <= LAYOUT_DEPTH

    def lay_out(self, parent: _Element) -> None:
        """Hand the rendered content to the row, the table or the parent."""
        name, content = self.name, "".join(self.parts)
        if name in ("td", "th") and self.row:
            self.row.cells.append((_settle(content).replace(SPACE, " "), *self.span))
            return
        if name == "tr" and self.table:
            self.table.parts.append(LINE + content)
            self.table.rows.append(self.cells)
            return
        if name in ("tr", "table"):  # a row without a table is a page fragment, or stands after its table's end
            content = content + LINE + _keep(_table(self.rows + [self.cells]))
        elif name == "li":
            if self.list:
                self.list.number = self.list.number + 1 if self.number is None else self.number
            mark = f"{self.list.number}. " if self.list and self.list.name == "ol" else "- "
            content = _keep(mark + _settle(content).replace("\n\n", "\n").replace("\n", "\n" + " " * len(mark)))
        parent.parts.append(self.edge + content + self.edge)


class _Page:
    """The open elements, outermost first, and the places where those of each name stand."""

    def __init__(self):
        self.stack, self.places = [_Element("", "", None, False)], defaultdict(list)

    def write(self, text: str) -> None:
        if not self.stack[-1].hidden:
            self.stack[-1].parts.append(text)

    def end_head(self) -> None:
        if self.stack[-1].name == "head":
            self.close(len(self.stack) - 1)

    def close(self, place: int) -> None:
        """Close the element at a place and all inside it."""
        while len(self.stack) > place:
            element = self.stack.pop()
            self.places[element.name].pop()
            if element.laid_out and not element.hidden:
                element.lay_out(self.stack[-1])
            elif not element.hidden:
                element.parts.append(element.edge)

    def open(self, name: str, attributes: str) -> None:
        if name not in HEAD_CONTENT:
            self.end_head()
        barrier = max((self.places[b][-1] for b in BARRIERS.get(name) or BARRIERS["p"] if self.places[b]), default=0)
        ended = [at[bisect_right(at, barrier)] for e in IMPLIED_ENDS.get(name, ()) if (at := self.places[e]) and at[-1] > barrier]
        if ended:
            self.close(min(ended))
        if name in EMPTY:
            self.write(BREAK if name == "br" else PARAGRAPH if name == "hr" else "")
            return
        element = _Element(name, attributes, self.stack[-1], bool(self.places["li"]))
        if not element.laid_out and not element.hidden:
            element.parts.append(element.edge)
        self.places[name].append(len(self.stack))
        self.stack.append(element)


def visible_text(page: str | None) -> str:
    """The page's visible text.  Null and empty pages give an empty text; broken markup never fails."""
    page = CONTROL.sub("", page or "")
    tree, at, unclosed = _Page(), 0, set()
    while at < len(page):
        tag = page.find("<", at)
        tag = len(page) if tag < 0 else tag
        if tree.stack[-1].name == "head" and page[at:tag].strip(" \t\n\r\f"):
            tree.end_head()
        if tag > at and not tree.stack[-1].hidden:
            text = _decode(page[at:tag])
            tree.write(_keep(text) if tree.stack[-1].kept else text)
        if tag == len(page):
            break
        name = NAME.match(page, tag)
        if not name:
            if page.startswith("<!--", tag):
                end = page.find("-->", tag + 4)
                at = end + 3 if end >= 0 else len(page)
            elif page[tag + 1:tag + 2] in ("!", "?", "/"):
                end = page.find(">", tag)
                at = end + 1 if end >= 0 else len(page)
            else:
                tree.end_head()
                tree.write("<")
                at = tag + 1
            continue
        end = name.end()
        while stop := ATTRIBUTE_STOP.search(page, end):
            end = stop.end()
            if stop[0] == ">":
                break
            if stop[1] not in unclosed:
                close = page.find(stop[1], end)
                if close < 0:
                    unclosed.add(stop[1])  # a quote that nothing closes is an ordinary character
                else:
                    end = close + 1
        else:
            end = len(page)
        at, kind = end, name[2].lower()
        if name[1]:
            if tree.places[kind]:
                tree.close(tree.places[kind][-1])
            elif kind == "p":
                tree.write(PARAGRAPH)
            continue
        tree.open(kind, page[name.end():end])
        if kind in RAW:
            close = re.compile(f"</{kind}(?=[\\s/>])", re.I).search(page, at)
            stop = close.start() if close else len(page)
            if not tree.stack[-1].hidden:
                tree.write(_keep(_decode(page[at:stop])))
            at = stop
    tree.close(1)
    return _settle("".join(tree.stack[0].parts)).replace(SPACE, " ")


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html_column`` in ``text_column``, replacing a column of that name."""
    @F.pandas_udf("string")
    def render(page):
        return page.map(visible_text)

    return pages.withColumn(text_column, render(html_column))
