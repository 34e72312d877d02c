"""The visible text of web pages, laid out as a reader sees it.

The tree builder closes elements that HTML lets authors leave open. Blocks
start on lines of their own, with an empty line around paragraphs and the
like; list items get marks and indents; the cells of a table are padded so
that its columns line up. Long cells are wrapped, except for the last of a row.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = re.compile(r"[ \t\n\r\f]+")
INVISIBLE = {"head", "script", "style", "template", "noscript", "datalist", "iframe", "object", "audio",
             "video", "canvas", "title"}
INVISIBLE_IN = {"svg": {"desc", "defs", "metadata", "symbol", "clippath", "mask", "marker", "pattern"},
                "math": {"annotation", "annotation-xml", "mphantom"}}
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template",
           "title"}  # all other content ends an open head
NO_CONTENT = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "blockquote", "pre", "table", "hr", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt",
                   "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav",
                   "section", "summary", "tr"}
BOXES = {"li", "td", "th", "table"}  # laid out by themselves, then placed in what holds them
# Start tags that end an open element, and the boxes beyond which they don't reach.
IMPLIED = {"li": ({"li"}, {"table", "td", "th", "ul", "ol"}), "tr": ({"tr", "td", "th"}, {"table"}),
           "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
           **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tr", "td", "th", "tbody", "thead", "tfoot"}, {"table"})),
           **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, BOXES | {"dl"})),
           "option": ({"option"}, BOXES | {"select"}), "optgroup": ({"option", "optgroup"}, BOXES | {"select"}),
           **dict.fromkeys(("select", "input", "textarea"), ({"select"}, set()))}
DEEPEST_INDENT = 20  # items of lists nested deeper stand below each other
CELL_WIDTH = 60  # of cells with others to their right; longer words stick out
NOT_SHOWN = {"hidden", "checkbox", "radio", "file", "password", "image", "color", "range"}  # values of such inputs
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)


class _Box:
    def __init__(self, mark: str = ""):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.mark, self.gap = mark, False
        self.as_written = False  # whether the last line keeps its spaces

    def end_line(self, spaced: bool = False) -> None:
        text = "".join(self.words)
        text = text.rstrip() if self.as_written else BLANK.sub(" ", text).strip(" ")
        self.words, self.as_written = [], False
        if text:
            self.add([text])
        self.gap |= spaced

    def end(self) -> None:
        """End the last line and add cells that no table holds."""
        self.end_line()
        for row in self.rows:
            self.add(_aligned([row]))

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = False


class _Options:
    """The options of a select element, of which a drop-down shows the chosen one and a list box all."""

    def __init__(self, given: dict[str, str | None]):
        size = given.get("size") or ""
        self.listed = "multiple" in given or size.isascii() and size.isdigit() and size.strip("0") not in ("", "1")
        self.found: list[tuple[list[str], dict[str, str | None]]] = []

    def shown(self) -> list[str]:
        if self.listed:
            chosen = [x for x in self.found if not _is_hidden(x[1])]
        else:
            chosen = [x for x in self.found if "selected" in x[1]][-1:] or [
                x for x in self.found if "disabled" not in x[1]][:1]
        return [given.get("label") or "".join(words) for words, given in chosen]


def _is_hidden(given: dict[str, str | None]) -> bool:
    return "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.boxes = [_Box()]
        self.open: list[tuple[str, bool]] = []  # tag, and whether it hides its content
        self.count: Counter[str] = Counter()
        self.hidden = 0
        self.lists: list[int | None] = []  # the next number of each open list; None for plain marks
        self.options = _Options({})  # of the open select element

    def _end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.count["textarea"]:  # holds plain text only
            self.handle_data(self.get_starttag_text() or "")
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS and self.count["p"]:
            self._close({"p"}, BOXES)
        if tag in IMPLIED:
            closes, within = IMPLIED[tag]
            while self._close(closes, within):
                pass
        if tag == "br":
            self._break_line()
        elif tag in BLOCKS or tag == "textarea":
            self._show(tag)
        if self._stands_apart(tag):
            self.boxes[-1].words.append(" ")
        given = dict(attrs)
        if tag == "input" and not self.hidden and not _is_hidden(given) and (
                given.get("type") or "").lower() not in NOT_SHOWN:
            self.boxes[-1].words += [" ", given.get("value") or "", " "]
        if tag in NO_CONTENT:
            return
        hides = tag in INVISIBLE or any(self.count[x] and tag in INVISIBLE_IN[x] for x in INVISIBLE_IN)
        if tag == "select":
            self.options = _Options(given)
        if tag == "option" and self.count["select"]:
            self.options.found.append(([], given))  # a drop-down shows its chosen option even if that is hidden
        else:
            hides = hides or _is_hidden(given)
        self.open.append((tag, hides))
        self.count[tag] += 1
        self.hidden += hides
        if tag in ("ul", "ol"):
            start = given.get("start") or ""
            self.lists.append((int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1)
                              if tag == "ol" else None)
        if tag in BOXES:
            mark = "- "
            if tag == "li" and self.lists and self.lists[-1] is not None and not self.hidden:
                mark = f"{self.lists[-1]}. "
                self.lists[-1] += 1
            self.boxes.append(_Box(mark))
        if tag == "tr" and not self.hidden:
            self.boxes[-1].rows.append([])

    def _stands_apart(self, tag: str) -> bool:
        """Whether a drawing's label or a part of a formula has a place of its own."""
        return bool(self.count["svg"] and tag == "text" or self.count["math"] and (
            tag == "mtd" or self.open[-1][0] == "mfrac")) and not self.hidden

    def _show(self, tag: str) -> None:
        if not self.hidden:
            self.boxes[-1].end_line(tag in SPACED)

    def _break_line(self) -> None:
        """End the line; one without words leaves an empty line."""
        if not self.hidden:
            box = self.boxes[-1]
            box.end_line(spaced=not "".join(box.words).strip())

    def _close(self, tags: set[str], within: set[str]) -> bool:
        """End the innermost open element of ``tags`` unless one of ``within`` holds it; tell if one was ended."""
        if not any(self.count[tag] for tag in tags):
            return False
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                while len(self.open) > i:
                    self._end()
                return True
            if tag in within:
                return False
        return False

    def _end(self) -> None:
        tag, hides = self.open.pop()
        self.count[tag] -= 1
        if tag in BOXES:
            box = self.boxes.pop()
            if tag == "table":
                box.end_line()
            else:
                box.end()
            if not self.hidden:
                self._place(tag, box)
        elif tag in BLOCKS or tag == "textarea":
            self._show(tag)
        elif tag == "select" and not self.hidden:
            for text in self.options.shown():
                if self.options.listed:
                    self._show(tag)
                self.boxes[-1].words += [" ", text, " "]
            if self.options.listed:
                self._show(tag)
        elif self.open and self._stands_apart(tag):
            self.boxes[-1].words.append(" ")
        if tag in ("ul", "ol"):
            self.lists.pop()
        self.hidden -= hides

    def _place(self, tag: str, box: _Box) -> None:
        outer = self.boxes[-1]
        if tag in ("td", "th"):
            if not outer.rows:
                outer.rows.append([])
            outer.rows[-1].append(box.lines)
            return
        lines = box.lines
        if tag == "table":
            lines = lines + _aligned(box.rows)
        elif lines:
            indent = " " * len(box.mark) if len(self.lists) <= DEEPEST_INDENT else ""
            lines = [box.mark + lines[0], *(indent + x if x else x for x in lines[1:])]
        outer.end_line()
        outer.add(lines)
        outer.gap |= tag == "table"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_text = self.count["textarea"]
        self.handle_starttag(tag, attrs)
        if not is_text:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.count["textarea"] and tag != "textarea":
            self.handle_data(f"</{tag}>")
        elif tag == "br":
            self._break_line()
        elif tag not in NO_CONTENT:
            self._close({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        if self.hidden and BLANK.sub("", data):
            self._end_head()
        if self.hidden:
            return
        if self.count["select"]:
            if self.count["option"] and self.options.found:
                self.options.found[-1][0].append(data)
        elif self.count["textarea"]:
            first, *others = data.split("\n")
            self.boxes[-1].words.append(first)
            for line in others:
                self.boxes[-1].end_line()
                self.boxes[-1].words.append(line)
        elif self.count["pre"]:
            box = self.boxes[-1]
            first, *others = data.split("\n")
            box.words.append(first)
            for line in others:
                box.add(["".join(box.words).rstrip()])
                box.words = [line]
            box.as_written = True
        else:
            self.boxes[-1].words.append(data)

    def text(self) -> str:
        while self.open:
            self._end()
        self.boxes[0].end()
        return "\n".join(self.boxes[0].lines)


def _wrapped(cell: list[str]) -> list[str]:
    return [part for line in cell for part in (
        textwrap.wrap(line, CELL_WIDTH, break_long_words=False, break_on_hyphens=False) if len(line) > CELL_WIDTH
        else [line])]


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    rows = [[*map(_wrapped, row[:-1]), *row[-1:]] for row in rows]
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths[i:i + 1] = [min(CELL_WIDTH, max([*widths[i:i + 1], *map(len, cell)], default=0))]
    return [line for row in rows for parts in zip_longest(*row, fillvalue="") if (line := "  ".join(
        part.ljust(width) for part, width in zip(parts, widths, strict=False)).rstrip())]


def visible_text(html: str | None) -> str:
    """The text that a page shows; empty for null."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of each whole page; empty for null. An input column called as ``text`` is replaced."""
    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(visible_text).astype(object)

    return pages.withColumn(text, F.pandas_udf(extract, "string")(html))
