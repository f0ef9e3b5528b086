"""Visible text of web pages, laid out as a reader sees it.

A small tree builder closes the elements that HTML leaves open, skips what a browser does not show, and
writes blocks on their own lines, list items with their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from cartonwise.llm.arrays import add_text_columns

#: Elements whose text a browser does not render.
UNSEEN = {"audio", "canvas", "datalist", "head", "iframe", "noembed", "noframes", "noscript", "object", "script", "style", "svg", "template", "title", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks that a blank line sets apart, and blocks that only start a new line.
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
LINED = {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form", "header",
         "hgroup", "html", "legend", "li", "main", "menu", "nav", "option", "search", "section", "summary", "tbody", "tfoot", "thead", "tr"}
#: An opening tag closes these elements, unless one of the second set lies between.
IMPLIED = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "option": ({"option"}, {"datalist", "select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"caption", "td", "th", "tr"}, {"table"}),
    "tbody": ({"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}, {"table"}),
    "tfoot": ({"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}, {"table"}),
    "body": ({"head"}, set()),
}
#: Elements that may stand in a head; any other one, and text, begins the body.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible|initial)\b", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\f\r]+")


class _Flow:
    """Text written so far, and the break that is due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.due, self.space = 0, False

    def line_break(self, lines: int) -> None:
        self.due, self.space = max(self.due, lines), False

    def write(self, text: str, as_is: bool = False) -> None:
        if not as_is:
            words = SPACES.sub(" ", text)
            self.space |= words.startswith(" ")
            text, trailing = words.strip(" "), words.endswith(" ")
        if not text:
            return
        if self.parts:
            self.parts.append("\n" * self.due if self.due else " " * (self.space and not as_is))
        self.parts.append(text)
        self.due, self.space = 0, not as_is and trailing

    def text(self) -> str:
        return "".join(self.parts)


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # element, whether it is not displayed, visibility around it
        self.hidden = self.preserved = 0
        self.visible = True  # passed on to inner elements, which may change it, unlike not being displayed
        self.flows = [_Flow()]
        self.lists: list[int | None] = []  # number of the last item, or None for bullets
        self.tables: list[list[list[str]]] = []

    def _end_head(self) -> None:
        """Close a head that is open with nothing open inside it."""
        if self.open and self.open[-1][0] == "head":
            self._close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in IMPLIED:
            self._close_to(*IMPLIED[tag])
        elif tag in SPACED or tag in LINED:
            self._close_to({"p"}, {"button", "caption", "table", "td", "th"})
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                flow = self.flows[-1]
                flow.line_break(flow.due + 1 if tag == "br" else 1)
            return
        attributes = dict(attrs)
        style = attributes.get("style") or ""
        unseen = tag in UNSEEN or "hidden" in attributes or bool(NOT_DISPLAYED.search(style))
        self.open.append((tag, unseen, self.visible))
        if set_here := VISIBILITY.findall(style):
            self.visible = set_here[-1].lower() in ("visible", "initial")
        self.hidden += unseen
        if self.hidden:
            return
        self.preserved += tag == "pre"
        if tag in ("td", "th"):
            self.flows.append(_Flow())
            return
        self._break(tag)
        if tag in ("ol", "ul", "menu"):
            start = attributes.get("start") or ""
            self.lists.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) - 1 if tag == "ol" else None)
        elif tag == "li":
            mark = "-"
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}."
            if self.visible:
                self.flows[-1].write("  " * max(len(self.lists) - 1, 0) + mark, as_is=True)
                self.flows[-1].space = True
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])

    def _break(self, tag: str) -> None:
        if tag in SPACED:
            self.flows[-1].line_break(1 if tag in ("ol", "ul") and self.lists else 2)
        elif tag in LINED:
            self.flows[-1].line_break(1)

    def _close_to(self, wanted: set[str], fence: set[str]) -> None:
        """Close the outermost wanted element above the fence, and all inside it."""
        last = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in fence:
                break
            if self.open[at][0] in wanted:
                last = at
        while last is not None and len(self.open) > last:
            self._close()

    def handle_endtag(self, tag: str) -> None:
        fence = {"table"} if tag in ("td", "th", "tr", "tbody", "tfoot", "thead") else {"td", "th"} - {tag} if tag != "table" else set()
        if tag == "p" and not any(t == "p" for t, *_ in self.open):
            if not self.hidden:
                self._break(tag)
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._close()
                return
            if self.open[at][0] in fence:
                return

    def _close(self) -> None:
        tag, unseen, self.visible = self.open.pop()
        was_hidden = self.hidden > 0
        self.hidden -= unseen
        if was_hidden:
            return
        self.preserved -= tag == "pre"
        if tag in ("td", "th"):
            text = self.flows.pop().text()
            if self.tables:
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append(text)
            else:
                self.flows[-1].write(text + " ")
            return
        if tag == "table":
            self._write_table(self.tables.pop())
        elif tag in ("ol", "ul", "menu"):
            self.lists.pop()
        self._break(tag)

    def _write_table(self, rows: list[list[str]]) -> None:
        """Rows in aligned columns; where a cell has several lines, the row's cells stand below each other."""
        rows = [[c if "\n" in c else SPACES.sub(" ", c) for c in row] for row in rows if any(row)]
        short = [row for row in rows if not any("\n" in c for c in row)]
        widths = [max(len(row[k]) for row in short if k < len(row)) for k in range(max(map(len, short), default=0))]
        for row in rows:
            self.flows[-1].line_break(1)
            if any("\n" in c for c in row):
                for cell in filter(None, row):
                    self.flows[-1].write(cell, as_is=True)
                    self.flows[-1].line_break(1)
                continue
            self.flows[-1].write("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() or " ", as_is=True)

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self._end_head()
        if not self.hidden and self.visible:
            self.flows[-1].write(data, as_is=self.preserved > 0)

    def rendered(self) -> str:
        self.close()
        while self.open:
            self._close()
        return self.flows[0].text()


def visible_text(html: str) -> str:
    """The visible text of one page; markup that is cut off or wrongly nested is read as far as it goes."""
    page = _Page()
    page.feed(html)
    return page.rendered()


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the HTML column.

    A null page gives a null text, an empty one an empty text. Repeated rows get the same text each; a
    column of the input that is named ``text`` is replaced.
    """

    def work(sources: pa.Array) -> list:
        return [pa.array([None if s is None else visible_text(s) for s in sources.to_pylist()], pa.string())]

    return add_text_columns(pages, html_col, "text string", work, keep_text=False)
