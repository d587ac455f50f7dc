"""Extract the tables from an HTML document.

Only tag names and text are needed, so the document is tokenized with a single regular expression.
This is several times faster than ``html.parser``, which matters because this step processes every
byte of every report.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = (
    r"""(?: [^>=/]++ | =\s*+(?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) | /(?!>) )*+"""
)
# The remainder of a start tag that contains no angle brackets and is not self-closing.
_PLAIN_END = r"""
    (?: > | \s (?: [^<>=/]++ | ="[^<>"]*+" | ='[^<>']*+' | =[^\s<>"']++(?=[\s>]) )*+ > )
"""
_PLAIN_TAG = re.compile("<[^>]*+>")
_TOKEN = re.compile(
    rf"""
    (?P<text>[^<]*+)
    (?:
        <(?P<cell>t[dh]) {_PLAIN_END} (?P<cell_text>[^<]*+) </(?P=cell)>
      | <tr {_PLAIN_END} (?P<row> [^<]*+ (?:
            (?: <td {_PLAIN_END} [^<]*+ </td> [^<]*+ )++
          | (?: <th {_PLAIN_END} [^<]*+ </th> [^<]*+ )++ (?P<of_headers>)
        )) </tr>
      | <!-- .*? (?:-->|\Z)
      | <(?P<hidden>script|style) (?=[\s/>]) {_ATTRIBUTES} > .*? (?:</\s*(?P=hidden)\s*>|\Z)
      | <(?P<end>/?) (?P<tag>[a-z][^\s/>]*+) {_ATTRIBUTES} (?: (?P<close>/?>) | \Z )
      | <[!?/] [^>]*+ >?
      | (?P<bracket><)
      | \Z
    )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Row(NamedTuple):
    """A row's offsets in the document text and the index ranges of its cells."""

    start: int
    end: int
    th: range
    td: range


class Document:
    """A document's text, with its tables, rows and cells stored as ranges in document order.

    Rows and cells are collected at any depth, so those of a nested table also belong to the outer
    table. Elements are never closed implicitly, and unmatched end tags are ignored. Comments,
    scripts, styles and a tag truncated by the end of the file are skipped.

    An unclosed element contains everything after it, so the total size of the element texts can be
    cubic in the document length. Cells with nested markup are therefore stored as ranges, and their
    text is extracted lazily.
    """

    def __init__(self, html: str) -> None:
        self._found: dict[str, list] = {"table": [], "tr": [], "th": [], "td": []}
        self._open: list[tuple] = []
        self._open_counts: Counter[str] = Counter()
        self._has_cell_ranges = False
        self.text = "".join(self._scan(html))
        while self._open:
            self._close_innermost(len(self.text))

    def tables(self) -> Iterator[list[Row]]:
        """Yield the rows of each table."""
        return (self._found["tr"][start:end] for start, end in self._found["table"])

    def cells(self, tag: str, indices: range) -> list[str]:
        """Return the stripped text of the ``th`` or ``td`` cells at the given indices."""
        cells = self._found[tag][indices.start : indices.stop]
        if not self._has_cell_ranges:
            return cells
        return [
            self.text[cell].strip() if type(cell) is slice else cell for cell in cells
        ]

    def whole_row(self, row: Row) -> tuple[list[str], list[str], str]:
        """Return a row's ``th`` texts, ``td`` texts and whitespace-normalized full text."""
        row_text = " ".join(self.text[row.start : row.end].split())
        return self.cells("th", row.th), self.cells("td", row.td), row_text

    def _scan(self, html: str) -> list[str]:
        texts, offset = [], 0
        for token in _TOKEN.finditer(html):
            text, cell, cell_text, row, header_flag, _, end, tag, close, bracket = (
                token.groups()
            )
            if text or bracket:
                texts.append(unescape(text) + (bracket or ""))
                offset += len(texts[-1])
            # Fast path: a text-only cell, or an entire row of them, is matched as a single token.
            if row:
                texts.append(
                    self._plain_row(row, "td" if header_flag is None else "th", offset)
                )
                offset += len(texts[-1])
            elif cell:
                texts.append(cell_text := unescape(cell_text))
                offset += len(cell_text)
                self._found[cell.lower()].append(cell_text.strip())
            elif close and (tag := tag.lower()) not in _VOID_ELEMENTS:
                if not end:
                    self._start(tag, offset)
                if end or close == "/>":
                    self._end(tag, offset)
        return texts

    def _plain_row(self, content: str, tag: str, start: int) -> str:
        """Record a row whose only elements are closed ``tag`` cells, and return its text."""
        texts, elements = _PLAIN_TAG.split(content), self._found
        if "&" in content:
            texts = [unescape(text) if "&" in text else text for text in texts]
        th = elements["th"]
        td = elements["td"]
        text = "".join(texts)
        th_idx, td_idx = len(th), len(td)
        elements[tag].extend(map(str.strip, texts[1::2]))
        cell_ranges = range(th_idx, len(th)), range(td_idx, len(td))
        elements["tr"].append(Row(start, start + len(text), *cell_ranges))
        return text

    def _start(self, tag: str, offset: int) -> None:
        self._open.append((tag, offset, *map(len, self._found.values())))
        self._open_counts[tag] += 1
        if tag in self._found:
            self._found[tag].append(None)

    def _end(self, tag: str, offset: int) -> None:
        """Close the innermost open ``tag``, if any, and all elements still open inside it."""
        if self._open_counts[tag]:
            while self._close_innermost(offset) != tag:
                pass

    def _close_innermost(self, end: int) -> str:
        tag, start, table_idx, tr_idx, th_idx, td_idx = self._open.pop()
        self._open_counts[tag] -= 1
        elements = self._found
        if tag == "tr":
            cell_ranges = range(th_idx, len(elements["th"])), range(
                td_idx, len(elements["td"])
            )
            elements["tr"][tr_idx] = Row(start, end, *cell_ranges)
        elif tag == "table":
            elements["table"][table_idx] = (tr_idx, len(elements["tr"]))
        elif tag in elements:
            elements[tag][th_idx if tag == "th" else td_idx] = slice(start, end)
            self._has_cell_ranges = True
        return tag
