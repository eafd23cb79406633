"""Extracts the first table of each saved HTML page."""

from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from barwright.functions import ColumnOrName

_CELL_TAGS = ("td", "th")
_ROW_ENDING_TAGS = ("tr", "thead", "tbody", "tfoot")


class _TableEnded(Exception):
    """Raised to stop parsing once the first table is complete."""


class _FirstTableParser(HTMLParser):
    """Collects cell text by row. A new cell or row implicitly closes the previous one."""

    def __init__(self):
        super().__init__()
        self.rows: list[list[list[str]]] = []
        self._depth = 0
        self._row = self._cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._depth += 1
        elif self._depth == 1:
            if tag in _ROW_ENDING_TAGS:
                self._row = self._cell = None
            if self._row is None and tag in ("tr", *_CELL_TAGS):
                self._row = []
                self.rows.append(self._row)
            if tag in _CELL_TAGS:
                self._cell = []
                self._row.append(self._cell)

    def handle_endtag(self, tag):
        if self._depth > 1:
            self._depth -= tag == "table"
        elif tag == "table" and self._depth == 1:
            raise _TableEnded
        elif tag in _CELL_TAGS:
            self._cell = None
        elif tag in _ROW_ENDING_TAGS:
            self._row = self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def parse_marked_section(self, i, report=True):
        # Browsers treat "<![...>" as a comment; the base class raises on most such input.
        return self.parse_bogus_comment(i, report)


def parse_first_table(html: str | None) -> list[list[str | None]]:
    """Parse a page's first table into rows, with whitespace collapsed and empty cells as None."""
    parser = _FirstTableParser()
    with suppress(_TableEnded):
        parser.feed(html or "")
        parser.close()
    return [
        [" ".join("".join(cell).split()) or None for cell in row] for row in parser.rows
    ]


def extract_first_table(html: ColumnOrName) -> Column:
    """Extract the first table from an HTML column as an array of rows of cell text."""

    @arrow_udf("array<array<string>>")
    def parse_tables(pages: pa.Array) -> pa.Array:
        tables = [parse_first_table(page.as_py()) for page in pages]
        return pa.array(tables, pa.list_(pa.list_(pa.string())))

    # Nondeterministic so the optimizer does not inline the UDF into filters and parse pages twice.
    return parse_tables.asNondeterministic()(make_valid_utf8(html))
