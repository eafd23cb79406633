"""Tests for parsing the first HTML table on a page. The malformed markup is synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright import schemas
from barwright.operators.constituents import extract_table_cells
from barwright.sources.html_tables import parse_first_table
from tests.builders import RUN_AT, make_df, rows


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        ("<p>no table</p><tr><td>stray</td></tr></table>", []),
        ("<table></table><table><tr><td>second</table>", []),
        (
            "<!-- <table><tr><td>draft</table> --><table><tr><td>a<!-- b -->c</table>",
            [["ac"]],
        ),
        ("<script>'<table><tr><td>code'</script><table><tr><td>a</table>", [["a"]]),
        ("<TABLE><TR><TH>a<TH>b<TR><TD>c</TABLE>", [["a", "b"], ["c"]]),
        ("<table><thead><th>a</thead>x<tbody><td>b</td>y</table>", [["a"], ["b"]]),
        ("<table><caption>title</caption><tr><td>never closed", [["never closed"]]),
        (
            "<table title='1 > 0'><tr><td colspan=2><a href='>'>a</a>[1]</table>",
            [["a[1]"]],
        ),
        (
            "<table><tr><td> a&nbsp;\n b <td>&nbsp;<td>&lt;b&gt;&#233;",
            [["a b", None, "<b>é"]],
        ),
        (
            "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>",
            [["abcd", "e"]],
        ),
        ("<table><tr><td>a</tr><tr></tr><tr><td>b</table>", [["a"], [], ["b"]]),
        ("<![oops]><table><tr><td>a<![ b ]>c</table>", [["ac"]]),
    ],
)
def test_parse_first_table(html, expected):
    assert parse_first_table(html) == expected


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.lists(st.text("ab<>&\"'é商 \n\xa0", max_size=8))), st.booleans())
def test_rendered_table_round_trips(table, end_tags):
    cell_end, row_end = ("</td>", "</tr>") if end_tags else ("", "")
    markup = "".join(
        "<tr>" + "".join(f"<td>{escape(cell)}{cell_end}" for cell in row) + row_end
        for row in table
    )
    expected = [[" ".join(cell.split()) or None for cell in row] for row in table]
    assert parse_first_table(f"<table>{markup}</table>") == expected


def test_large_page_is_parsed_without_truncation():
    html = (
        "<p>"
        + "filler " * 50_000
        + "<table>"
        + "".join(f"<tr><td>{n}" for n in range(20_000))
    )
    assert parse_first_table(html)[-1] == ["19999"]


def test_cells_align_with_headers():
    html = (
        "<table><tr><th>Symbol<th>A b-c<tr><td>short<tr><td>1<td>2<td>surplus</table>"
    )
    pages = make_df(
        schemas.CONSTITUENT_PAGES,
        [(1, "L", RUN_AT, 404, html), (2, "L", RUN_AT, 200, None)],
    )
    assert rows(extract_table_cells(pages)) == [
        (1, 1, 1, "Symbol", "Ticker", "short"),
        (1, 1, 2, "A b-c", "A_b_c", None),
        (1, 2, 1, "Symbol", "Ticker", "1"),
        (1, 2, 2, "A b-c", "A_b_c", "2"),
    ]


def test_invalid_utf8_does_not_fail_job():
    latin1_body = "<table><tr><th>Name<tr><td>Café</table>".encode("latin-1")
    pages = make_df("page_id bigint, body binary", [(1, latin1_body)])
    cells = extract_table_cells(pages.selectExpr("page_id", "string(body) AS html"))
    assert rows(cells, "cell_text") == [("Caf\N{REPLACEMENT CHARACTER}",)]
