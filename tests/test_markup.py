"""HTML grids and links on hand-written pages, and against the standard parser."""

from __future__ import annotations

import os

import pytest

from munitab.functions.markup import first_table_grid, link_hrefs
from munitab.operators.markup import has_table
from tests import stdlib_html

# A made-up portal response for the tests.
PAGE = """<table>
  <tr><td></td><td colspan="2">2020</td></tr>
  <tr><td></td><td>Enero</td><td>Febrero</td></tr>
  <tr><td>Incivilidades</td><td>9</td><td>4</td></tr>
  <tr><td>Ri&ntilde;a p&uacute;blica</td><td> 9 </td><td>4</td></tr>
  <tr><td>Hurtos</td><td>0</td><td>-</td></tr>
</table>"""

CASES = {
    "plain": (PAGE, 5),
    "second table ignored": (PAGE + "<table><tr><td>x</td></tr></table>", 5),
    "th header row dropped": (PAGE.replace("<table>", "<table><tr><th>a</th><th>b</th><th>c</th></tr>"), 5),
    "comment and script": ("<!-- <table><tr><td>no</td></tr></table> --><script>'<table>'</script>" + PAGE, 5),
    "upper case tags": (PAGE.upper(), 5),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_grid_cases(name):
    html, n_rows = CASES[name]
    grid = first_table_grid(html)
    assert len(grid) == n_rows
    assert grid == stdlib_html.first_table_grid(html)


def test_grid_values():
    grid = first_table_grid(PAGE)
    assert grid[0] == ["", "2020", "2020"]
    assert grid[3] == ["Riña pública", "9", "4"]
    assert grid[4] == ["Hurtos", "0", "-"]


def test_rowspan_colspan_padding_and_nbsp():
    html = ("<table><tr><td rowspan=3>A</td><td colspan=2>b</td></tr>"
            "<tr><td>&nbsp;c </td></tr><tr></tr><tr><td>d</td><td>e</td><td>f</td><td>g</td></tr></table>")
    assert first_table_grid(html) == [["A", "b", "b", None], ["A", "c", None, None],
                                      ["A", None, None, None], ["d", "e", "f", "g"]]


def test_no_table():
    assert first_table_grid("<p>Servicio no disponible</p>") == []
    assert first_table_grid("") == []
    assert first_table_grid(None) == []


def test_links():
    html = ('<a href="/x?a=1&amp;b=2">x</a><!-- <a href="c"> --><A HREF=y>y</A><a>none</a>'
            '<a href>empty</a><script>"<a href=z>"</script><a name="n" href=" sp ">s</a>')
    assert link_hrefs(html) == ["/x?a=1&b=2", "y", "", " sp "]
    assert link_hrefs(html) == stdlib_html.link_hrefs(html)


@pytest.mark.parametrize("html, hrefs", [
    ("<a href=it's>x</a>", ["it's"]),
    ('<a title=5" href="q">x</a>', ["q"]),
    ('<a href="?a=1&region=13&amp;b=2">x</a>', ["?a=1&region=13&b=2"]),
    ('<a href="?x&copy=1&#38;y&lt">x</a>', ["?x&copy=1&y<"]),
    ('<p title="<a href=no>"><a href = \'a>b\'>x</a>', ["a>b"]),
])
def test_links_with_odd_attributes(html, hrefs):
    assert link_hrefs(html) == hrefs


def test_quote_inside_a_value_hides_no_cell():
    assert first_table_grid('<!-- --><table><tr><td title=5">a</td><td>b</td></tr></table>') == [["a", "b"]]


def test_header_row_counts_for_the_width():
    html = "<table><tr><th>1</th><th>2</th><th>3</th></tr><tr><td>a</td></tr></table>"
    assert first_table_grid(html) == [["a", None, None]]


def test_table_detection_in_spark(spark):
    pages = {
        "<table>": True, "<TABLE class=a>": True, "<tablet>": False,
        "<style>/* <table> */</style>": False, "<script>'<table>'</script>": False,
        "<!-- <table> -->": False, '<p title="<table>">': False,
        '<p title=5"><table>': True, "<style></style><table>": True,
    }
    rows = spark.createDataFrame([(h,) for h in pages], "html string").select("html", has_table("html")).collect()
    assert dict(map(tuple, rows)) == pages


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_every_landed_page_matches_standard_parser(request, tables):
    import duckdb

    d = request.getfixturevalue(tables)
    crime = duckdb.sql(f"SELECT html FROM '{os.path.join(d, 'crime_pages.parquet')}'"
                       " WHERE html IS NOT NULL").fetchall()
    for (h,) in crime:
        assert first_table_grid(h) == stdlib_html.first_table_grid(h)
    portal = duckdb.sql(f"SELECT html FROM '{os.path.join(d, 'portal_pages.parquet')}'"
                        " WHERE html IS NOT NULL").fetchall()
    for (h,) in portal:
        assert link_hrefs(h) == stdlib_html.link_hrefs(h)


@pytest.mark.parametrize("html", [
    "<!-- <table><tr><td>no</td></tr></table> --><table><tr><td>y<!-- x --></td></tr></table>",
    '<script>"<!--"</script><table><tr><td>a</td></tr></table><!-- -->',
    "<!-- <script> --><table><tr><td>b</td></tr></table><script>x</script>",
    '<SCRIPT type="a>b">"<table>"</script><table><tr><td>c</td></tr></table>',
    "<script>open <table><tr><td>no</td></tr></table>",
    "<!-- open <table><tr><td>no</td></tr></table>",
    '<p title="<td>">x</p><table><tr><td>z</td></tr></table>',
    "<title>a<b</title><table><tr><td>x</td></tr></table>",
    "<table><tr><td rowspan=2/>a<td>b<tr><td>c</table>",
    '<table><tr><td/>z<td class="a"/>q</td></tr>',
    "<table><tr><td>a</tbody>b</td></tr></table>",
    "<table><tr><td>a</td></tr> junk <td>b</td></table>",
    "<table><td>x</td><tr><td>y</td></tr></table>",
])
def test_hidden_and_broken_markup_matches_standard_parser(html):
    assert first_table_grid(html) == stdlib_html.first_table_grid(html)
