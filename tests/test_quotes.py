"""Quote page parsing on hand-built pages (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from pricewire.functions.columns import clean_text
from pricewire.operators import quotes
from pricewire.plans.inputs import default_params

HEAD = "<tr><th>Date</th><th>Open</th><th>High</th><th>Low</th><th>Close</th><th>Adj Close</th><th>Volume</th></tr>"


def row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def page(*rows, summary=False):
    pre = '<table class="summary"><tr><td>Mar 1, 2024</td><td>1</td></tr></table>' if summary else ""
    return f"<html><body>{pre}<table class=\"history\"><thead>{HEAD}</thead><tbody>{''.join(rows)}</tbody></table></body></html>"


def pages_df(spark, items):
    return spark.createDataFrame(items, "page_id bigint, symbol string, url string, fetched_at timestamp, http_status int, html string")


AS_OF = dt.datetime(2024, 3, 31)
NOW = dt.datetime(2024, 3, 31, 12)


def test_cells_and_header(spark):
    html = page(row("Mar 28, 2024", "1,001.50", "1,010.00", "990.00", "<span>1,005.25</span>", "1,005.25", "12,345"), summary=True)
    df = pages_df(spark, [(1, "AAA", "u", NOW, 200, html), (2, "AAA", "u", NOW, 503, "")])
    got = sorted(quotes.quote_table_cells(df).collect())
    assert got[0]["row_pos"] == 0 and got[0]["cells"] == []
    assert got[1]["cells"] == ["Mar 28, 2024", "1,001.50", "1,010.00", "990.00", "1,005.25", "1,005.25", "12,345"]
    assert len(got) == 2


def test_stock_ingest_rules(spark):
    html = page(
        row("Mar 28, 2024", "10", "12", "9", "11", "11", "1,000"),
        row("Mar&nbsp;27,\n 2024", "10", "12", "9", "10.5", "10.5", "-"),
        '<tr><td colspan="7">Dividend 0.5</td></tr>',
        row("Mar 26, 2024", "10", "12", "9", "10", "10", "5,000,000,000"),
        row("Feb 30, 2024", "10", "12", "9", "10", "10", "1"),
        row("Feb 01, 2024", "10", "12", "9", "10", "10", "1"),
        row("Mar 25, 2024", "10", "12", "9", "99", "99", "1"),
    )
    older = page(row("Mar 28, 2024", "1", "1", "1", "7", "7", "1"))
    df = pages_df(spark, [(5, "AAA", "u", NOW, 200, html), (3, "AAA", "u", NOW, 200, older)])
    q, rej = quotes.stock_history_ingest(df, AS_OF, 30), quotes.quote_rejects(df, AS_OF, 30)
    got = {r["date"]: r for r in q.collect()}
    assert set(got) == {dt.date(2024, 3, 28), dt.date(2024, 3, 26)}
    assert got[dt.date(2024, 3, 28)]["close"] == 11.0
    assert got[dt.date(2024, 3, 26)]["volume"] == 5_000_000_000
    assert got[dt.date(2024, 3, 28)]["mean_7"] is None
    reasons = {(r["row_pos"], r["reason"]) for r in rej.collect()}
    assert reasons == {(2, "number")}
    closes = {(r["date"], r["close"]) for r in quotes.close_history_ingest(df, AS_OF, 30).collect()}
    assert (dt.date(2024, 3, 27), 10.5) in closes
    assert dt.date(2024, 3, 25) not in {d for d, _ in closes}


def test_boundary_day_only_at_midnight(spark):
    html = page(row("Mar 1, 2024", "1", "1", "1", "1", "1", "1"))
    df = pages_df(spark, [(1, "AAA", "u", NOW, 200, html)])
    assert quotes.stock_history_ingest(df, dt.datetime(2024, 3, 31), 30).count() == 1
    assert quotes.stock_history_ingest(df, dt.datetime(2024, 3, 31, 0, 0, 1), 30).count() == 0


def test_conflicts_and_fetch_report(spark):
    a = page(row("Mar 28, 2024", "1", "2", "1", "1.5", "1.5", "1"))
    b = page(row("Mar 28, 2024", "1", "2", "1", "1.6", "1.6", "1"))
    df = pages_df(spark, [(1, "AAA", "u", NOW, 200, a), (2, "AAA", "u", NOW, 200, b), (3, "AAA", "u", NOW, 429, ""), (4, "AAA", "u", NOW, 200, "<html>consent</html>")])
    c = quotes.quote_page_conflicts(df).collect()
    assert [(r["n_pages"], r["min_close"], r["max_close"]) for r in c] == [(2, 1.5, 1.6)]
    rep = quotes.page_fetch_report(df).collect()[0]
    assert (rep["pages"], rep["failed"], rep["no_table"], rep["quotes"]) == (4, 1, 1, 1)


def test_character_references_are_decoded_once(spark):
    texts = {
        "it&#8217;s &euro;5&nbsp;&amp;&#x41;": "it’s €5 &A", "&amp;lt; &lt;b&gt;": "&lt; <b>", "&nosuch; &#0; & &;": "&nosuch; &#0; & &;",
        "&#38;gt;&gt;&#128512;": "&gt;>😀", "&Eacute;t&eacute;": "Été", "plain": "plain", "": "",
    }
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "c string")
    got = {r[0]: r[1] for r in rows.select("c", clean_text(F.col("c"))).collect()}
    assert got == texts | {None: None}


def test_default_instruments_are_of_their_own_kind(spark):
    pages = spark.createDataFrame([("G=F", 200, dt.datetime(2024, 3, 1, 12))] * 3, "symbol string, http_status int, fetched_at timestamp")
    listed = spark.createDataFrame([("B", "stock"), ("A", "stock"), ("G=F", "commodity"), ("^I", "index")], "symbol string, kind string")
    p = default_params(pages, listed)
    assert (p.stock, p.gold, p.as_of.date()) == ("A", "G=F", dt.date(2024, 3, 2))
