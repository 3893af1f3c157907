"""Total returns, companions and market moves against plain restatements on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from pricewire import jobs
from pricewire.operators import candidates, companions, returns
from pricewire.sources.storage import read_latest
from pricewire.session import work_path

D = dt.date


def page(page_id, symbol, rows):
    """A stored history page with the given (date, cells after it) rows."""
    cells = "".join(f"<tr><td>{d:%b} {d.day}, {d.year}</td>" + "".join(f"<td>{c}</td>" for c in cs) + "</tr>" for d, cs in rows)
    return page_id, symbol, 200, f'<table class="history"><tr><th>Date</th></tr>{cells}</table>'


def quote(close):
    return ["1", "1", "1", f"{close:,}", "1", "10"]


def pages_of(spark, pages):
    return spark.createDataFrame(pages, "page_id bigint, symbol string, http_status int, html string")


def history(spark, pages):
    days = returns.closes_and_dividends(pages_of(spark, pages))
    return {(r["symbol"], r["date"]): (r["close"], r["dividend"], r["total_return"]) for r in returns.total_returns(days).collect()}


def test_dividends_count_on_the_next_priced_day(spark):
    def j(day):
        return D(2024, 1, day)

    pages = [
        page(1, "A", [
            (j(12), ["9 Dividend"]), (j(10), quote(1200.0)), (j(8), ["0.50 DIVIDEND"]), (j(7), ["1,0.5 dividend"]), (j(6), quote(0)),
            (j(5), quote(1000.0)), (j(5), ["10 Dividend"]), (j(4), ["2:1 Split"]), (j(3), quote(800.0)), (j(3), ["5 Dividend"]), (j(1), ["7 Dividend"]),
        ]),
        page(2, "A", [(j(8), ["0.70 Dividend"]), (j(8), ["0.90 Dividend"])]),
        page(3, "B", [(j(5), quote(3.0)), (j(4), quote(2.0))]),
        page(4, "C", [(j(5), ["1 Dividend"])]),
    ]
    got = history(spark, pages)
    assert got == history(spark, pages[::-1])
    first = (1000 + 10) / 800
    assert got.keys() == {("A", j(3)), ("A", j(5)), ("A", j(10)), ("B", j(4)), ("B", j(5))}
    assert got["A", j(3)] == (800.0, 0.0, 1.0)
    assert got["A", j(5)] == (1000.0, 10.0, pytest.approx(first))
    # The newest page's earliest row wins on the 8th; '1,0.5' is 10.5 without its comma.
    assert got["A", j(10)] == (1200.0, pytest.approx(11.2), pytest.approx(first * (1200 + 11.2) / 1000))
    assert got["B", j(5)] == (3.0, 0.0, 1.5)


def test_total_return_of_stored_pages(spark, sf001):
    rows = jobs.total_return_history(spark, sf001).orderBy("symbol", "date").collect()
    paid = {(r["symbol"], r["date"]): r["dividend"] for r in read_latest(spark, work_path(spark, "tables", "dividends")).collect()}
    assert rows and paid
    last = None
    for r in rows:
        if last is None or last["symbol"] != r["symbol"]:
            assert (r["dividend"], r["total_return"]) == (0.0, 1.0)
        else:
            due = sum(v for (s, d), v in paid.items() if s == r["symbol"] and last["date"] < d <= r["date"])
            assert r["dividend"] == pytest.approx(due)
            assert r["total_return"] == pytest.approx(last["total_return"] * (r["close"] + due) / last["close"])
        last = r


def panel(spark, closes):
    return spark.createDataFrame([(s, d, c) for (s, d), c in closes.items()], "symbol string, trade_date date, close double")


def test_companions_equal_pairing_day_by_day(spark, monkeypatch):
    monkeypatch.setattr(companions, "BLOCK", 3)
    pick = random.Random(2)
    kinds = {f"S{i}": "stock" for i in range(8)} | {f"C{i}": "commodity" for i in range(5)} | {"^I": "index"}
    days = [D(2024, 1, 1) + dt.timedelta(i) for i in range(60)]
    closes = {(s, d): round(50 + 20 * pick.random(), 2) for s in kinds for d in days if pick.random() < 0.8}
    closes |= {("S0", d): 7.0 for d in days} | {("C0", d): 3.3 * 2**i for i, d in enumerate(days[:30])}
    closes |= {("S1", d): None for d in days[3:]} | {("S2", days[4]): -1.0}
    moves = {}
    for s in kinds:
        have = sorted(d for t, d in closes if t == s and (closes[s, d] or 0) > 0)
        moves[s] = {b: (a, closes[s, b] / closes[s, a] - 1) for a, b in zip(have, have[1:])}
    want = {}
    for s in (k for k in kinds if kinds[k] == "stock"):
        for c in (k for k in kinds if kinds[k] == "commodity"):
            pairs = [(m, moves[c][before][1]) for before, m in moves[s].values() if before in moves[c]]
            if pairs:
                x, y = np.array(pairs).T
                changes = len(pairs) > 1 and min(np.ptp(x), np.ptp(y)) > 1e-12
                want[s, c] = len(pairs), np.corrcoef(x, y)[0, 1] if changes else None
    instruments = spark.createDataFrame(list(kinds.items()), "symbol string, kind string")
    for factor in (1.0, 0.37):
        scaled = {k: v and v * factor for k, v in closes.items()}
        got = {(r["stock"], r["commodity"]): (r["n"], r["corr"]) for r in companions.companion_instruments(panel(spark, scaled), instruments).collect()}
        assert got.keys() == want.keys()
        for k, (n, corr) in want.items():
            assert got[k] == (n, corr if corr is None else pytest.approx(corr, abs=1e-9)), k
    assert companions.companion_instruments(panel(spark, {("S0", days[0]): 1.0}), instruments).collect() == []


def test_market_moves_cover_the_days_between_closes(spark):
    closes = {("A", D(2024, 1, 5)): 10.0, ("A", D(2024, 1, 8)): 11.0, ("A", D(2024, 1, 9)): 0.0, ("B", D(2024, 1, 7)): 4.0, ("B", D(2024, 1, 8)): 2.0}
    got = {r["day"].day: r["move"] for r in candidates.market_moves(panel(spark, closes)).collect()}
    assert got == {5: pytest.approx(0.1), 6: pytest.approx(0.1), 7: pytest.approx(0.3)}


def test_candidates_with_words_that_never_change(spark):
    articles = [(i, "en", f"2024-01-0{1 + i % 3}T", f"always {'rare ' if i == 1 else ''}War", None, "x") for i in range(6)]
    table = spark.createDataFrame(articles + articles[:2], "article_id bigint, lang string, published_at string, title string, description string, url string")
    watch = spark.createDataFrame([("war", "de"), ("always rare", "en")], "keyword string, lang string")
    closes = {("A", D(2024, 1, d)): c for d, c in ((1, 1.0), (2, 2.0), (3, 2.5), (4, 5.0))}
    got = {r["word"]: (r["articles"], r["corr"]) for r in candidates.watch_list_candidates(table, watch, panel(spark, closes)).collect()}
    assert got == {"always": (6, None), "rare": (1, pytest.approx(np.corrcoef([0, 0.5, 0], [1.0, 0.25, 1.0])[0, 1]))}
