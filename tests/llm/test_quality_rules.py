from collections import Counter

import pytest

from pricewire.llm import quality_rules
from tests.llm.rows import by_repr, odd_texts, prose, table, words


def base(text):
    found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    inside = {i + d for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for d in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = quality_rules.with_quality(docs).select("doc_id", "quality.*").collect()
    assert by_repr(r[:7] for r in found) == by_repr((r.doc_id, *base(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in found)


def test_odd_rows(spark):
    extra = [(50, "same words here again " * 40), (51, "a b c a b c"), (52, "x\nx\n\n \n \nX\nx"), (53, "a b c d a b c " * 9)]
    rows = [*odd_texts(), *extra]
    found = quality_rules.with_quality(table(spark, rows)).select("doc_id", "quality.*").collect()
    assert by_repr(r[:7] for r in found) == by_repr((i, *base(t)) for i, t in rows)
    assert quality_rules.with_quality(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "line, bad",
    [
        ("A plain sentence, with its marks.", False),
        ("", False),
        ("Home | News | Sport | Contact", True),
        ("Home > Electronics > Cameras and lenses > Tripods", True),
        ("### *** $$$", True),
        ("All rights reserved", True),
        ("no marks at all " * 6, True),
        ("Short heading", False),
    ],
)
def test_lines(spark, line, bad):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(quality_rules.bad_line(rows.line)).first()[0] is bad


def test_cleaned_documents_lose_bad_lines(spark):
    good = prose(1, 200)
    mostly_bad = prose(2, 60) + "\n" + "Home | News | Sport | Contact\n" * 200
    docs = table(spark, [(1, good + "\nClick here\nEnd of it."), (2, None), (3, "short"), (4, mostly_bad), (5, good)])
    kept = quality_rules.cleaned_documents(docs)
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows.keys() == {1, 5}
    assert rows[1].text == good + "\nEnd of it." and rows[1].n_chars == len(rows[1].text)
    assert rows[1].quality == "q" and rows[5].text == good
