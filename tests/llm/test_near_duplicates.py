import random

from pricewire.llm import near_duplicates
from pricewire.llm.components import connected_components
from tests.llm.rows import by_repr, components, fingerprint, odd_texts, stored, table


def signed(f):
    return f - (1 << 64) if f >> 63 else f


def test_groups_equal_comparing_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    prints = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = components(prints, 4)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert by_repr(found) == by_repr((i, f"{f:016x}", group[i]) for i, f in prints)
    assert len(set(group.values())) < len(group)


def test_odd_rows(spark):
    texts = odd_texts()
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint) for r in found) == sorted(
        (repr(i), f"{fingerprint(t):016x}") for i, t in texts
    )
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {0}


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).collect() == []


def test_links_connect_all_close_fingerprints_of_crowded_postings(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    pick = random.Random(5)
    prints = {0}
    for _ in range(12):
        centre = pick.getrandbits(64)
        for _ in range(40):
            flipped = centre
            for bit in pick.sample(range(64), pick.randrange(7)):
                flipped ^= 1 << bit
            prints.add(flipped)
    # Many fingerprints that share most bytes but lie far apart.
    prints |= {0xABCDEF << 40 | pick.getrandbits(16) for _ in range(300)}
    nodes = [(n, f) for n, f in enumerate(sorted(prints, key=signed))]
    want = components(nodes, 4)
    rows = spark.createDataFrame([(signed(f),) for _, f in nodes], "f long")
    roots = dict(connected_components(near_duplicates.links(rows)).collect())
    number = {signed(f): n for n, f in nodes}
    assert {n: number[roots.get(signed(f), signed(f))] for n, f in nodes} == want


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (7, 7), (400, None)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(201)} | {300: 300, 301: 300}


def test_one_of_each_group_stays(spark, tmp_path):
    docs = stored(table(spark, odd_texts()), tmp_path / "docs")
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    prints = [fingerprint(r.text) for r in kept.collect()]
    assert len(prints) == len(set(prints))
    assert {fingerprint(t) for _, t in odd_texts()} >= set(prints)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)[:2] == [0, 3]
