"""Rows and plain-Python restatements that the tests of this folder share.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from functools import cache

import xxhash
from tokenizers import Tokenizer

WORDS = "river stone quiet market garden winter letter bridge copper morning paper silver window forest candle".split()
#: A document row with columns whose names the operators might also want for themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "id long, size string, place string, key string, quality string, copies int, _place string, `a.b` int"
)


def prose(seed: int, n: int) -> str:
    """``n`` words in sentences and lines."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n)]
    return "".join(w + (".\n" if i % 40 == 39 else ", " if i % 7 == 6 else " ") for i, w in enumerate(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, blanks, repeats, ties, one text far longer than the others."""
    long = prose(1, 30_000)
    near = prose(2, 3_000)
    texts = [
        None, "", " \n\t ", "one", "two words", "three short words", long, near, near.replace("river1 ", "pond ", 1),
        near, "naïve café №5 – \x1c ok then 🙂🙂", "a  b   c\n\n\nd \r\n e", "word," * 50, "<|endoftext|> stays text",
        "Ünder the GNU General Public License, version 2. MIT license; cc by 4.0", "x\x00y", prose(3, 200), prose(4, 200),
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, (3, "one"), (3, "another"), (None, prose(5, 100)), (None, None)]


def table(spark, texts, sources=("b", "a", None, "ä")):
    """Documents with the given ids and texts and all the clashing columns."""
    rows = [
        (i, t, "en", sources[n % len(sources)], len(t or ""), -1, "s", "p", "k", "q", 3, "_", n)
        for n, (i, t) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stored(rows, folder):
    """The rows as a stored table."""
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.parquet(str(folder))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    found = words(lower(text))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[tuple[int, int]], bits: int) -> dict[int, int]:
    """Smallest id reachable, for every id, by comparing all pairs."""
    group = {i: i for i, _ in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(prints):
        for j, b in prints[:n]:
            if (a ^ b).bit_count() <= bits:
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return {i: top(i) for i, _ in prints}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(tokenizer_path())
    found.no_truncation()
    found.no_padding()
    return found


def by_repr(rows) -> list:
    return sorted((tuple(r) for r in rows), key=repr)
