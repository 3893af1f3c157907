"""Find licence wording by matching texts against templates.

A template's text may hold optional wording, ``[...]``, and replaceable
wording, ``{a-b}``, for which a to b words of any kind may stand.  Each
template is compiled into an automaton over words; a text matches where the
automaton accepts a run of its words, which takes every mandatory word of the
template in order and nothing else outside the marked regions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Upper case to lower case, and everything ASCII but digits and letters to a space.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Plain names of licences; they count wherever they stand, within a notice or not.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
MARKUP = re.compile(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of digits, letters and characters beyond ASCII."""
    return (text or "").encode().translate(WORDS).split()


@dataclass(frozen=True)
class Automaton:
    """Steps over words.  ``steps[state]`` lists ``(word, next)``; None stands for any word.

    ``accepting`` is the last state; ``starts`` are the words a match can begin with.
    """

    label: str
    steps: tuple[tuple[tuple[bytes | None, int], ...], ...]
    starts: frozenset[bytes]

    def longest(self, words: list[bytes], at: int) -> int:
        """Words in the longest match that begins at word ``at``; 0 if there is none."""
        states, best, last = {0}, 0, len(self.steps) - 1
        for n, word in enumerate(words[at : at + last + 1], 1):
            states = {to for state in states for wanted, to in self.steps[state] if wanted is None or wanted == word}
            if last in states:
                best = n
            if not states:
                break
        return best


def compiled(label: str, template: str) -> Automaton:
    """Build a template's automaton."""
    direct: list[list[tuple[bytes | None, int]]] = [[]]
    free: list[set[int]] = [set()]
    opened: list[int] = []

    def add(word: bytes | None) -> None:
        direct[-1].append((word, len(direct)))
        direct.append([])
        free.append(set())

    for part in MARKUP.findall(template):
        if part == "[":
            opened.append(len(direct) - 1)
        elif part == "]":
            free[opened.pop()].add(len(direct) - 1)
        elif part[0] == "{":
            least, most = map(int, part[1:-1].split("-"))
            for _ in range(least):
                add(None)
            skipping = range(len(direct) - 1, len(direct) - 1 + most - least)
            for _ in skipping:
                add(None)
            for state in skipping:
                free[state].add(len(direct) - 1)
        else:
            for word in words_of(part):
                add(word)
    if opened:
        raise ValueError(f"template {label} leaves a bracket open")
    # Free moves lead forward only: each state takes over the steps of those it reaches.
    last = len(direct) - 1
    for state in range(last, -1, -1):
        for to in free[state]:
            direct[state] += direct[to]
    ends = {s for s in range(last + 1) if _reaches(free, s, last)}
    steps = tuple(
        tuple(dict.fromkeys([*own, *((w, last) for w, to in own if to in ends)])) for own in direct
    )
    starts = {w for w, _ in steps[0]}
    if 0 in ends or None in starts or not starts:
        raise ValueError(f"template {label} must begin with a given word")
    return Automaton(label, steps, frozenset(starts))


def _reaches(free: list[set[int]], state: int, last: int) -> bool:
    return state == last or any(_reaches(free, to, last) for to in free[state])


@cache
def default_templates() -> tuple[tuple[str, str], ...]:
    """The templates that come with the library, in file order."""
    lines = files("pricewire.llm").joinpath("license_templates.txt").read_text("utf-8").splitlines()
    return tuple(tuple(x.strip() for x in line.split(":", 1)) for line in lines if line and line[0] != "#")


class Scanner:
    """Finds every template in a text.

    Phrases count at every place they stand.  Of a template, the longest match
    from each place counts, and it does not begin inside another one of it.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        pairs = list(templates)
        self.phrases = [(label, b" " + b" ".join(words_of(t)) + b" ") for label, t in PHRASES]
        self.marked = [compiled(label, t) for label, t in pairs]
        # A text without any of a template's rarest mandatory words cannot match it.
        self.needed = [_mandatory(t) for _, t in pairs]

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """The number of words, then phrases and template matches as ``label, first word, words``."""
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        phrases = []
        for label, phrase in self.phrases:
            at = joined.find(phrase)
            while at >= 0:
                phrases.append((label, joined.count(b" ", 0, at), phrase.count(b" ") - 1))
                at = joined.find(phrase, at + 1)
        matches = []
        for automaton, needed in zip(self.marked, self.needed):
            if needed not in joined:
                continue
            free = 0
            for at, word in enumerate(words):
                if at >= free and word in automaton.starts and (n := automaton.longest(words, at)):
                    matches.append((automaton.label, at, n))
                    free = at + n
        return len(words), phrases, matches


def _mandatory(template: str) -> bytes:
    """The longest run of words outside all marked regions."""
    while (bare := re.sub(r"\[[^\[\]]*\]|\{[^{}]*\}", "|", template)) != template:
        template = bare
    return b" " + max((b" ".join(words_of(x)) for x in template.split("|")), key=len) + b" "


@cache
def scanner(templates: tuple[tuple[str, str], ...]) -> Scanner:
    """One scanner per set of templates and Python worker."""
    return Scanner(templates)


def licenses(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    templates: tuple[tuple[str, str], ...] | None = None,
) -> DataFrame:
    """Scan every whole text for licence wording.

    Returns per row: the id; ``n_words``; ``n_base``, the places of plain
    phrases; ``first_word`` and ``last_word``, their smallest and largest start
    in words from 0 (else null); ``base_labels`` and ``labels``, the distinct
    labels of phrases and of all matches, sorted and joined by commas;
    ``score``, the share of words inside matches; and ``matches`` with label,
    first word and length of each.  A null text counts as empty.
    """
    chosen = default_templates() if templates is None else templates
    kinds = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, matches array<struct<label:string,first_word:long,n_words:long>>"
    )

    @F.pandas_udf(kinds)
    def of(texts: pd.Series) -> pd.DataFrame:
        scan, rows = scanner(chosen).scan, []
        for text in texts:
            n, phrases, matches = scan(text)
            found = phrases + matches
            starts = [at for _, at, _ in phrases]
            inside = np.zeros(n if found else 0, bool)
            for _, at, size in found:
                inside[at : at + size] = True
            rows.append(
                (
                    n,
                    len(phrases),
                    min(starts, default=None),
                    max(starts, default=None),
                    ",".join(sorted({label for label, _, _ in phrases})),
                    ",".join(sorted({label for label, _, _ in found})),
                    float(inside.mean()) if found else 0.0,
                    [dict(label=label, first_word=at, n_words=size) for label, at, size in found],
                )
            )
        out = pd.DataFrame(rows, columns=re.findall(r"(\w+) (?:long|string|double|array)", kinds))
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id), of(F.col(text)).alias("_")).select(id, "_.*")
