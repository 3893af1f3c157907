"""Encode texts as the tokenizers library does, keeping the ids of words met before."""

from __future__ import annotations

import json
from functools import cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids one Python worker keeps, about 200 bytes each; those not met for longest go first.
KEPT_WORDS = 400_000
#: New words that are encoded as one text.
TOGETHER = 256


class WordEncoder:
    """Byte-level BPE encoding with a memory of words.

    A byte-level tokenizer always starts a new piece where white space follows
    another character, so a text's ids are those of its words, each with the
    space before it.  Texts with runs of white space, where that does not
    hold, are encoded whole.  Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            spec = json.load(source)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{file} is not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        octets = _octets()
        self.texts = {i: bytes(map(octets.__getitem__, t)) for t, i in self.tokenizer.get_vocab(False).items()}
        self.texts |= {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.lengths = np.zeros(max(self.texts) + 1, np.int64)
        for i, t in self.texts.items():
            self.lengths[i] = len(t)
        self.words: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        # A letter and a final mark always fall apart: "word," needs the ids of "word" only.
        marked = {w for w in words if len(w) > 1 and w[-1] in ".,;:?!" and w[-2].isalpha() and w[-2] < "ɐ"}
        stems = {w[:-1] for w in marked} - self.words.keys()
        new = [w for w in (words - marked) | stems if w and not w[-1].isspace()]
        self.words.update(dict.fromkeys(words - marked))
        groups = [new[i : i + TOGETHER] for i in range(0, len(new), TOGETHER)]
        joined = [" " + " ".join(g) for g in groups]
        for group, text, ids in zip(groups, joined, self._plain(joined)):
            tokens = np.frombuffer(ids, "<u4")
            sizes = map(len, group if text.isascii() else map(str.encode, group))
            ends = np.cumsum(np.fromiter(sizes, np.int64, len(group)) + 1)
            ends = np.searchsorted(np.cumsum(self.lengths[tokens]), ends, "right")
            start = 0
            for w, end in zip(group, (ends * 4).tolist()):
                self.words[w] = ids[start:end]
                start = end
        marks = dict(zip(".,;:?!", self._plain(list(".,;:?!"))))
        for w in marked:
            self.words[w] = self.words[w[:-1]] + marks[w[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [t.split(" ") for t in texts]
        firsts = self._plain([s[0] for s in split])
        met = set(chain.from_iterable(islice(s, 1, None) for s in split))
        if new := met.difference(self.words):
            again = {w: self.older[w] for w in new if w in self.older}
            self.words.update(again)
            self._learn(new.difference(again))
        out, known = [], self.words
        for text, first, words in zip(texts, firsts, split):
            ids = [known[w] for w in islice(words, 1, None)]
            whole = None in ids or words[0][-1:].isspace()
            out.append(self._plain([text])[0] if whole else first + b"".join(ids))
        if len(known) > KEPT_WORDS // 2:
            self.words, self.older = {}, known
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _octets() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: the byte itself, or one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def encoder(file: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(file)
