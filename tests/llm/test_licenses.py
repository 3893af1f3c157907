import re

import pytest

from pricewire.llm import licenses
from tests.llm.rows import by_repr, lower, odd_texts, table

PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}


def base(text):
    """Word count and places of the plain phrases."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = [
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(found))
        if found[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(found), len(places), min(starts, default=None), max(starts, default=None), labels


def test_phrases_of_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = licenses.licenses(docs).collect()
    assert by_repr(r[:6] for r in found) == by_repr((r.doc_id, *base(r.text)) for r in docs.collect())
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    found = licenses.licenses(table(spark, odd_texts())).collect()
    assert by_repr(r[:6] for r in found) == by_repr((i, *base(t)) for i, t in odd_texts())
    assert licenses.licenses(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text, longest",
    [
        ("x licensed under the license", 4),
        ("licensed under the big license today", 5),
        ("licensed under the very big license", 0),
        ("licensed under big license", 0),
        ("licensed under the license version two or any later", 8),
        ("licensed under the license version two or", 6),
    ],
)
def test_automaton_accepts_exact_mandatory_wording(text, longest):
    template = "licensed under the {0-1} license [version {1-1} [or any]]"
    _, _, matches = licenses.Scanner([("own", template)]).scan(text)
    assert [n for _, _, n in matches] == [longest] * bool(longest)


def test_templates_must_be_well_formed():
    for wrong in ("[all optional]", "open [ bracket", "{1-2} starts free"):
        with pytest.raises(ValueError):
            licenses.compiled("wrong", wrong)


#: Opening notices as their licences ask authors to print them, and one clause that names no licence.
NOTICES = {
    "gpl,gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl-3.0": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3.",
    "apache,apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4.0": "This text is under a Creative Commons Attribution 4.0 International License.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "": "This text may be used by anyone who asks for permission.",
}


def test_published_notices(spark):
    found = licenses.licenses(table(spark, list(enumerate(NOTICES.values())))).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(NOTICES)
    for r in found:
        plain = [label for label in r.labels.split(",") if label in PHRASES.values()]
        assert (r.n_base, r.base_labels, r.first_word is None) == (len(plain), ",".join(plain), not plain)
