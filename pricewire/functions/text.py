"""Text normalization and tokenization expressions.

Spark SQL has no Unicode normalization function, so ``nfc`` is the single
Arrow-batched pandas UDF of the library; it is applied once per text, ahead of
the native tokenizers.  Everything else is a built-in expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Maximal runs of letters and digits: the word tokens keyword matching uses.
WORD = r"[\p{L}\p{N}]+"
# Unicode white space, no-break space included: the sentiment tokenizer splits on it.
SPACE = r"(?U)\s+"
# Leading or trailing characters that are neither letters nor digits.
EDGE = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


@pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """NFC-normalize text so precomposed and decomposed accents compare equal."""
    return texts.str.normalize("NFC")


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits of already normalized text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def space_tokens(text: Column) -> Column:
    """Tokens split on white space with edge punctuation stripped; empty dropped."""
    raw = F.split(text, SPACE)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, EDGE, ""))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def normalize_keyword(c: Column) -> Column:
    """NFC, trim white space (no-break included), one space inside, lower case."""
    out = F.regexp_replace(nfc(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(out, SPACE, " "))
