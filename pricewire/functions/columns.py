"""Scalar column expressions.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never move rows to Python.
"""

from __future__ import annotations

import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, no-break space included.
WS = r"(?U)\s+"

ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


@cache
def _named_entities() -> str:
    """Every named character reference of HTML and its text, as JSON."""
    return json.dumps({f"&{name}": text for name, text in html5.items() if name.endswith(";")})


def _entity_text(entity: Column) -> Column:
    """What one character reference stands for; one that stands for nothing stays as it is."""
    hexadecimal = F.lower(F.substring(entity, 3, 1)) == "x"
    digits = F.regexp_extract(entity, "^&#[xX]?(.*);$", 1)
    code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    numbered = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    named = F.try_element_at(F.from_json(F.lit(_named_entities()), "map<string,string>"), entity)
    return F.coalesce(F.when(F.substring(entity, 2, 1) == "#", numbered).otherwise(named), entity)


def decode_entities(c: Column) -> Column:
    """Replace named and numeric character references by their text, each once."""
    found = F.array_distinct(F.regexp_extract_all(c, F.lit(ENTITY), F.lit(0)))
    pairs = F.transform(found, lambda e: F.struct(e.alias("entity"), _entity_text(e).alias("text")))
    # An ampersand is put back last: what it completes was not a reference in the source.
    last_first = F.array_sort(F.transform(pairs, lambda p: F.struct((p["text"] == "&").alias("last"), p["entity"], p["text"])))
    decoded = F.aggregate(last_first, c, lambda text, p: F.replace(text, p["entity"], p["text"]))
    return F.when(F.contains(c, F.lit("&")), decoded).otherwise(c)


def nan_to_null(c) -> Column:
    """A NaN double becomes NULL; other values pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_text(c: Column) -> Column:
    """Remove tags, decode entities, collapse white space and trim."""
    out = decode_entities(F.regexp_replace(c, r"<[^>]*>", ""))
    return F.trim(F.regexp_replace(out, WS, " "))


def quote_date(c: Column) -> Column:
    """Parse 'Mon D, YYYY' (day padded or not); invalid dates give NULL."""
    return F.try_to_date(c, "MMM d, yyyy")


def is_number(c: Column) -> Column:
    """Decimal text after removing thousands commas ('-', 'NaN' and '' fail)."""
    return F.coalesce(
        F.regexp_replace(c, ",", "").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False)
    )


def is_integer(c: Column) -> Column:
    """Whole-number text, with or without thousands commas, that fits a BIGINT."""
    plain = F.regexp_replace(c, ",", "")
    return F.coalesce(plain.rlike(r"^[+-]?[0-9]+$") & plain.try_cast("bigint").isNotNull(), F.lit(False))


def grouped_number(c: Column) -> Column:
    """Number with thousands commas as DOUBLE; anything else NULL."""
    return F.when(is_number(c), F.regexp_replace(c, ",", "").cast("double"))


def grouped_integer(c: Column) -> Column:
    """Integer with thousands commas as BIGINT; anything else NULL."""
    return F.when(is_integer(c), F.regexp_replace(c, ",", "").try_cast("bigint"))


def published_day(c: Column) -> Column:
    """The day written before the first 'T', read strictly as yyyy-MM-dd.

    No time-zone conversion: an offset never moves the day.  Text that is not
    exactly a valid date (a space instead of 'T', month 13, empty) is NULL.
    """
    head = F.substring_index(c, "T", 1)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def norm_keyword(c: Column) -> Column:
    """Keyword as stored in requests: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space, no-break spaces included, at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def epoch_day_seconds(d: Column) -> Column:
    """Seconds since the epoch at UTC midnight starting date ``d``."""
    return F.unix_date(d).cast("bigint") * F.lit(86400)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
