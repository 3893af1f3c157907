"""Line-first cleaning: drop bad lines, then documents that lost too much text.

Everything is built from Spark SQL functions.  A text is cut into words once;
each later step is a projection of its own and its lambdas read finished
arrays only, so the cost stays in proportion to the text's length but for
sorting its three-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewire.llm.storage import free_name

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"#*$%&|<>"
#: Phrases of page furniture; a short line that holds one is not part of the text.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "cookie policy", "we use cookies", "terms of use", "terms of service",
    "enable javascript", "click here", "sign up for", "log in to", "subscribe to", "share this", "skip to content",
)
FURNITURE_CHARS = 120


MARKS = SYMBOLS + r"!=~^_{}\\"


def _only(text: Column, kept: str) -> Column:
    """``text`` without the characters outside the character class ``kept``."""
    return F.regexp_replace(text, f"[^{kept}]+", "")


def bad_line(line: Column, marked: Column | None = None) -> Column:
    """Whether a line fails a rule on punctuation, navigation or boilerplate.

    * punctuation: over a tenth of its characters are symbols or exclamation
      marks, or 80 characters and more hold no punctuation at all;
    * navigation: three or more separated items, one per 40 characters at least;
    * boilerplate: a line of up to 120 characters with a phrase of page furniture.

    ``marked`` may tell that the whole text has such marks at all; without
    them, lines need not be searched.
    """
    length = F.length(line)
    items = F.size(F.split(line, r"\s[|•»·>]\s")) - 1
    return (
        ((F.lit(True) if marked is None else marked) & (F.length(_only(line, MARKS)) * 10 > length))
        | ((length >= 80) & ~line.rlike(r"\p{P}"))
        | ((items >= 3) & (items * 40 >= length))
        | ((length <= FURNITURE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE)))
    )


def with_quality(
    docs: DataFrame,
    text: str = "text",
    quality: str = "quality",
    min_words: int = 50,
    max_repeated: int = 50,
    min_kept: float = 0.5,
) -> DataFrame:
    """Add a struct column, named by ``quality``, with each text's measures and verdict.

    Fields: ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, those of ``#*$%&|<>``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, words inside three-word
    windows found twice or more; ``base_failed``, under ``min_words`` words or
    over ``max_repeated`` percent of them repeated; ``cleaned``, the text
    without bad lines; ``kept``, false for a failed text and for one that
    keeps less than ``min_kept`` of its characters.

    A null text counts as empty, fails, and stays null when cleaned.  A column
    of that name is replaced.  Nothing is shuffled.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Word and line arrays, then sorted window hashes, each finished before the next step reads them.
    rows = docs.withColumns(
        {
            "_q_words": F.array_remove(F.split(whole, SPACE + "+"), ""),
            "_q_lines": F.split(whole, "\n"),
            "_q_marks": _only(whole, MARKS),
        }
    )
    words = F.col("_q_words")
    window = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.struct(
            F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), at.alias("at")
        ),
    )
    rows = rows.withColumns({"_q_windows": F.sort_array(window), "_q_n": F.size(words)})
    windows = F.col("_q_windows")
    repeated = F.filter(
        windows,
        lambda w, at: F.coalesce(F.get(windows, at + 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get(windows, at - 1)["hash"] == w["hash"], F.lit(False)),
    )
    none_repeated = F.size(F.array_distinct(windows["hash"])) == F.size(windows)
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )
    lines = F.col("_q_lines")
    with_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    marked = F.col("_q_marks") != ""
    rows = rows.withColumns(
        {
            "_q_repeat": F.when(none_repeated, 0).otherwise(covered).cast("long"),
            "_q_full": with_word,
            "_q_clean": F.array_join(F.filter(lines, lambda line: ~bad_line(line, marked)), "\n"),
        }
    )
    n, repeat, clean = F.col("_q_n").cast("long"), F.col("_q_repeat"), F.col("_q_clean")
    failed = (n < min_words) | (repeat * 100 > n * max_repeated)
    return rows.withColumn(
        quality,
        F.struct(
            n.alias("n_words"),
            F.length(F.array_join("_q_words", "")).cast("long").alias("word_chars"),
            F.length(_only(F.col("_q_marks"), SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("_q_full") - F.size(F.array_distinct("_q_full"))).cast("long").alias("n_dup_lines"),
            repeat.alias("n_repeat_words"),
            failed.alias("base_failed"),
            F.when(F.col(text).isNotNull(), clean).alias("cleaned"),
            (~failed & (F.length(clean) >= F.length(whole) * min_kept)).alias("kept"),
        ),
    ).drop("_q_words", "_q_lines", "_q_marks", "_q_windows", "_q_n", "_q_repeat", "_q_full", "_q_clean")


def cleaned_documents(docs: DataFrame, text: str = "text", chars: str = "n_chars", **limits: float) -> DataFrame:
    """Documents that pass, without their bad lines; the column ``chars``, if there is one, counts what is left."""
    quality, passed = free_name(docs, "quality"), free_name(docs, "passed")
    rated = with_quality(docs, text, quality, **limits)
    # Spark moves a plain filter below the steps that lead to the verdict and repeats them there, once per word.
    rated = rated.withColumn(passed, F.explode_outer(F.array(F.col(quality)["kept"]))).where(F.col(passed))
    cleaned = {text: F.col(quality)["cleaned"]}
    if chars in docs.columns:
        cleaned[chars] = F.length(F.col(quality)["cleaned"]).cast(docs.schema[chars].dataType)
    return rated.withColumns(cleaned).drop(quality, passed)
