"""Counts and ratios that tell prose from junk, as expressions that need no shuffle or Python."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from touchledger.llm.columns import WORD_PATTERN, let

_WINDOW_SIZE = 5
_SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
# Each ratio's name, and the counts above and below its line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}


def with_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` of a text. A ratio with nothing below the line is 0.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in five-word windows that occur twice or more, the first time included.
    ``n_doubled_words`` counts the words that equal the one before.
    """
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Little of a text is left after this, so counting kinds of characters in it is cheap.
        regexp_replace(text, r"[a-z\x20]+", "").alias("marks"),
    )
    # A generator's output is computed once: filters on it are not copied down into the scan.
    counted = rows.select(
        "*", inline(transform(array(parts), lambda bound: _counts(bound)))
    )
    return counted.withColumns(
        {
            name: coalesce(try_divide(*counts), lit(0.0))
            for name, counts in RATIOS.items()
        }
    )


def _counts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    marks = parts["marks"]

    def characters(kind: str) -> Column:
        return length(regexp_replace(marks, f"[^{kind}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": characters(_SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_doubled_words": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
        "n_capitals": characters(r"\p{Lu}"),
        "n_digits": characters(r"\p{Nd}"),
        "n_punctuation": characters(r"\p{P}"),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])


def _window_hashes(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - _WINDOW_SIZE + 1, lit(0)))
    return transform(
        firsts,
        lambda word, at: xxhash64(
            word, *[words[at + step] for step in range(1, _WINDOW_SIZE)]
        ),
    )


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Sorting brings equal windows side by side, so that a long text takes n log n steps."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        own = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(_WINDOW_SIZE)),
        )
        return aggregate(own, lit(0), lambda total, words: total + words)

    windows = transform(
        hashes, lambda value, at: struct(value.alias("hash"), at.alias("start"))
    )
    all_differ = size(array_distinct(hashes)) == size(hashes)
    starts = let(sort_array(windows), repeated_starts)
    return when(all_differ, 0).otherwise(let(starts, covered))
