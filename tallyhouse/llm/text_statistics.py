"""Text quality statistics, computed per row with Spark's built-in functions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    with_struct_fields,
    words,
)

#: The (numerator, denominator) columns of each ratio feature. A zero denominator gives 0.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_TRIGRAM_FIELDS = ("first", "second", "third")


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the following counts as bigint columns. All are 0 for null or empty text.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_stops`` (``.!?``);
    * ``n_lines``: lines containing a word, and ``n_dup_lines``: those that repeat an earlier line;
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    tokens, lines, trigrams = (
        unique_column_name(docs, name) for name in ("_words", "_lines", "_windows")
    )
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = with_struct_fields(
        docs, F.struct(words(text).alias(tokens), nonblank_lines.alias(lines))
    )
    tokenized = with_struct_fields(
        tokenized, F.struct(_sorted_trigrams(F.col(tokens)).alias(trigrams))
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_stops": F.regexp_count(text, F.lit("[.!?]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col(trigrams)),
    }
    stats = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return with_struct_fields(tokenized, stats).drop(tokens, lines, trigrams)


def feature(name: str) -> Column:
    """Compute the named ratio in ``FEATURES`` from the columns added by :func:`with_statistics`."""
    return F.coalesce(F.try_divide(*FEATURES[name]), F.lit(0.0))


def _sorted_trigrams(tokens: Column) -> Column:
    """Return word trigrams with their start positions, sorted so that duplicates are adjacent.

    Using a lambda here would make Spark interpret the sort's comparisons instead of using codegen.
    """
    count = F.greatest(F.size(tokens) - (len(_TRIGRAM_FIELDS) - 1), F.lit(0))
    shifted = (
        F.slice(tokens, start, count).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, 1)
    )
    starts = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_next(idx: Column) -> Column:
        current = F.get(trigrams, idx)
        following = F.get(trigrams, idx + 1)
        return reduce(
            and_,
            (current[name] == following[name] for name in reversed(_TRIGRAM_FIELDS)),
        )

    def get_pair_word_positions(idx: Column) -> Column:
        starts = trigrams[idx]["start"], trigrams[idx + 1]["start"]
        return F.array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_TRIGRAM_FIELDS))
            )
        )

    duplicate_idx = F.filter(F.sequence(F.lit(0), F.size(trigrams)), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_idx, get_pair_word_positions)))
    )
