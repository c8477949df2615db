"""Detects licence notices and SPDX identifier tags in text.

A single Aho-Corasick automaton matches all phrases and the tag, so each text is scanned once
regardless of the number of phrases. The expression after a tag is evaluated by
:mod:`tallyhouse.llm.license_expressions`. Rows are processed independently, with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.license_expressions import (
    CATEGORY_BY_FAMILY,
    LicenseCategory,
    LicenseGrant,
    evaluate,
)

SPDX_TAG = "spdx license identifier"

# Maps the names and boilerplate phrases of common licences to their licence family.
NOTICES = {
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "apache org licenses": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "attribution noncommercial": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "cc by nd": "cc-by-nd",
    "creativecommons org licenses by nd": "cc-by-nd",
    "attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "isc license": "isc",
    "gnu lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "all rights reserved": "proprietary",
    "released into the public domain": "public-domain",
}

# Uncertainty factors for the confidence score: an SPDX tag is near-certain evidence of a licence,
# while a phrase match is stronger the more words it has.
_TAG_UNCERTAINTY = 0.01
_UNCERTAINTY_PER_WORD = 0.5

# Word characters are digits, ASCII letters (lowercased) and all non-ASCII bytes.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())

_SCAN_SCHEMA = (
    "n_words long, licenses array<string>, terms string, score double, "
    "notices array<struct<word: long, phrase: string, license: string>>"
)
_SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "licenses": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
        "notices": pa.list_(
            pa.struct(
                {"word": pa.int64(), "phrase": pa.string(), "license": pa.string()}
            )
        ),
    }
)


def scan_licenses(
    docs: DataFrame, *, notices: Mapping[str, str] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add licence detection columns to ``docs``. ``notices`` maps phrases to licence families.

    A word is a sequence of digits, ASCII letters and non-ASCII characters. Matching is
    case-insensitive for ASCII letters. The added columns are:

    * ``n_words``: the word count;
    * ``notices``: all matches, including overlapping ones, each with its 0-based word offset;
    * ``licenses``: the distinct families matched, sorted. A malformed tag counts as ``unknown``;
    * ``terms``: the most restrictive category among the SPDX expressions or, if there are none,
      among the phrases. "All rights reserved" counts only when nothing else matches, because many
      open licences start with it;
    * ``score``: the confidence, from 0 to 1, that the text declares a licence.

    A text with no matches, including a null or empty one, gets empty arrays, null terms and score 0.
    Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    families = {
        _normalize_text(phrase.encode())[0].strip(" "): name
        for phrase, name in notices.items()
    }
    if "" in families:
        raise ValueError("Every phrase needs a word")

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (*families, SPDX_TAG):
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for texts in batches:
            results = [
                _scan(text.as_py() or b"", automaton, families) for text in texts
            ]
            yield pa.array(results, _SCAN_ARROW_TYPE)

    return with_struct_fields(
        docs, F.arrow_udf(scan, _SCAN_SCHEMA)(F.col(text_column).cast("binary"))
    )


def _normalize_text(text: bytes) -> tuple[str, int]:
    """Return the normalized text and its word count.

    Words are ASCII-lowercased, surrounded by single spaces and decoded as one character per byte.
    """
    words = text.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, families: Mapping[str, str]
) -> tuple:
    normalized, n_words = _normalize_text(text)
    notices, tag_offsets, uncertainty = [], [], 1.0
    position = n_spaces = 0
    for end, phrase in automaton.iter(normalized):
        n_spaces = n_spaces + normalized.count(" ", position, end)
        position = end
        phrase_words = phrase.count(" ") + 1
        if phrase == SPDX_TAG:
            tag_offsets.append(n_spaces - phrase_words)
        else:
            notices.append(
                (
                    n_spaces - phrase_words,
                    phrase.encode("latin-1").decode(),
                    families[phrase],
                )
            )
            uncertainty *= _UNCERTAINTY_PER_WORD**phrase_words

    matched = {family for _, _, family in notices}
    terms = [
        CATEGORY_BY_FAMILY.get(name, LicenseCategory.UNKNOWN)
        for name in matched - {"proprietary"} or matched
    ]
    if grants := dict(_evaluate_tags(text, tag_offsets)):
        terms = [grant.terms for grant in grants.values()]
        notices += [
            (offset, SPDX_TAG, name)
            for offset in grants
            for name in grants[offset].families
        ]
        uncertainty *= _TAG_UNCERTAINTY
    licenses = sorted({family for _, _, family in notices})
    return (
        n_words,
        licenses,
        max(terms).name.lower() if terms else None,
        1 - uncertainty,
        sorted(notices),
    )


def _evaluate_tags(
    text: bytes, tag_offsets: list[int]
) -> Iterator[tuple[int, LicenseGrant]]:
    """Yield the word offset and licence grant of each SPDX tag.

    A tag that is not followed by a colon is only a mention and is skipped.
    """
    if not tag_offsets:
        return
    word_ends = [
        match.end()
        for match in re.finditer(rb"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    ]
    lowercased = text.lower().decode("latin-1")
    for offset in tag_offsets:
        end = word_ends[offset + SPDX_TAG.count(" ")]
        if lowercased.startswith(":", end):
            try:
                yield offset, evaluate(lowercased, end + 1)
            except ValueError:
                yield offset, LicenseGrant(
                    LicenseCategory.UNKNOWN, frozenset(["unknown"])
                )
