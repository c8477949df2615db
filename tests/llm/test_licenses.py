"""Tests for license detection (against brute force) and SPDX expressions. Notices are synthetic."""

import random
import re

import pytest

from tallyhouse.llm.license_expressions import LicenseCategory, evaluate
from tallyhouse.llm.licenses import NOTICES, scan_licenses
from tallyhouse.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, to_records


@pytest.mark.parametrize(
    ("expression", "terms", "families"),
    [
        ("mit", LicenseCategory.PERMISSIVE, "mit"),
        ("gpl-3.0-or-later or mit */", LicenseCategory.PERMISSIVE, "gpl mit"),
        ("cc0-1.0 or mit and agpl-3.0", LicenseCategory.PUBLIC_DOMAIN, "agpl cc0 mit"),
        ("(cc0-1.0 or mit) and agpl-3.0", LicenseCategory.COPYLEFT, "agpl cc0 mit"),
        (
            "mit and gpl-2.0+ with classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
            "gpl mit",
        ),
        ("gpl-2.0 with some-exception", LicenseCategory.COPYLEFT, "gpl"),
        ("cc-by-nc-sa-4.0. see below", LicenseCategory.RESTRICTED, "cc-by-nc"),
        (
            "licenseref-ours and ((bsd-3-clause)))",
            LicenseCategory.UNKNOWN,
            "bsd unknown",
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, terms, families):
    assert evaluate(expression) == (terms, set(families.split()))


@pytest.mark.parametrize(
    "text", ["", "or mit", "mit and", "(mit", "()", "(mit or isc) with font"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text)


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert (
        evaluate("(" * 50_000 + "mit" + ")" * 50_000).terms
        == LicenseCategory.PERMISSIVE
    )


def test_finds_all_occurrences_of_notice_phrases(spark):
    rng = random.Random(3)
    fragments = [*NOTICES, *"CC BY cc by Mit LICENSE licenses émit K İ gnu".split()]
    separators = [" ", " ", "-", "\n", "_", ", ", "", " "]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(length))
        for length in [*range(200), 5000]
    ]
    docs = documents(spark, [(None, text) for text in texts + EDGE_CASE_TEXTS * 2])
    rows = collect_and_check_columns(
        scan_licenses(with_conflicting_columns(docs, "terms"))
    )
    assert len(rows) == docs.count()
    for row in rows:
        lowercase_text = (row["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        ngrams = {
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in range(9)
        }
        expected = sorted(
            (start, ngram, NOTICES[ngram])
            for start, ngram in ngrams
            if ngram in NOTICES
        )
        assert [tuple(notice.values()) for notice in row["notices"]] == expected
        assert row["n_words"] == len(words)
        assert (0 < row["score"] <= 1) == bool(expected) == (row["terms"] is not None)


def test_spdx_tag_determines_license_category(spark):
    expected = {
        "é // SPDX-License-Identifier: (GPL-2.0 OR MIT)\nGNU General Public License": "permissive",
        "SPDX-License-Identifier: MIT\nspdx-license-identifier: MPL-2.0": "weak_copyleft",
        "SPDX-License-Identifier: MIT AND\nApache-2.0": "unknown",
        "Add an SPDX license identifier to each file.": None,
        "All rights reserved. Released under the MIT License.": "permissive",
        "All rights reserved.": "restricted",
    }
    rows = to_records(scan_licenses(documents(spark, enumerate(expected))))
    assert {row["text"]: row["terms"] for row in rows} == expected


def test_license_scan_reports_base_labels_separately(spark, tmp_path):
    rows = [
        (1, "Under CC BY-NC 4.0, or the MIT license; cc by"),
        (2, "All rights reserved"),
        (3,),
    ]
    result_df = license_scan(spark, write_corpus(tmp_path, documents=rows))
    assert sorted(to_multiset(result_df.drop("score", "terms"))) == [
        (1, 12, 3, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit"),
        (2, 3, 0, None, None, "", "proprietary"),
        (3, 0, 0, None, None, "", ""),
    ]
