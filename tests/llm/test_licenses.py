import random

import pytest

from forecourt.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from forecourt.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ALPHANUMERIC_PATTERN,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    split_words,
)

MIT_NOTICE = next(
    template.text for template in LICENSE_NOTICES if template.label == "mit"
)


def test_exact_match_positions_agree_with_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT license",
        "the mit",
        "CC BY-NC",
        "cc by",
        "nc",
        "é",
        "2.0",
    ]
    fragments += ["license", "Apache License, Version", "under the MIT\nLicense"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "cc by nc " * 50, "under the mİt license"]
    texts.append("filler " * 200_000 + "cc by nc")
    corpus = list(enumerate(texts))

    rows = scan_licenses(
        make_documents_df(spark, corpus + corpus[:9]), BASE_PHRASES
    ).collect()
    assert len(rows) == len(corpus) + 9
    for row in rows:
        doc_words = split_words(lower(texts[row.doc_id]), ALPHANUMERIC_PATTERN)
        expected = [
            (start, phrase.label)
            for phrase, phrase_words in (
                (phrase, phrase.text.split()) for phrase in BASE_PHRASES
            )
            for start in range(len(doc_words))
            if doc_words[start : start + len(phrase_words)] == phrase_words
        ]
        actual = [
            (start, match.label)
            for match in row.matches
            for start in match.exact_starts
        ]
        assert (row.n_words, sorted(actual)) == (len(doc_words), sorted(expected))
        assert all(match.exact_starts and match.score == 1 for match in row.matches)


def test_matches_reworded_notices_but_not_scattered_words(spark):
    reworded = MIT_NOTICE.replace("to any", "to absolutely any").replace(
        "documentation ", ""
    )
    notice_words = MIT_NOTICE.split()
    scattered = " pad pad pad pad ".join(
        " ".join(notice_words[start : start + 3]) for start in range(0, 30, 3)
    )
    corpus = [
        (1, f"two words {reworded} and more"),
        (2, scattered),
        (3, "the GNU General Public License, version 2"),
        (None, MIT_NOTICE),
    ]
    matches_by_id = {
        row.doc_id: row.matches
        for row in scan_licenses(make_documents_df(spark, corpus)).collect()
    }
    (match,) = matches_by_id[1]
    assert (match.label, match.first_word, match.last_word) == ("mit", 2, 30)
    assert (match.score, match.exact_starts) == (pytest.approx(28 / 30), [])
    assert matches_by_id[2] == []
    assert [match.label for match in matches_by_id[3]] == ["gpl-2"]
    assert [(match.label, match.score) for match in matches_by_id[None]] == [
        ("mit", 1.0)
    ]


def test_matches_template_shorter_than_ngram_size(spark):
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "a WTFPL")]), [LicenseTemplate("w", "wtfpl")]
    ).collect()
    assert [match.exact_starts for match in row.matches] == [[1]]
