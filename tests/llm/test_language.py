import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantseries.llm import queries
from plantseries.llm.corpus import TABLE_SCHEMAS, read_table
from plantseries.llm.language import (
    LanguageProfiles,
    declared_language,
    identify_languages,
    filter_by_language,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import compute_hierarchical_priors, normalise_rows
from tests.llm.builders import collect_by_id, documents, prose, with_conflicting_columns

# A synthetic word that is equally frequent in both synthetic languages.
SHARED = "xyx"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (0, prose(0, 4000, lang)[:20_000] + f" {SHARED}" * 200, lang)
        for lang in ("aa", "bb")
    ]
    return LanguageProfiles.fit(documents(spark, rows))


def test_identifies_language_of_held_out_documents_from_text(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").filter(
        "text is not null and lang is not null"
    )
    fitted_profiles = LanguageProfiles.fit(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(
        held_out, fitted_profiles, "source", F.lit(None)
    ).join(held_out, "doc_id")
    assert (
        predictions.selectExpr("avg(int(kept and language = lang))").first()[0] >= 0.98
    )


def test_queries_classify_every_document_and_page(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").withColumn(
        "lang", declared_language("html")
    )
    for query, table in (
        (queries.document_languages, docs),
        (queries.page_languages, pages),
    ):
        rows = (
            query(spark, data_dir)
            .join(table, table.columns[0])
            .select("kept", "language", "lang")
            .collect()
        )
        assert len(rows) == table.count()
        assert sum(row.kept and row.language == row.lang for row in rows) >= 0.95 * len(
            rows
        )


def test_page_query_returns_one_row_per_input_row(spark, tmp_path):
    page = ("http://made.up/", f'<html lang="aa"><p>{prose(1)}')
    rows = [(1, *page)] * 3 + [(None, *page), (2, None, None)]
    make_df(spark, TABLE_SCHEMAS["pages"], rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    documents(spark, [(n, prose(n), "aa") for n in range(30)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = queries.page_languages(spark, str(tmp_path))
    assert collect_sorted_rows(predictions, "page_id", "language") == [
        (None, "aa"),
        *[(1, "aa")] * 3,
        (2, "und"),
    ]


def test_priors_disambiguate_short_texts_without_overriding_long_texts(
    spark, profiles, any_size
):
    sites = {
        "one.site.ax": "aa",
        "two.site.ax": "aa",
        "one.site.bx": "bb",
        "two.site.bx": "bb",
        "odd.site.ax": "bb",
    }
    rows = [
        (seed, prose(seed, 30, lang), lang, host)
        for host, lang in sites.items()
        for seed in range(10 if host.startswith("odd") else 40)
    ]
    cases = {
        (SHARED, None, "one.site.ax"): "aa",
        (SHARED, None, "odd.site.ax"): "bb",
        (SHARED, None, "new.site.ax"): "aa",
        (SHARED, None, "new.site.BX:8080"): "bb",
        (SHARED, "AA-x", None): "aa",
        (SHARED, "bb", "plain"): "bb",
        (prose(99, 30, "bb"), "aa", "one.site.ax"): "bb",
        (prose(99, 30, "aa"), "zz", "one.site.bx"): "aa",
    }
    docs = documents(
        spark, rows + [(doc_id, *case) for doc_id, case in enumerate(cases, start=100)]
    )
    predictions = collect_by_id(
        identify_languages(docs, profiles, "source", "lang", accepted=["aa"])
    )
    assert [predictions[doc_id].language for doc_id in range(100, 108)] == list(
        cases.values()
    )
    assert all(row.kept == (row.language == "aa") for row in predictions.values())


def count_trigrams(text):
    code_points = [
        0,
        *(ord(character) if character.isalpha() else 0 for character in text.lower()),
        0,
    ]
    buckets = []
    for trigram in zip(code_points, code_points[1:], code_points[2:]):
        if trigram[1]:
            buckets.append(
                sum(code * 0x9E3779B1**power for code, power in zip(trigram, (3, 2, 1)))
                % 2**32
                >> 16
            )
    return np.bincount(buckets, minlength=2**16)


def test_posteriors_match_brute_force(spark):
    rng = random.Random(4)
    languages = ["aa", "bb", "cc"]

    # The three synthetic languages differ only in letter frequency, so short texts are ambiguous.
    def generate_text(language, n_words):
        weights = [3 if letter in language else 1 for letter in "abc"]
        return " ".join(
            "".join(rng.choices("abc", weights, k=4)) for _ in range(n_words)
        )

    training_texts = {language: generate_text(language, 500) for language in languages}
    rows = []
    for host, main_language in {
        "p.ax": "aa",
        "q.ax": "aa",
        "r.ax": "cc",
        "p.bx": "bb",
        "q.bx": "bb",
        "p.cx": "cc",
    }.items():
        for _ in range(rng.randint(1, 25)):
            language = rng.choice([main_language] * 4 + languages)
            rows.append(
                (
                    len(rows),
                    generate_text(language, 3),
                    rng.choice([language] * 5 + ["aa", "zz", None]),
                    host,
                )
            )

    counts = np.array([count_trigrams(text) for text in training_texts.values()]) + 0.1
    text_probs = normalise_rows(
        np.exp(
            [
                np.log(normalise_rows(counts)) @ count_trigrams(row[1]) / 3
                for row in rows
            ]
        )
    )
    agreement = [
        text_probs[n, languages.index(declared)]
        for n, _, declared, _ in rows
        if declared in languages
    ]
    reliability = (sum(agreement) + 1) / (len(agreement) + 2)
    declared_likelihoods = [
        [
            reliability if row[2] == language else (1 - reliability) / 2
            for language in languages
        ]
        for row in rows
    ]
    expected = normalise_rows(
        text_probs
        * declared_likelihoods
        * compute_hierarchical_priors(
            [(row[3][-2:], row[3]) for row in rows], text_probs
        )[-1]
    )
    assert (expected.argmax(axis=1) != text_probs.argmax(axis=1)).any()

    fitted_profiles = LanguageProfiles.fit(
        documents(
            spark, [(0, text, language) for language, text in training_texts.items()]
        )
    )
    predictions = (
        identify_languages(documents(spark, rows), fitted_profiles, "source", "lang")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == [
        languages[index] for index in expected.argmax(axis=1)
    ]
    assert [row.confidence for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=1e-4
    )


def test_handles_edge_case_rows(spark, profiles):
    valid_rows = [
        (None, prose(1)),
        (1, prose(2)),
        (1, prose(2)),
        (2, prose(3, 300_000, "bb")),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*valid_rows, (None, None), (1, ""), (3, "12 + 34"), (4, "только текст")],
        )
    )
    predictions = identify_languages(docs, profiles, "source", "lang").collect()
    expected = [("aa", True)] * 3 + [("bb", True)] + [("und", False)] * 4
    assert sorted((row.language, row.kept) for row in predictions) == expected
    assert (
        filter_by_language(docs, profiles, "source", "lang").collect()
        == docs.collect()[:4]
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    identical_profiles = LanguageProfiles.fit(
        documents(spark, [(1, prose(1), "yy"), (2, prose(1), "xx")])
    )
    (row,) = identify_languages(
        documents(spark, [(1, prose(1))]), identical_profiles, "source", "lang"
    ).collect()
    assert (row.language, row.confidence, row.kept) == ("xx", 0.5, False)


def test_handles_empty_input_missing_labels_and_too_many_languages(spark, profiles):
    assert (
        identify_languages(documents(spark, []), profiles, "source", "lang").count()
        == 0
    )
    unlabelled = documents(spark, [(1, prose(1))])
    (row,) = identify_languages(
        unlabelled, LanguageProfiles.fit(unlabelled), "source", "lang"
    ).collect()
    assert (row.language, row.kept) == ("und", True)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageProfiles.fit(
            documents(spark, [(1, "", "aa"), (2, "", "bb")]), max_languages=1
        )


def test_reads_declared_language_from_html_element(spark):
    cases = {
        "<HTML class=x LANG='de-AT'>": "de-AT",
        "<html xml:lang=fr>": "fr",
        '<html><p lang="es">': "",
        None: "",
    }
    pages = make_df(spark, "html string", [(page,) for page in cases])
    assert dict(pages.select("html", declared_language("html")).collect()) == cases
