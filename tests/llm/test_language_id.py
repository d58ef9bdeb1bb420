"""Tests for language identification from text, with fallback to other signals when the text is inconclusive."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from cograph.llm import queries
from cograph.llm.language_id import UNDETERMINED, identify_languages, train_text_model
from tests.llm import brute_force
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)

# Synthetic languages keyed by real language codes.
SYLLABLES = {
    "de": ("sch", "ung", "keit", "ü", "ei", "pf"),
    "en": ("th", "ing", "wh", "ly", "ea", "ed"),
    "fr": ("eau", "é", "oi", "que", "ç", "ment"),
}


def make_page_html(language, declared_lang=None, words=60):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{attribute}><body><p>{generate_text(words, words, SYLLABLES[language]) if language else '12:30'}</p></html>"


def make_pages_df(spark, rows):
    return make_df(spark, rows, queries.SCHEMAS["pages"])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(0, 2000, syllables), language)
        for language, syllables in SYLLABLES.items()
    ]
    return train_text_model(
        with_clashing_columns(
            documents(spark, [*rows, (1, None, "en"), (2, "unlabelled")])
        )
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    hosts = {f"site{i}.com": "en" for i in range(12)} | {
        "shop.maison.com": "fr",
        "a.haus.co.uk": "de",
    }
    crawl_rows = [
        (None, f"https://{host}/", make_page_html(language, language))
        for host, language in hosts.items()
    ] * 8
    noise = generate_text(1, 400, SYLLABLES["en"])
    cases = {
        "text over markup and host": (
            "https://site1.com/",
            make_page_html("de", "en"),
            "de",
        ),
        "markup over the crawl": (
            "https://new.org/",
            make_page_html(None, "FR-ca"),
            "fr",
        ),
        "markup in a header": (
            "https://newer.net",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        "host": ("HTTP://user@Shop.Maison.com.:8080/x?y", make_page_html(None), "fr"),
        "domain": ("https://blog.maison.com/", None, "fr"),
        "domain under a two-part suffix": ("b.haus.co.uk/page", "", "de"),
        "country": ("https://neu.at/", make_page_html(None), "de"),
        "crawl": ("https://unheard.info/", make_page_html(None, "xx"), "en"),
        "character references": (
            "https://site2.com/",
            "<p>&eacute;&ccedil; &#233;&ccedil;&eacute;</p>" * 9,
            "fr",
        ),
        "no furniture": (
            "//site3.com",
            f"<script>{noise}</script><nav>{noise}</nav>{make_page_html('de')}<!-- {noise}",
            "de",
        ),
    }
    rows = [(page_id, *case[:2]) for page_id, case in enumerate(cases.values())]
    predictions = dict(
        collect_rows(
            identify_languages(
                make_pages_df(spark, crawl_rows + rows), model, smoothing=4
            ).select("page_id", "lang")
        )
    )
    assert {name: predictions[page_id] for page_id, name in enumerate(cases)} == {
        name: case[2] for name, case in cases.items()
    }


def test_confidence_matches_posterior_given_text_declared_language_and_url(
    spark, model
):
    rng = random.Random(3)
    rows = []
    page_features = []
    for page_id in range(90):
        suffix = rng.choice(["com", "de", "fr"])
        declared = rng.choice([None, 0, 1, 1, 2])
        domain = f"site{rng.randrange(3)}.{suffix}"
        host, text = rng.choice(["", "www.", "blog."]) + domain, rng.choice(
            ["", "", "e", "ei ea", "é th", "sch", "ly"]
        )
        trigrams = [f" {word} ".encode() for word in text.split()]
        trigrams = [
            int.from_bytes(word[start : start + 3])
            for word in trigrams
            for start in range(len(word) - 2)
        ]
        buckets = [trigram * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams]
        text_likelihoods = np.exp(
            model.log_probabilities[0][:, buckets].astype(float).sum(axis=1) / 3
        )
        page_features.append(
            (host, domain, suffix, declared, text_likelihoods / text_likelihoods.sum())
        )
        rows.append(
            (
                page_id,
                host,
                (
                    text
                    if declared is None
                    else f"<html lang={model.languages[declared]}>{text}"
                ),
            )
        )
    posteriors = brute_force.language_posteriors(
        page_features, {"de": 0, "fr": 2}, smoothing=4
    )
    expected = [
        (page_id, model.languages[posterior.argmax()], posterior.max())
        for page_id, posterior in enumerate(posteriors)
    ]
    assert_rows_equal(
        identify_languages(make_pages_df(spark, rows), model, 4).select(
            "page_id", "lang", "confidence"
        ),
        expected,
    )
    assert sum(row[2] < 0.9 for row in expected) > 20


def test_keeps_text_after_unclosed_boilerplate_tags_or_between_bare_angle_brackets(
    spark, model
):
    text = generate_text(5, 300, SYLLABLES["fr"])
    menu = generate_text(6, 900, SYLLABLES["en"])
    html_pages = [
        f"<div><nav>Home</div>{text}",
        f"1 < 2 {text} 3 > 2",
        f"{'<aside>' * 20_000}{text}",
    ]
    html_pages += [
        f"<footer>{text}<footer>{menu}</footer>",
        f"<NAV>{'<a>the</a>' * 20_000}</nav >{text}",
    ]
    result = identify_languages(
        make_pages_df(spark, [(1, None, html) for html in html_pages]), model
    )
    assert_rows_equal(result.select("text_lang"), [("fr",)] * len(html_pages))


def test_document_predictions_have_no_label_leakage(spark, tmp_path):
    rows = [
        (seed, generate_text(seed, 80, SYLLABLES[lang]), lang, "web")
        for seed in range(12)
        for lang in ("de", "en")
    ]
    # Duplicate the only French text: a model trained on either copy would predict French for both.
    rows += [
        (99, generate_text(0, 80, SYLLABLES["fr"]) + " schung" * 40, "fr", "web")
    ] * 2
    for name, table_rows in {
        "documents": rows,
        "pages": [(7, None, rows[-1][1])],
    }.items():
        pq.write_table(
            make_arrow_table(table_rows, queries.SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
        )
    result = queries.corpus_languages(spark, str(tmp_path))
    assert_rows_equal(
        result.filter("lang = 'fr'").select("doc_id", "page_id"), [(None, 7)]
    )


def test_discounts_language_declared_by_every_template(spark, model):
    crawl_rows = [
        (None, f"https://{language}-site.com/", make_page_html(language, "en"))
        for language in SYLLABLES
    ] * 30
    result = identify_languages(
        make_pages_df(
            spark, [*crawl_rows, (1, "https://neu.de/", make_page_html(None, "en"))]
        ),
        model,
    )
    assert_rows_equal(
        result.filter("page_id = 1").select("declared_lang", "text_lang", "lang"),
        [("en", None, "de")],
    )


def test_returns_one_row_per_edge_case_page(spark, model):
    # Deliberately malformed URLs and HTML.
    rows = [
        (None, None, None),
        (1, "", "<"),
        (1, "http://", "<html lang="),
        (2, "::", "<p " * 50_000),
    ]
    rows += [(3, "http://localhost", make_page_html("fr", words=60_000))] * 2
    actual = collect_rows(
        identify_languages(with_clashing_columns(make_pages_df(spark, rows)), model)
    )
    assert sorted(str(row[:2]) for row in actual) == sorted(
        str((page_id, "localhost" if page_id == 3 else None)) for page_id, *_ in rows
    )
    assert all(row[4] in SYLLABLES and 1 / 3 <= row[5] <= 1 for row in actual)


def test_handles_arbitrarily_long_numeric_character_references(spark, model):
    # Deliberately corrupted references: one outside the Unicode range, and a zero-padded é.
    rows = [
        (1, None, f"&#{'7' * 5000}; {make_page_html('de')}"),
        (2, None, f"&#{'0' * 5000}233;&ccedil; " * 9),
    ]
    assert_rows_equal(
        identify_languages(make_pages_df(spark, rows), model).select(
            "page_id", "text_lang"
        ),
        [(1, "de"), (2, "fr")],
    )


def test_ties_resolve_to_first_language(spark, model):
    result = identify_languages(make_pages_df(spark, [(1, None, None)]), model)
    assert_rows_equal(result, [(1, None, None, None, "de", 1 / 3)])


def test_handles_empty_inputs(spark, model):
    assert_rows_equal(identify_languages(make_pages_df(spark, []), model), [])
    result = identify_languages(
        make_pages_df(spark, [(1, "a.de", make_page_html("de", "de"))]),
        train_text_model(documents(spark, [])),
    )
    assert_rows_equal(result.select("lang"), [(UNDETERMINED,)])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_text_model(
            documents(spark, [(1, "word", language) for language in "abc"]),
            max_languages=2,
        )


def test_identifies_held_out_documents_without_declared_language(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    holdout_df = docs.filter("doc_id % 3 = 0").selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    predictions = collect_rows(
        identify_languages(holdout_df, train_text_model(docs.filter("doc_id % 3 > 0")))
    )
    labels = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    assert sum(labels[row[0]] == row[4] for row in predictions) >= 0.97 * len(
        predictions
    )


def test_sample_predictions_match_page_url_paths_and_document_labels(spark, tiny_dir):
    labels = {
        (None, page_id): url.split("/")[3]
        for page_id, url in read_table_rows(tiny_dir, "pages", "page_id", "url")
    }
    labels |= {
        (doc_id, None): lang
        for doc_id, lang in read_table_rows(tiny_dir, "documents", "doc_id", "lang")
    }
    predictions = collect_rows(
        queries.corpus_languages(spark, tiny_dir).select("doc_id", "page_id", "lang")
    )
    assert len(predictions) == len(labels)
    for null_id_idx in (0, 1):
        is_correct = [
            labels[row[:2]] == row[2] for row in predictions if row[null_id_idx] is None
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)
