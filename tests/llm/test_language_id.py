"""Test that language identification falls back to weaker signals when stronger ones are absent."""

import pytest

from meterhouse.llm.corpus import read_table
from meterhouse.llm.language_id import fit_text_model, identify_languages
from meterhouse.runtime.session import create_local_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
TEXTS = {
    "en": "the weather was nice and we walked through the old town with our friends",
    "de": "das wetter war schön und wir sind mit unseren freunden durch die altstadt gegangen",
    "fr": "il faisait beau et nous avons traversé la vieille ville avec nos amis",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TEXTS.items(),
        ("EN-gb", "the"),
        (None, "no language"),
        ("fr", None),
        ("", "x"),
    ]
    return fit_text_model(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def test_signal_precedence_is_text_markup_host_domain_suffix(spark, model):
    crawl = [("http://news.example.com/", TEXTS["en"])] * 60
    crawl += [("http://de.example.com/", TEXTS["de"])] * 20
    crawl += [("http://www.sample.co.uk/", TEXTS["fr"])] * 20
    cases = [
        ("de", "http://news.example.com/", f'<html lang="fr"><p>{TEXTS["de"]}</p>'),
        (
            "de",
            None,
            f"<script>{TEXTS['en'] * 9}</script>{'<br>' * 50_000}{TEXTS['de']}",
        ),
        ("fr", "http://other.example.org/", "<HTML class=a LANG='FR-ca'><p>42</p>"),
        ("fr", None, '<meta content="fr" http-equiv="Content-Language">'),
        ("de", "HTTPS://someone@DE.example.com:8080/a?b", None),
        ("fr", "http://shop.sample.co.uk", ""),
        ("de", "unheard.example.at/page", "<p>"),
        ("en", None, None),
    ]
    rows = [
        (n, url, html)
        for n, (url, html) in enumerate([page[1:] for page in cases] + crawl)
    ]
    result = identify_languages(
        create_local_dataframe(spark, rows + rows[:3], PAGE_SCHEMA), model
    )
    actual = result.orderBy("page_id").collect()
    assert len(actual) == len(rows) and all(
        1 / 3 <= row.confidence <= 1 for row in actual
    )
    assert [row.lang for row in actual[: len(cases)]] == [page[0] for page in cases]
    assert actual[4][3:] == (None, None, "de.example.com")


def test_extracts_body_text_despite_unclosed_tags_and_custom_elements(spark, model):
    body = f"<p>{TEXTS['de']}</p>"
    boilerplate = TEXTS["en"] * 9
    htmls = [
        f"<nav>{body}",
        f"<FOOTER class=a>{body}",
        f"<nav-bar>1</nav-bar>{body}",
        f"<script-box>{body}</script-box>",
        f"<style-guide>1</style-guide>{body}",
        f"<nav>{body}<nav>{boilerplate}</nav>",
        f"{'<nav><footer>' * 50_000}{body}",
        f"<nav id=a>{'<br>' * 50_000}{boilerplate}</NAV >{body}<footer>{boilerplate}</footer>",
        f"<nav>{boilerplate}<nav>{boilerplate}</nav>{boilerplate}</nav>{body}",
        f"{body}<script>{boilerplate}",
        f"{body}<style media=a>{boilerplate}",
        f"{body}<!--{boilerplate}",
    ]
    pages = create_local_dataframe(
        spark, [(n, None, html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    actual = identify_languages(pages, model).orderBy("page_id").collect()
    assert [row.text_lang for row in actual] == ["de"] * len(htmls)


def test_handles_empty_input_and_untrained_model(spark, model):
    assert identify_languages(
        create_local_dataframe(spark, [], PAGE_SCHEMA), model
    ).isEmpty()
    untrained = fit_text_model(
        create_local_dataframe(spark, [], "lang string, text string")
    )
    pages = create_local_dataframe(
        spark, [(1, "http://example.com", "words"), (None, None, "x")], PAGE_SCHEMA
    )
    assert [row.lang for row in identify_languages(pages, untrained).collect()] == [
        "und"
    ]


def test_text_only_accuracy_on_held_out_documents(spark, sample):
    docs = read_table(spark, sample("sf0.01").folder, "documents")
    pages = docs.where("doc_id % 2 = 1").selectExpr(
        "doc_id AS page_id",
        "string(NULL) AS url",
        "text AS html",
        "lang AS truth",
        "1 AS vote",
    )
    predictions = identify_languages(
        pages, fit_text_model(docs.where("doc_id % 2 = 0"))
    )
    assert (
        predictions.join(pages, "page_id").where("lang = truth").count()
        >= 0.98 * pages.count()
    )
