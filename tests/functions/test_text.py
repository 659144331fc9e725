"""Tests for language codes, title tokenization, tag normalization and link extraction."""

from videolake.functions import text


def test_recode_language_requires_exact_match(evaluate):
    assert evaluate(text.recode_language, ["en", "EN", "en-US", " en", "", None]) == [
        "EN",
        *["None"] * 5,
    ]


def test_recode_language_accepts_custom_mapping(evaluate):
    recoded = evaluate(
        lambda language: text.recode_language(language, {"ja": "JA", "de": "DE"}, "?"),
        ["de", "en"],
    )
    assert recoded == ["DE", "?"]


def test_base_language_trims_lowercases_and_drops_region(evaluate):
    assert evaluate(text.base_language, [" en_GB ", "EN-us", "-x", "", None]) == [
        "en",
        "en",
        "",
        "",
        None,
    ]


def test_title_terms_are_sequences_of_letters_marks_and_digits(evaluate):
    titles = ["Café No.2, no_2!", "音楽🎻Живая", "?!", None]
    assert evaluate(text.title_terms, titles) == [
        ["café", "no", "2"],
        ["音楽", "живая"],
        [],
        None,
    ]


def test_clean_tags_normalizes_only_case_and_surrounding_spaces(evaluate):
    tags = [[" Live ", "live", None, "", " ", "\tlive", "two  words"], [], None]
    assert evaluate(text.clean_tags, tags, "array<string>") == [
        ["live", "\tlive", "two  words"],
        [],
        None,
    ]


def test_linked_ids_are_matched_greedily(evaluate):
    url = text.WATCH_URL
    descriptions = [
        f"{url}a-B_1. Again: {url}a-B_1",
        f"{url}x{url}y",
        f"{url} {url.replace('.', 'x')}z",
        None,
    ]
    assert evaluate(text.linked_ids, descriptions) == [
        ["a-B_1"],
        ["xhttps", "y"],
        [],
        None,
    ]
