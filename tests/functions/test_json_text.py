"""Tests for strict JSON parsing. The malformed response bodies are synthetic."""

import json
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.odd_lake import MALFORMED_BODIES
from videolake.functions import json_text
from videolake.schemas import VIDEO_ID_ITEM_SCHEMA

TEXT = st.text('a{}[]"\\/\n\x00é音🎻', max_size=5)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXT, children),
    max_leaves=6,
)
ITEMS = st.lists(VALUES, max_size=3) | st.lists(
    st.dictionaries(TEXT, VALUES, max_size=3), max_size=3
)


def item_ids(body):
    return json_text.parse_response_items(body, VIDEO_ID_ITEM_SCHEMA)["id"]


def test_malformed_body_returns_null_items(evaluate):
    bodies = [
        *MALFORMED_BODIES,
        '{"items": []},{"items": []}',
        '{"items": [],}',
        '{"items": "[]"}',
        '{"items": ""}',
    ]
    bodies += ['{"items":[{"id":"a"}]}],"x":[', '{"items":[]}],"values":[{"items":[]}']
    expected = [None] * len(bodies)
    assert evaluate(item_ids, bodies) == expected
    assert evaluate(json_text.response_item_texts, bodies) == expected
    assert (
        evaluate(
            lambda body: json_text.parse_response(body, VIDEO_ID_ITEM_SCHEMA)["items"],
            bodies,
        )
        == expected
    )


def test_invalid_item_does_not_affect_other_items(evaluate):
    body = '{"items": [{"id": "a"}, 7, null, "", ["x"], {"id": "b"}], "nextPageToken": "t"}'
    assert evaluate(item_ids, [body, ' {\n"items": []\n} ']) == [
        ["a", None, None, None, None, "b"],
        [],
    ]
    (page,) = evaluate(
        lambda text: json_text.parse_response(text, VIDEO_ID_ITEM_SCHEMA), [body]
    )
    assert (len(page["items"]), page["nextPageToken"]) == (6, "t")


@given(st.lists(ITEMS, min_size=15), st.booleans(), st.sampled_from([None, 2]))
def test_item_texts_round_trip(evaluate, responses, ensure_ascii, indent):
    bodies = [
        json.dumps({"items": items}, ensure_ascii=ensure_ascii, indent=indent)
        for items in responses
    ]
    for texts, items in zip(
        evaluate(json_text.response_item_texts, bodies), responses, strict=True
    ):
        assert [json.loads(text) for text in texts] == items
        assert not any("\n" in text for text in texts)


def test_item_texts_preserve_numeric_precision_and_unescape_non_ascii(evaluate):
    bodies = [
        '{"items": [{"n": 0.12345678901234567890123}]}',
        json.dumps({"items": [{"title": "é音🎻"}]}),
    ]
    (number_json,), (title_json,) = evaluate(json_text.response_item_texts, bodies)
    assert json.loads(number_json, parse_float=Decimal) == {
        "n": Decimal("0.12345678901234567890123")
    }
    assert "é音🎻" in title_json


def test_item_texts_preserve_values_unsupported_by_parser_types(evaluate):
    items = [
        r'{"cut":"\ud83d"}',
        '{"n":1e400}',
        f'{{"n":{10**42 + 1},"t":"🎻"}}',
        r'{"path":"\\u00e9"}',
    ]
    dup_keys = r'{"t":"\ud83c\udfbb","t":"\\\u00e9"}'
    nested = "[" * 40 + "]" * 40
    bodies = [
        f'{{"x":{{"items":[1]}},"items":[{item}],"y":"items"}}'
        for item in (",".join(items), dup_keys, nested)
    ]
    assert evaluate(json_text.response_item_texts, bodies) == [
        items,
        [r'{"t":"🎻","t":"\\é"}'],
        [nested],
    ]


def test_large_item_is_not_truncated(evaluate):
    item = {"lines": "é\n" * 200_000, "tags": [{"a": ""}] * 200_000}
    ((text,),) = evaluate(
        json_text.response_item_texts, [json.dumps({"items": [item]})]
    )
    assert json.loads(text) == item


def test_parse_json_array_requires_single_well_formed_array(evaluate):
    texts = ['[{"id": "a"}, null]', "[]", '{"id": "a"}', '[{"id": "a"}', "[] []", ""]
    elements = evaluate(
        lambda text: json_text.parse_json_array(text, VIDEO_ID_ITEM_SCHEMA)["id"], texts
    )
    assert elements == [["a", None], [], None, None, None, None]
