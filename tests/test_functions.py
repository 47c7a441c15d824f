"""Example-based tests for column expressions. All model responses are synthetic."""

import json
import sys

import pytest

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.ratings import response_ratings
from pairsmith.functions.responses import assistant_texts, response_text
from pairsmith.functions.text import WHITESPACE, is_blank, plain_id, strip
from tests.awkward_tables import NO_BREAK, ZERO_WIDTH
from tests.helpers import create_df, reply


def assert_expression_results(spark, expression, expected):
    df = create_df(spark, "value string", [(value,) for value in expected])
    assert dict(df.select("value", expression("value")).collect()) == expected


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }


def test_strip(spark):
    assert_expression_results(
        spark,
        strip,
        {
            None: None,
            WHITESPACE: "",
            f"{WHITESPACE}a {NO_BREAK}à{WHITESPACE}": f"a {NO_BREAK}à",
        },
    )


def test_is_blank(spark):
    assert_expression_results(
        spark,
        is_blank,
        {
            None: True,
            "": True,
            WHITESPACE: True,
            " x ": False,
            ZERO_WIDTH: False,
            "nan": False,
        },
    )


def test_plain_id(spark):
    unchanged_ids = [
        "7.00",
        "-07",
        "0x",
        ".0",
        "nt-007",
        "0\N{ARABIC-INDIC DIGIT SEVEN}",
        "100",
    ]
    normalized_ids = {
        "007": "7",
        " 7\n": "7",
        "70.0": "70",
        "000": "0",
        "0.0": "0",
        "0" + "9" * 50: "9" * 50,
    }
    assert_expression_results(
        spark, plain_id, {**normalized_ids, **{rid: rid for rid in unchanged_ids}}
    )


def test_assistant_texts(spark):
    mixed_output = [
        7,
        {"type": "message", "role": "user", "content": "plain"},
        *json.loads(reply("kept"))["output"],
    ]
    expected = {
        reply(" a ", "", None, "\t", "b\nc"): ["a", "", "b\nc"],
        reply("question", role="user"): [],
        reply("a")[:-1]: [],
        reply({"value": "x"}, 5, "text"): ["text"],
        reply("a", None, {}).replace('"role"', '"id": 1, "id": 2, "role"'): ["a"],
        json.dumps({"output_text": "ignored"}): [],
        json.dumps({"output": mixed_output}): ["kept"],
        None: [],
    }
    assert_expression_results(spark, assistant_texts, expected)


def test_response_text(spark):
    messages = [
        {"type": "reasoning"},
        *json.loads(reply(" a ", "", "b ", role="user"))["output"],
    ]
    invalid_responses = [
        None,
        "",
        "5",
        '[{"output_text": "a"}]',
        '{"output_text": "a"} x',
        "{'output_text': 'a'}",
        "{},{}",
    ]
    invalid_responses += [
        '{"output_text": "a"},null] junk',
        '{"a": 1, "a": 1}]',
        "null",
    ]
    expected = {
        json.dumps({"output_text": " ", "output": messages}): ("output_text", ""),
        json.dumps({"output_text": "", "output": messages}): ("messages", "a \nb"),
        json.dumps({"output_text": 5, "output": "junk"}): ("messages", ""),
        '{"id": 1, "id": 1, "output_text": "old", "output_text": "hi"}': (
            "output_text",
            "hi",
        ),
        reply({"value": "x"}, 5, "text"): ("messages", "text"),
        reply("", "later"): ("first_content", ""),
        **{response: ("invalid", "") for response in invalid_responses},
    }
    assert_expression_results(spark, response_text, expected)


def test_response_ratings(spark):
    valid_texts = [
        "2\t3\t2\t3\t4",
        " 2, 3 ,2,3,4\n",
        f"2  3\n2{NO_BREAK}3 4",
        "2\t3\t2\t3\t4\t",
        "+2\t03\t 2\t3\t4",
    ]
    rejection_reasons = {
        " ": "empty",
        "2,3,2,3,4,": "wrong_count",
        "2\t\t3\t2\t3\t4": "wrong_count",
        "2\t3,2,3,4": "wrong_count",
        "Scores: 2 3 2 3 4": "wrong_count",
        "2 3.0 2 3 9": "not_integer",
        "2,,2,3,4": "not_integer",
        "2 3 2 3 \N{FULLWIDTH DIGIT FOUR}": "not_integer",
        "2 3 2 3 6": "out_of_range",
        "0 3 2 3 4": "out_of_range",
        "-2 3 2 3 4": "out_of_range",
        "2 3 2 3 " + "1" * 40: "out_of_range",
    }
    expected = {reply(text): ("ok", [2, 3, 2, 3, 4]) for text in valid_texts}
    assert_expression_results(
        spark,
        response_ratings,
        expected
        | {reply(text): (reason, None) for text, reason in rejection_reasons.items()},
    )


def test_prompts_from_table(spark):
    prompts_df = create_df(spark, "prompt_texts", [("other", "x"), ("judge", "Rate.")])
    assert Prompts.from_table(prompts_df) == Prompts(None, None, "Rate.")
    assert Prompts.from_table(prompts_df, DEFAULT_PROMPTS) == Prompts(judge="Rate.")


def test_prompts_from_table_rejects_duplicate_tasks(spark):
    prompts_df = create_df(
        spark,
        "prompt_texts",
        [("inject", "a"), ("backtranslate", "b"), ("judge", "c"), ("judge", "d")],
    )
    with pytest.raises(ValueError, match="more than one"):
        Prompts.from_table(prompts_df)
