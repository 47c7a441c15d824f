"""Text extraction from a model's JSON response.

A response has the shape `{"output_text": ..., "output": [{"type", "role", "content": [{"text"}]}]}`.
Any field may be missing, and the response may be null, truncated or an error page. None of these cases raises.
Only string values are treated as text. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsmith.functions.once import built_once, let
from pairsmith.functions.text import strip

_RESPONSES_DDL = (
    "array<struct<output_text: variant, seal: string, "
    "output: array<struct<type: string, role: string, content: array<struct<text: variant>>>>>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@built_once
def _parse_response(response: Column | str) -> Column:
    """Parse the response into a struct. Return null unless it is exactly one JSON object."""

    def parse_single_object(sentinel: Column) -> Column:
        # Spark stops parsing after the first JSON value, so append a sentinel that the response cannot contain
        # (its own hash). Finding it in second position proves there is no trailing data.
        wrapped_json = F.concat(
            F.lit("["), response, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
        )
        # The variant parser tolerates items of any shape; the `from_json` fallback tolerates duplicate keys.
        variant_result = F.try_variant_get(
            F.try_parse_json(wrapped_json), "$", _RESPONSES_DDL
        )
        values = F.coalesce(
            variant_result,
            F.from_json(wrapped_json, _RESPONSES_DDL, _STRICT_JSON_OPTIONS),
        )
        return let(
            values,
            lambda parsed: F.when(
                F.get(parsed, 1)["seal"] == sentinel, F.get(parsed, 0)
            ),
        )

    return let(F.xxhash64(response).cast("string"), parse_single_object)


def _string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, and null otherwise."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _filter_messages(parsed: Column) -> Column:
    return F.filter(parsed["output"], lambda item: item["type"] == "message")


def _extract_content_texts(items: Column) -> Column:
    """Return the items' non-empty texts, in item order and then content order."""
    texts = F.transform(
        F.flatten(F.array_compact(items["content"]))["text"], _string_or_null
    )
    return F.coalesce(F.filter(texts, lambda text: text != ""), F.array())


@built_once
def assistant_texts(response: Column | str) -> Column:
    """Return the stripped texts of the assistant messages as a non-null array.

    Empty texts are dropped before stripping, so a whitespace-only text keeps its position as ''.
    """
    messages = F.filter(
        _filter_messages(_parse_response(response)),
        lambda item: item["role"] == "assistant",
    )
    return F.transform(_extract_content_texts(messages), strip)


@built_once
def response_text(response: Column | str) -> Column:
    """Extract one stripped string from the response, as a struct of `taken_from` and `text` (both non-null)."""

    def build_result(source: str, text: Column) -> Column:
        return F.struct(F.lit(source).alias("taken_from"), strip(text).alias("text"))

    def select_text(parsed: Column) -> Column:
        output_text = _string_or_null(parsed["output_text"])
        first_content = _string_or_null(
            F.get(F.get(parsed["output"], 0)["content"], 0)["text"]
        )
        return (
            F.when(parsed.isNull(), build_result("invalid", F.lit("")))
            .when(output_text != "", build_result("output_text", output_text))
            .when(
                first_content.isNotNull(), build_result("first_content", first_content)
            )
            .otherwise(
                build_result(
                    "messages",
                    F.array_join(
                        _extract_content_texts(_filter_messages(parsed)), "\n"
                    ),
                )
            )
        )

    return let(_parse_response(response), select_text)
