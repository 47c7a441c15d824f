"""Parsing and validation of the five ratings. Validation is all-or-nothing, and scores are never clamped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsmith.functions.once import built_once, let
from pairsmith.functions.responses import response_text
from pairsmith.functions.text import WHITESPACE, strip
from pairsmith.schemas import RATINGS, SCORES

_SCORE_PATTERN = f"[{SCORES[0]}-{SCORES[-1]}]"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_IN_RANGE_INTEGER_PATTERN = rf"\+?0*{_SCORE_PATTERN}"

# Reasons a judge's reply can fail to parse.
REPLY_PARSE_ERRORS = ("empty", "wrong_count", "not_integer", "out_of_range")


def on_scale(score: Column) -> Column:
    """Return true for a score from 1 to 5, and false for any other value, including null."""
    return F.coalesce(score.between(SCORES[0], SCORES[-1]), F.lit(False))


def _all_match(tokens: Column, pattern: str) -> Column:
    return F.forall(tokens, lambda token: token.rlike(rf"\A{pattern}\z"))


def _build_parse_result(verdict: Column | str, scores: Column | None = None) -> Column:
    return F.struct(
        F.lit(verdict).alias("verdict"),
        F.lit(scores).cast("array<int>").alias("scores"),
    )


def _split_reply(reply: Column) -> Column:
    """Split a reply on a single delimiter type, in order of precedence: tabs, commas, then runs of whitespace."""
    tokens = (
        F.when(reply == "", F.array())
        .when(reply.contains("\t"), F.split(reply, "\t"))
        .when(reply.contains(","), F.split(reply, ","))
        .otherwise(F.split(reply, f"[{WHITESPACE}]+"))
    )
    return F.transform(tokens, strip)


def _validate_tokens(tokens: Column) -> Column:
    return (
        F.when(F.size(tokens) == 0, "empty")
        .when(F.size(tokens) != len(RATINGS), "wrong_count")
        .when(_all_match(tokens, _IN_RANGE_INTEGER_PATTERN), "ok")
        .when(_all_match(tokens, _INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )


@built_once
def reply_ratings(reply: Column | str) -> Column:
    """Parse a judge's stripped reply into a struct of `verdict` and `scores` (null unless the verdict is 'ok')."""

    def validate(tokens: Column) -> Column:
        return let(
            _validate_tokens(tokens),
            lambda verdict: _build_parse_result(
                verdict, F.when(verdict == "ok", tokens)
            ),
        )

    return let(let(reply, _split_reply), validate)


def response_ratings(response: Column | str) -> Column:
    """Extract the text of a judge's response and parse it with `reply_ratings`."""
    return reply_ratings(response_text(response)["text"])


@built_once
def reply_fault(column: str) -> Column:
    """Describe an unparseable reply as a struct of `reply`, `reason`, `n_values` and the first `bad_value`, if any."""
    reply = F.col(column)

    def build_error_details(tokens: Column) -> Column:
        def find_first_mismatch(pattern: str) -> Column:
            return F.get(
                F.filter(tokens, lambda token: ~token.rlike(rf"\A{pattern}\z")), 0
            )

        bad_value = F.coalesce(
            find_first_mismatch(_INTEGER_PATTERN),
            find_first_mismatch(_IN_RANGE_INTEGER_PATTERN),
        )
        return F.struct(
            reply.alias("reply"),
            _validate_tokens(tokens).alias("reason"),
            F.size(tokens).alias("n_values"),
            F.when(F.size(tokens) == len(RATINGS), bad_value).alias("bad_value"),
        )

    return let(_split_reply(reply), build_error_details)


def parse_rating_fields() -> Column:
    """Parse a file's five rating fields into a struct of `verdict` and `scores`.

    Tools that store nullable integer columns as floats write 2 as '2.0', so both formats are accepted.
    """

    def validate(fields: Column) -> Column:
        digits = F.transform(fields, lambda field: F.substring_index(field, ".", 1))
        return (
            F.when(
                _all_match(fields, rf"{_SCORE_PATTERN}(?:\.0)?"),
                _build_parse_result("rated", digits),
            )
            .when(F.size(F.array_compact(fields)) == 0, _build_parse_result("unrated"))
            .otherwise(_build_parse_result("invalid"))
        )

    return let(F.array(*map(strip, RATINGS)), validate)


def normalize_score(rating: str) -> Column:
    """Normalize a score such as 2, '2' or '2.0' to a single-digit string, or null if it is invalid."""
    return F.nullif(
        F.regexp_extract(
            strip(F.col(rating).cast("string")), rf"\A({_SCORE_PATTERN})(?:\.0)?\z", 1
        ),
        F.lit(""),
    )


def rating_columns(scores: Column) -> dict[str, Column]:
    """Unpack an array of scores into the five rating columns, keyed by name."""
    return {rating: F.get(scores, index) for index, rating in enumerate(RATINGS)}
