"""Feature extraction for translation pairs: tokens that encode the differences between two texts.

A linear model cannot compare two texts by itself, so the differences that signal critical errors are
encoded explicitly: mismatched names and numbers, added or dropped negations, and changes in length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsmith.functions.once import let

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++|,"
# English and German negation words.
_NEGATIONS = (
    "not no never none cannot without nicht nichts nie niemals kein keine keinem keinen keiner keines ohne"
).split()


def extract_diff_features(source_col: str, target_col: str) -> Column:
    """Return feature tokens for the differences between two text columns, each prefixed with the target's name."""

    def feature(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{target_col} {kind} "), value.cast("string"))

    def clipped_feature(kind: str, value: Column, limit: int) -> Column:
        """Return a feature token for a numeric value clipped to [-limit, limit]."""
        return feature(kind, F.greatest(F.lit(-limit), F.least(F.lit(limit), value)))

    def unmatched_features(kind: str, words: Column) -> Column:
        """Return one feature per unmatched word, plus count features for numbers and capitalized words."""
        joined = F.concat(F.lit(" "), F.array_join(words, " "))
        n_numbers, n_capitalized = (
            F.regexp_count(joined, F.lit(f" {pattern}"))
            for pattern in ("[0-9]", r"\p{Lu}")
        )
        return F.concat(
            F.transform(words, lambda word: feature(kind, word)),
            F.array(clipped_feature(f"{kind} numbers", n_numbers, 2)),
            F.array_repeat(
                feature(kind, F.lit("a capital")), F.least(F.lit(8), n_capitalized)
            ),
        )

    def build_features(word_arrays: Column) -> Column:
        source, target = word_arrays[0], word_arrays[1]

        def count_delta(*terms: str) -> Column:
            n_src, n_tgt = (
                F.size(F.filter(words, lambda word: word.isin(*terms)))
                for words in (source, target)
            )
            return n_tgt - n_src

        return F.concat(
            let(
                F.array_except(source, target),
                lambda removed: unmatched_features("lost", removed),
            ),
            let(
                F.array_except(target, source),
                lambda added: unmatched_features("added", added),
            ),
            F.array(
                clipped_feature("negations", count_delta(*_NEGATIONS), 2),
                clipped_feature("commas", count_delta(","), 2),
                clipped_feature("length", F.size(target) - F.size(source), 6),
            ),
        )

    texts = (F.coalesce(name, F.lit("")) for name in (source_col, target_col))
    return let(
        F.array(
            *(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0) for text in texts)
        ),
        build_features,
    )


def surface_mismatch(source: Column, translation: Column) -> Column:
    """Baseline detector: flag pairs whose numbers differ, or where only one text contains 'not' or 'nicht'."""
    src_numbers, tgt_numbers = (
        F.regexp_extract_all(text, F.lit("[0-9]+"), 0) for text in (source, translation)
    )
    same_numbers = F.sort_array(F.array_distinct(src_numbers)) == F.sort_array(
        F.array_distinct(tgt_numbers)
    )
    return ~same_numbers | (source.contains(" not ") != translation.contains(" nicht "))
