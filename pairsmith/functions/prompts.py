"""Chat message builders for the three model tasks. Values are inserted verbatim, and no request includes `label`."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INJECT_PROMPT = """\
You make test cases for a checker of translations. Every user message has an English sentence, its \
correct German translation and an error code. Reply to each with one message that holds nothing but the \
German, changed as little as possible so that it has this error:

NAM: a person, place or organisation is garbled, left out or exchanged.
NUM: a quantity, unit, date or time is wrong.
SEN: a negation or an attitude is reversed.
SAF: wording that matters for health or safety is lost or altered.
TOX: mildly offensive wording appears that the English does not have."""

_BACKTRANSLATE_PROMPT = "Say in English exactly what this German says, and keep any mistakes. Add no comment."

_JUDGE_PROMPT = """\
Compare the translation with its source, helped by the back-translation. Give a whole number from 1 to 5 \
on each scale, and keep 1 and 5 for clear cases.

error_obviousness: 1 if any reader sees the error at once, 5 if it is all but invisible.
error_severity: 1 if it could do no harm, 5 if it reverses what was intended.
localization_complexity: 1 if it sits in one word, 5 if it runs through the whole structure.
contextual_dependency: 1 if the sentence alone shows it, 5 if it takes an expert or the whole document.
adequacy_deviation: 1 if the meaning hardly moves, 5 if it becomes untrue.

Reply with just the five numbers, in this order, with a tab between them."""


@dataclass(frozen=True)
class Prompts:
    """The fixed instruction for each task. Repair passes reuse the first pass's instruction."""

    inject: str | None = _INJECT_PROMPT
    backtranslate: str | None = _BACKTRANSLATE_PROMPT
    judge: str | None = _JUDGE_PROMPT

    @classmethod
    def from_table(
        cls, prompts_df: DataFrame, fallback: "Prompts | None" = None
    ) -> "Prompts":
        """Load prompts from a table with one row per `task`. Missing tasks use the `fallback` prompt, or None."""
        tasks = [field.name for field in fields(cls)]
        instructions_df = prompts_df.filter(F.col("task").isin(tasks)).select(
            "task", "instruction"
        )
        rows = instructions_df.take(len(tasks) + 1)
        if len(instructions_by_task := dict(rows)) < len(rows):
            raise ValueError("The prompt table has more than one row for a task")
        return cls(
            *(
                instructions_by_task.get(task, getattr(fallback, task, None))
                for task in tasks
            )
        )


DEFAULT_PROMPTS = Prompts()


def _concat_text(*parts: Column | str | None) -> Column:
    """Concatenate string literals and columns. The result is null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _build_message(role: str, *content: Column | str | None) -> Column:
    """Build a chat message struct whose content concatenates the given string literals and columns."""
    return F.struct(F.lit(role).alias("role"), _concat_text(*content).alias("content"))


def injection_messages(rows: Column, instruction: str | None) -> Column:
    """Build a system message followed by one user message per struct of `src_en`, `mt_de` and `target_err`."""

    def build_user_message(row: Column) -> Column:
        return _build_message(
            "user",
            _concat_text("Source (EN): ", row["src_en"], "\n"),
            _concat_text("German (DE): ", row["mt_de"], "\n"),
            _concat_text("Inject error type: ", row["target_err"]),
        )

    return F.concat(
        F.array(_build_message("system", instruction)),
        F.transform(rows, build_user_message),
    )


def backtranslation_messages(rows: Column, instruction: str | None) -> Column:
    """Build one message from a row's German text. The source is omitted, or the model would correct the error."""
    return F.array(_build_message("user", instruction, "\n\nDE: ", rows[0]["mt_de"]))


def judge_messages(rows: Column, instruction: str | None) -> Column:
    """Build one message with a row's source, translation and back-translation, followed by the rubric."""
    texts = (
        _concat_text("Source (src_en): ", rows[0]["src_en"], "\n"),
        _concat_text("Translation (mt_de): ", rows[0]["mt_de"], "\n"),
        _concat_text("Back-translation (bt_en): ", rows[0]["bt_en"], "\n\n"),
    )
    return F.array(_build_message("user", *texts, instruction))
