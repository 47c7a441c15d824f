"""Model task definitions and retry policy."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsmith.functions import prompts
from pairsmith.functions.text import all_not_null

# Retry policy: exponential backoff (doubling on each attempt) plus random jitter.
MAX_ATTEMPTS = 6
INITIAL_BACKOFF_SECONDS = 1.0
JITTER_SECONDS = 0.6


@dataclass(frozen=True)
class Task:
    """A model request type, defined by its input columns (`shown`), prompt and sampling settings.

    A request is an array holding only the input values of one or more rows. Chat messages are built at
    send time, so the instruction is never shuffled or stored with each row.
    """

    name: str
    shown: tuple[str, ...]
    layout: Callable[[Column, str | None], Column] = field(repr=False)
    instruction: str | None
    temperature: float
    max_output_tokens: int
    pass_no: int | None = None

    def in_pass(self, pass_no: int) -> "Task":
        return replace(self, pass_no=pass_no)

    def with_instruction(self, instruction: str | None) -> "Task":
        return replace(self, instruction=instruction)

    def digest(self) -> str:
        """Hash the configuration that can affect a response: task, pass, instruction and settings, but not row data."""
        return sha256(repr(self).encode()).hexdigest()

    def row_request(self) -> Column:
        """Build a single-row request, or null if any input column is null."""
        return F.when(all_not_null(*self.shown), F.array(F.struct(*self.shown)))

    def messages(self, request: Column) -> Column:
        """Render the request as an array of chat messages with `role` and `content` fields."""
        return self.layout(request, self.instruction)


INJECT = Task(
    "inject",
    shown=("src_en", "mt_de", "target_err"),
    layout=prompts.injection_messages,
    instruction=prompts.DEFAULT_PROMPTS.inject,
    temperature=0.6,
    max_output_tokens=220,
)
REINJECT = replace(INJECT, name="reinject", pass_no=1)
BACKTRANSLATE = Task(
    "backtranslate",
    shown=("mt_de",),
    layout=prompts.backtranslation_messages,
    instruction=prompts.DEFAULT_PROMPTS.backtranslate,
    temperature=0.2,
    max_output_tokens=200,
)
JUDGE = Task(
    "judge",
    shown=("src_en", "mt_de", "bt_en"),
    layout=prompts.judge_messages,
    instruction=prompts.DEFAULT_PROMPTS.judge,
    temperature=0.0,
    max_output_tokens=20,
)
TASKS = (INJECT, REINJECT, BACKTRANSLATE, JUDGE)
