"""Split conversations into token-limited training windows using only DataFrame operations.

A turn is rendered as `<s>role<sep>text</s>`. In roles and texts, backslashes are doubled and a
backslash is inserted after the first character of every control string. This escaping is
reversible and prevents a text from injecting a turn.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column
from macroseries.llm.corpus import text_or_empty
from macroseries.operators.long_series import Windows, apply_per_series

TURN_START = "<s>"
ROLE_END = "<sep>"
TURN_END = "</s>"
# This template's delimiters, plus those used by other common chat templates.
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|",
)

# Three delimiters plus the role.
_TURN_OVERHEAD_TOKENS = 4
_TOKEN_PATTERN = r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|[^ ]"
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `tokens` in total, with history capped by `history_turns` and `history_tokens`.

    A new window also starts at every multiple of `max_turns` turns, so the chunks between these
    boundaries can be processed independently.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    max_turns: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.max_turns) < 1
            or min(self.history_turns, self.history_tokens) < 0
        ):
            raise ValueError(
                "A window needs a token and a turn, and history cannot be negative."
            )


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return F.regexp_replace(text, rf"(?=\\|{control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per six letters of a word, three digits, or other non-space character."""
    return F.regexp_count(text, F.lit(_TOKEN_PATTERN))


def format_windows(
    turns: DataFrame,
    budget: WindowBudget | None = None,
    text_tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Split conversations, given as rows of `conv_id`, `turn`, `role` and `text`, into windows.

    Each window contains the conversation's opening system turn, if any, as much recent history
    as the budget allows, and then as many complete new turns as fit. The output columns are:

    - `conv_id`, `first_turn` (the zero-based position of the first new turn) and `text`;
    - `n_turns`, of which the first `n_repeated` are repeated from earlier windows;
    - `loss_spans`, the `start` and `end` in code points of each new assistant text, so that every
      response is trained on exactly once;
    - `n_tokens` and `over_budget`. Turns are never split, so an oversized turn gets its own
      over-budget window, shared only with the system turn.

    `text_tokens` gives each text's token count from a real tokenizer; by default it is estimated.
    Duplicate rows count as separate turns. Ties in `turn` are broken by role and text, and null
    turns sort last. Null roles are treated as empty. Rows with a null `conv_id` form one
    conversation.
    """
    budget = budget or WindowBudget()
    n_tokens = (
        estimate_tokens(text_or_empty())
        if text_tokens is None
        else as_column(text_tokens)
    )
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        (F.coalesce(n_tokens, F.lit(0)).cast("long") + _TURN_OVERHEAD_TOKENS).alias(
            "tokens"
        ),
    )

    def build_chunks(df: DataFrame, windows: Windows) -> DataFrame:
        indexed_turns = windows(
            df, ["conversation"], ["turn", "role", "text"], lambda _: {}
        )
        return _chunk_conversations(indexed_turns, budget)

    return _split_into_windows(
        apply_per_series(normalized, ["conversation"], build_chunks), budget
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted window into the original `role` and `text` of each turn."""
    pattern = f"(?s){TURN_START}(.*?){ROLE_END}(.*?){TURN_END}"
    return F.zip_with(
        *(F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)),
        lambda role, body: F.struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def _render_header() -> Column:
    return F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))


def _render_turn() -> Column:
    return F.concat(_render_header(), escape(F.col("text")), F.lit(TURN_END))


def _chunk_conversations(indexed_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per `max_turns` turns, with prefix sums of token and character counts.

    The system turn and preceding history are copied into each chunk to make it self-contained.
    """
    position = F.col("position")
    is_system = (position == 0) & (F.col("role") == "system")
    context_end = F.when(is_system, F.col("series_rows")).otherwise(
        position + budget.history_turns
    )
    bounds = [position, F.least(context_end, F.col("series_rows") - 1)]
    replicated = indexed_turns.select(
        "conversation",
        "position",
        is_system.alias("is_system"),
        F.when(is_system, F.struct(_render_turn().alias("text"), "tokens")).alias(
            "system"
        ),
        # The system turn is prepended to every window later, so it has zero length here.
        F.when(is_system, "").otherwise(_render_turn()).alias("rendered"),
        F.when(is_system, 0).otherwise(F.col("tokens")).alias("tokens"),
        F.when(F.col("role") == "assistant", F.length(_render_header())).alias(
            "target_at"
        ),
        F.explode(F.sequence(*(F.floor(n / budget.max_turns) for n in bounds))).alias(
            "stretch"
        ),
    )
    cumulative_window = Window.partitionBy("conversation", "stretch").orderBy(
        "position"
    )
    with_totals = replicated.withColumns(
        {
            "tokens_to": F.sum("tokens").over(cumulative_window),
            "chars_to": F.sum(F.length("rendered")).over(cumulative_window),
        }
    )
    turn = F.struct(
        *["position", "is_system", "rendered", "target_at", "tokens_to", "chars_to"],
        (F.col("tokens_to") - F.col("tokens")).alias("tokens_from"),
        (F.col("chars_to") - F.length("rendered")).alias("chars_from"),
    )
    return with_totals.groupBy("conversation", "stretch").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.max("system").alias("system"),
    )


def _split_into_windows(chunks: DataFrame, budget: WindowBudget) -> DataFrame:
    turns = F.col("turns")
    system_text = F.coalesce("system.text", F.lit(""))
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    capacity = budget.tokens - system_tokens

    def start_window(turn: Column) -> Column:
        """Start a span at the earliest turn that fits as history for `turn`."""
        candidates = F.filter(
            turns,
            lambda prev: (prev.position >= turn.position - budget.history_turns)
            & (turn.tokens_from - prev.tokens_from <= budget.history_tokens)
            & (
                (turn.tokens_to - prev.tokens_from <= capacity)
                | (prev.position == turn.position)
            ),
        )
        return F.struct(
            candidates[0].dropFields("rendered").alias("origin"),
            turn.position.alias("first"),
            turn.position.alias("last"),
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        span = F.element_at(spans, -1)
        is_empty = (span.first == 0) & (turn.tokens_from == 0)
        return F.when(
            is_empty | (turn.tokens_to - span.origin.tokens_from <= capacity),
            F.concat(
                F.slice(spans, 1, F.size(spans) - 1),
                F.array(span.withField("last", turn.position)),
            ),
        ).otherwise(F.concat(spans, F.array(start_window(turn))))

    def render_window(span: Column) -> Column:
        included = F.filter(
            turns, lambda t: t.position.between(span.origin.position, span.last)
        )
        targets = F.filter(
            included, lambda t: (t.position >= span.first) & t.target_at.isNotNull()
        )
        char_offset = F.length(system_text) - span.origin.chars_from
        adds_system = (F.col("system").isNotNull() & ~span.origin.is_system).cast(
            "long"
        )
        n_tokens = (
            system_tokens
            + F.element_at(included, -1).tokens_to
            - span.origin.tokens_from
        )
        return F.struct(
            span.first.alias("first_turn"),
            (span.last - span.origin.position + 1 + adds_system).alias("n_turns"),
            (span.first - span.origin.position + adds_system).alias("n_repeated"),
            n_tokens.alias("n_tokens"),
            (n_tokens > budget.tokens).alias("over_budget"),
            F.concat(system_text, F.array_join(included.rendered, "")).alias("text"),
            F.transform(
                targets,
                lambda t: F.struct(
                    (char_offset + t.chars_from + t.target_at).alias("start"),
                    (char_offset + t.chars_to - len(TURN_END)).alias("end"),
                ),
            ).alias("loss_spans"),
        )

    new = F.filter(turns, lambda t: t.position >= F.col("stretch") * budget.max_turns)
    spans = F.aggregate(
        F.slice(new, 2, budget.max_turns), F.array(start_window(new[0])), add_turn
    )
    return chunks.select(
        "conversation.conv_id", F.inline(F.transform(spans, render_window))
    )
