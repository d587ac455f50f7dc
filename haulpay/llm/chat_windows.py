"""Format conversations as training windows within a token budget, using only DataFrame functions.

Prefix sums of the token counts determine how many whole turns fit in a window. Each subsequent
window repeats the system turn and some recent history. Repeated turns are excluded from the loss
mask, so every assistant message is a training target exactly once and appears with its context.

The prefix sums also split each conversation into *segments* (the ``stretch`` column) of a few dozen
token budgets, which are windowed independently. No row or task has to hold an entire conversation,
regardless of its length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.llm.chat_template import ChatTemplate
from haulpay.operators.windows import GroupAggregates, RunningSums, split_hot_keys

SYSTEM, ASSISTANT = "system", "assistant"

_CONVERSATION_KEYS = ("conv_id",)
_SORT_COLUMNS = (*_CONVERSATION_KEYS, "is_unnumbered", "turn", "role", "text", "copy")
_TOKEN_PATTERN = r" ?\p{L}{1,4}| ?\p{N}{1,3}| ?\S|\s{1,8}"


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count as one token per four letters, three digits or symbol."""
    return F.regexp_count(text, F.lit(_TOKEN_PATTERN))


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: Maximum tokens per window, including delimiters and repeated turns.
        history_turns: Maximum earlier turns repeated in a window, excluding the system turn.
        history_tokens: Maximum total tokens in those history turns.
        stretch: Segment length as a multiple of ``tokens``. Windows also end at segment boundaries.
        count_tokens: Function that counts the tokens in a formatted turn.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    stretch: int = 64
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.stretch) < 1
            or min(self.history_turns, self.history_tokens) < 0
        ):
            raise ValueError(
                "tokens and stretch must be positive, and history not negative"
            )


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    The output columns are ``conv_id``, ``first_turn`` (zero-based index of the first non-repeated
    turn), ``repeated_turns`` (number of turns repeated before it), the formatted ``text``,
    ``n_tokens`` and ``loss_spans`` (``start`` and ``end`` code point offsets of each assistant
    message to train on).

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, a null role or text is treated as empty, and all rows with a null ID form one
    conversation. A system turn is repeated in later windows if it is the first turn and is smaller
    than the budget. Text is never truncated: an oversized turn gets a window without history, whose
    ``n_tokens`` exceeds the budget. Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        F.col("turn").isNull().alias("is_unnumbered"),
        *(F.col(name).cast("string").alias(name) for name in ("role", "text")),
    ).fillna("", ["role", "text"])
    # The first turn is attached to every row, so include its text only if it will be repeated.
    is_retained = (F.col("role") == SYSTEM) & (F.col("tokens") < budget.tokens)
    system_turn = F.when(is_retained, F.struct("text", "tokens")).alias("system")
    first_turn = F.struct("is_unnumbered", "turn", "role", system_turn)
    with_totals = (
        split_hot_keys(normalized_df, "conv_id")
        .transform(lambda df: _with_token_counts(df, budget, template))
        .stage_hot()
        .with_windows(
            _SORT_COLUMNS,
            RunningSums(
                _CONVERSATION_KEYS,
                {"turns_so_far": F.lit(1), "tokens_so_far": "tokens"},
            ),
            GroupAggregates(_CONVERSATION_KEYS, {"opener": (F.min, first_turn)}),
        )
    )
    windows = with_totals.transform(
        lambda df: _build_windows(_split_into_segments(df, budget), budget)
    )
    return _render_windows(windows.union(), template)


def parse_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's ``text`` and add its non-repeated ``turns`` and its ``targets``.

    Targets are the texts covered by the loss mask. Both columns are unescaped, so reading a
    conversation's windows in ``first_turn`` order recovers every turn and every assistant message
    exactly once.
    """

    def extract_target(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    turns = F.filter(
        template.parse(F.col("text")), lambda _, i: i >= F.col("repeated_turns")
    )
    return windows_df.withColumns(
        {"turns": turns, "targets": F.transform("loss_spans", extract_target)}
    )


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    return F.concat(
        template.opening(role), template.escape(text), F.lit(template.closing)
    )


def _with_token_counts(
    turns_df: DataFrame, budget: WindowBudget, template: ChatTemplate
) -> DataFrame:
    """Add ``tokens`` and a ``copy`` tiebreaker that lets duplicate rows be split across chunks."""
    raw_count = budget.count_tokens(
        _render_turn(F.col("role"), F.col("text"), template)
    )
    tokens = F.greatest(raw_count.cast("long"), F.lit(1))
    return turns_df.withColumns(
        {"tokens": tokens, "copy": F.monotonically_increasing_id()}
    )


def _split_into_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per segment with its ``system`` turn and ``turns``, history overlap first."""
    start = F.col("tokens_so_far") - F.col("tokens")
    segment_size = budget.stretch * budget.tokens
    overlap = min(budget.history_tokens, budget.tokens)
    own_segment = F.floor(start / segment_size)
    last_segment = F.floor((start + overlap) / segment_size)
    turn = F.struct(
        (F.col("turns_so_far") - 1).alias("place"),
        start.alias("start"),
        F.col("tokens_so_far").alias("end"),
        (F.col("stretch") == own_segment).alias("is_own"),
        "role",
        "text",
    )
    return (
        turns_df.withColumn("stretch", F.explode(F.sequence(own_segment, last_segment)))
        .groupBy("conv_id", "stretch")
        .agg(
            F.any_value("opener.system").alias("system"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
    )


def _build_windows(segments_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its ``turns``, the first ``history`` of which are repeated."""
    turns = F.col("turns")

    def fits_budget(first: Column, last: Column) -> Column:
        return _window_token_count(turns[first], turns[last]) <= budget.tokens

    def start_window(new_idx: Column) -> Column:
        def is_valid_start(first: Column) -> Column:
            history_fits = (
                turns[new_idx]["start"] - turns[first]["start"] <= budget.history_tokens
            )
            return (first == new_idx) | (history_fits & fits_budget(first, new_idx))

        candidates = F.sequence(
            F.greatest(new_idx - budget.history_turns, F.lit(0)), new_idx
        )
        return F.struct(
            F.filter(candidates, is_valid_start)[0].alias("first"), new_idx.alias("new")
        )

    def assign_turn(acc: Column, i: Column) -> Column:
        same_window = ~turns[i]["is_own"] | fits_budget(
            F.try_element_at(acc, F.lit(-1))["first"], i
        )
        return F.when(same_window, acc).otherwise(
            F.concat(acc, F.array(start_window(i)))
        )

    def slice_windows(window_starts: Column) -> Column:
        def slice_window(window: Column, i: Column) -> Column:
            end = F.coalesce(F.get(window_starts, i + 1)["new"], F.size(turns))
            return F.struct(
                F.slice(turns, window["first"] + 1, end - window["first"]).alias(
                    "turns"
                ),
                (window["new"] - window["first"]).alias("history"),
            )

        return F.transform(window_starts, slice_window)

    initial = F.array().cast("array<struct<first:int, new:int>>")
    windows = F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), initial, assign_turn, slice_windows
    )
    return segments_df.select("conv_id", "system", F.inline(windows))


def _repeats_system(first_turn: Column) -> Column:
    return F.col("system").isNotNull() & (first_turn["place"] > 0)


def _window_token_count(first_turn: Column, last_turn: Column) -> Column:
    system_tokens = F.when(
        _repeats_system(first_turn), F.col("system.tokens")
    ).otherwise(0)
    return system_tokens + last_turn["end"] - first_turn["start"]


def _render_windows(windows_df: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = F.col("turns")
    system_turn = _render_turn(F.lit(SYSTEM), F.col("system.text"), template)
    rendered_df = windows_df.select(
        "conv_id",
        turns[F.col("history")]["place"].alias("first_turn"),
        (F.col("history") + _repeats_system(turns[0]).cast("int")).alias(
            "repeated_turns"
        ),
        _window_token_count(turns[0], F.element_at(turns, -1)).alias("n_tokens"),
        F.concat(
            F.when(_repeats_system(turns[0]), F.array(system_turn)).otherwise(
                F.array()
            ),
            F.transform(
                turns, lambda turn: _render_turn(turn["role"], turn["text"], template)
            ),
        ).alias("marked"),
    )
    text = F.array_join("marked", "")
    spans = _loss_spans(F.col("marked"), template)
    return rendered_df.withColumns({"text": text, "loss_spans": spans}).drop("marked")


def _loss_spans(rendered_turns: Column, template: ChatTemplate) -> Column:
    header = template.opening(F.lit(ASSISTANT))

    def accumulate_spans(acc: Column, i: Column) -> Column:
        end = acc["end"] + F.length(rendered_turns[i])
        span = F.struct(
            (acc["end"] + F.length(header)).alias("start"),
            (end - len(template.closing)).alias("end"),
        )
        is_target = (i >= F.col("repeated_turns")) & rendered_turns[i].startswith(
            header
        )
        spans = F.concat(
            acc["spans"], F.when(is_target, F.array(span)).otherwise(F.array())
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int, end:int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(rendered_turns) - 1), initial, accumulate_spans
    )["spans"]
