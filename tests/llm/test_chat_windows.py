"""Tests for chat windowing. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulpay.llm import queries
from haulpay.llm.chat_template import ChatTemplate
from haulpay.llm.chat_windows import WindowBudget, format_windows, parse_windows
from haulpay.sources.datasets import load_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose, read_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def reference_windows(
    conv_id: int, turns: list[tuple], budget: WindowBudget
) -> list[dict]:
    """Build windows sequentially, counting one token per character. Assumes no escaping is needed."""
    rendered = [f"<|{role}|>\n{text}</s>\n" for role, text in turns]
    has_system = turns[0][0] == "system" and len(rendered[0]) < budget.tokens

    def get_window_turns(start: int, end: int) -> list[str]:
        return rendered[: has_system and start > 0] + rendered[start:end]

    def count_tokens(texts: list[str]) -> int:
        return sum(map(len, texts))

    def get_segment(turn_idx: int) -> int:
        return count_tokens(rendered[:turn_idx]) // (budget.stretch * budget.tokens)

    spans = []
    for i in range(len(turns)):
        start = spans[-1][0] if spans and get_segment(i) == get_segment(i - 1) else None
        if (
            start is not None
            and count_tokens(get_window_turns(start, i + 1)) <= budget.tokens
        ):
            spans[-1][2] += 1
            continue
        start = max(0, i - budget.history_turns)
        while start < i and (
            count_tokens(rendered[start:i]) > budget.history_tokens
            or count_tokens(get_window_turns(start, i + 1)) > budget.tokens
        ):
            start += 1
        spans.append([start, i, i + 1])
    return [
        {
            "conv_id": conv_id,
            "first_turn": first_new,
            "repeated_turns": len(get_window_turns(start, first_new)),
            "n_tokens": count_tokens(get_window_turns(start, end)),
            "text": "".join(get_window_turns(start, end)),
            "loss_spans": [
                {
                    "start": count_tokens(get_window_turns(start, i)) + 14,
                    "end": count_tokens(get_window_turns(start, i + 1)) - 5,
                }
                for i in range(first_new, end)
                if turns[i][0] == "assistant"
            ],
        }
        for start, first_new, end in spans
    ]


def reference_digests(rows: list[tuple]) -> list[dict]:
    digests = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            }
        )
    return digests


def test_system_turn_and_history_are_repeated_but_excluded_from_loss(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "</s>\\"),
        ("user", "More?"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*messages, ("assistant", "😀!")])]
    budget = WindowBudget(tokens=95, history_turns=2, count_tokens=F.length)
    first, second = sorted(
        format_windows(make_dataframe(spark, rows, TURNS_SCHEMA), budget).collect()
    )
    system = "<|system|>\nBe kind</s>\n"
    history = "<|assistant|>\n<\\/s>\\\\</s>\n<|user|>\nMore?"
    assert first.text == f"{system}<|user|>\nHi</s>\n{history}</s>\n"
    assert second.text == f"{system}{history}</s>\n<|assistant|>\n😀!</s>\n"
    assert (second.first_turn, second.repeated_turns) == (4, 3)
    targets = [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ]
    assert targets == [["<\\/s>\\\\"], ["😀!"]]


def test_windows_match_sequential_reference(spark, either_layout):
    rng, rows = random.Random(0), []
    for conv_id in range(30):
        for turn in range(400 if conv_id == 0 else rng.randint(1, 20)):
            role = (
                "system"
                if turn == conv_id % 2
                else rng.choice(["user", "assistant", "tool"])
            )
            rows.append(
                (conv_id, 3 * turn, role, "é" * rng.choice([0, 3, 9, 20, 40, 70, 150]))
            )
    rows += [rows[5]] * 200
    budget = WindowBudget(
        130, history_turns=3, history_tokens=60, stretch=3, count_tokens=F.length
    )
    conversations = group_conversations(rows).items()
    expected = [
        row
        for key, turns in conversations
        for row in reference_windows(key, turns, budget)
    ]
    assert_same_rows(
        format_windows(make_dataframe(spark, rows, TURNS_SCHEMA), budget), expected
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[[", "]]", "$$", ("(*)",))]
)
def test_text_and_role_cannot_inject_control_strings(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls,
        *"".join(template.controls),
        *"\\\\\n\r $0😀",
        "assistant",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(2000)]
    rows = [
        (n // 4, n, "assistant" if n % 2 else texts[-n], text)
        for n, text in enumerate(texts)
    ]
    turns = make_dataframe(spark, rows, TURNS_SCHEMA)
    for (escaped,) in turns.select(template.escape(F.col("text"))).collect():
        assert not any(control in escaped for control in template.controls)

    windows = parse_windows(
        format_windows(turns, template=template), template
    ).collect()
    assert {row.conv_id: row.turns for row in windows} == group_conversations(rows)
    for window in windows:
        assert window.targets == [
            text for role, text in window.turns if role == "assistant"
        ]


def test_edge_case_rows_round_trip(spark, either_layout):
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 1), "end"]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    rows += [(2, n + 1, "assistant", text) for n, text in enumerate(texts)]
    rows += [
        (2, 0, "system", texts[-2]),
        (3, 0, "system", None),
        (None, None, None, None),
    ]
    rows += [(4, None, "user", "last"), (4, 7, "user", "b"), *[(4, 7, "user", "a")] * 2]
    turns = make_dataframe(
        spark, rows, TURNS_SCHEMA, clashing="tokens system turns stretch copy a.b"
    )
    expected = reference_digests(rows)
    assert_same_rows(queries.compute_chat_digests(turns).select(*expected[0]), expected)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        collect_rows(
            queries.compute_chat_digests(make_dataframe(spark, [], TURNS_SCHEMA))
        )
        == []
    )
    with pytest.raises(ValueError, match="must be positive"):
        WindowBudget(tokens=0)
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(end="$")


def test_sample_fits_token_budget_with_one_shuffle_and_no_python_udfs(
    spark, medium_dir
):
    rows = read_rows(medium_dir, "conversations")
    expected = reference_digests([tuple(row.values()) for row in rows])
    digests = queries.compute_chat_digests(
        load_table(spark, medium_dir, "conversations")
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
    assert_same_rows(digests.select(*expected[0]), expected)
    max_windows, max_tokens = digests.agg(
        F.max("n_windows"), F.max("most_tokens")
    ).first()
    assert max_windows > 1 and max_tokens <= 1024
