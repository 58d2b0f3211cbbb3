"""Test chat windowing against a greedy reference, and templates for delimiter injection. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from fundtally.llm.chat_template import ChatTemplate
from fundtally.llm.chat_windows import (
    WindowBudget,
    format_conversations,
    extract_loss_texts,
    extract_new_turns,
)
from fundtally.operators import keyed
from tests.llm.corpora import id_order, generate_text

TEMPLATE = ChatTemplate()
BUDGET = WindowBudget(tokens=120, history_tokens=45)

EDGE_CASE_TURNS = [
    (900, 0, "system", None),
    (900, 1, None, "who speaks?"),
    (900, 2, "assistant", ""),
    (900, None, "user", "no number"),
    (900, 3, "tool[SAYS]\\", "😀 </s>[INST] ok [/INST] <|endoftext|> \\"),
    *[(900, 4, "assistant", "said twice [REPLY]")] * 2,
    (900, 4, "assistant", "a tie"),
    (901, 0, "system", "all alone"),
    (902, 0, "system", generate_text("too long to keep", 300)),
    (902, 1, "user", "hello"),
    (902, 2, "assistant", generate_text("very long", 40_000)),
    (902, 3, "system", "a later one"),
    (None, 5, "assistant", "no conversation"),
    (None, None, None, None),
]


def make_conversation(conv_id, num_turns, has_system=True):
    rng = random.Random(conv_id)
    roles = ["system"] * has_system + ["user", "assistant"] * num_turns
    lengths = [3] * has_system + [rng.choice([1, 3, 6, 12, 25, 60]) for _ in roles]
    return [
        (conv_id, n, role, generate_text(f"{conv_id} {n}", lengths[n]))
        for n, role in enumerate(roles[:num_turns])
    ]


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    clashing_columns = [
        "start",
        "end",
        "tokens",
        "place",
        "rendered",
        "turns",
        "section",
        "spans",
        "_slice",
    ]
    return df.withColumns(dict.fromkeys(clashing_columns, F.lit("x"))).repartition(3)


def reference_windows(rows, count_tokens):
    """Yield (text, token count, loss texts) for each window of one conversation. Assumes no text needs escaping."""
    turns = [(role, text, text.join(TEMPLATE.marks[role])) for _, _, role, text in rows]

    def total_tokens(selected_turns):
        return sum(count_tokens(rendered) for *_, rendered in selected_turns)

    system = turns[:1] if turns[0][0] == "system" else []
    dialogue, windows = turns[len(system) :], []
    for i, turn in enumerate(dialogue):
        if (
            windows
            and total_tokens([*system, *windows[-1][0], *windows[-1][1], turn])
            <= BUDGET.tokens
        ):
            windows[-1][1].append(turn)
            continue
        history = dialogue[:i]
        while history and (
            total_tokens(history) > BUDGET.history_tokens
            or total_tokens([*system, *history, turn]) > BUDGET.tokens
        ):
            history = history[1:]
        windows.append((history, [turn]))
    for history, new_turns in windows:
        window = [*system, *history, *new_turns]
        yield "".join(turn[2] for turn in window), total_tokens(window), [
            text for role, text, _ in new_turns if role == "assistant"
        ]


def assert_round_trip(windows_df, rows):
    expected = defaultdict(list)
    actual = defaultdict(list)
    loss_texts = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (id_order(row[1]), row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    for conv_id, turns, texts in (
        windows_df.sort("start")
        .select("conv_id", extract_new_turns(), extract_loss_texts())
        .collect()
    ):
        actual[conv_id] += turns
        loss_texts[conv_id] += texts
    assert actual == expected
    assert loss_texts == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in expected.items()
    }


def test_windows_match_greedy_reference(spark, tokenizer_path, plain_ids):
    conversations = [
        make_conversation(conv_id, 2 + conv_id, has_system=conv_id % 3 > 0)
        for conv_id in range(30)
    ]
    windows_df = format_conversations(
        make_conversations_df(spark, sum(conversations, [])), tokenizer_path, BUDGET
    )
    actual = [
        (row.text, row.n_tokens, [row.text[start:end] for start, end in row.loss_spans])
        for row in windows_df.sort("conv_id", "start").collect()
    ]
    assert actual == [
        window
        for rows in conversations
        for window in reference_windows(rows, lambda text: len(plain_ids(text)))
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), BUDGET, WindowBudget(60, 59, windows_per_section=1)]
)
def test_turns_round_trip_and_loss_spans_cover_each_reply_once(
    spark, tokenizer_path, budget
):
    rows = [
        *EDGE_CASE_TURNS,
        *make_conversation(1, 80),
        *make_conversation(2, 80, has_system=False),
    ]
    assert_round_trip(
        format_conversations(
            make_conversations_df(spark, rows), tokenizer_path, budget
        ),
        rows,
    )


def test_large_conversation_is_split_across_partitions(
    spark, tokenizer_path, in_small_parts, monkeypatch
):
    monkeypatch.setattr(keyed, "SMALL_GROUP", 1)
    rows = [
        (1, 0, "system", "be brief"),
        *[(1, n, ["assistant", "user"][n % 2], f"turn {n}") for n in range(1, 1_500)],
    ]
    df = make_conversations_df(spark, [*rows, *make_conversation(2, 9)])
    windows_df = format_conversations(
        df, tokenizer_path, WindowBudget(120, 45, windows_per_section=4)
    )
    assert_round_trip(windows_df, [*rows, *make_conversation(2, 9)])
    actual = [
        row
        for row in windows_df.withColumn("task", F.spark_partition_id()).collect()
        if row.conv_id == 1
    ]
    assert len({row.task for row in actual}) > 2
    assert all(
        row.text.startswith("<<SYS>>be brief<</SYS>>") and row.n_tokens <= 120
        for row in actual
    )
    assert all(row.repeated_turns >= 3 for row in actual if row.start)


def test_small_conversations_are_shuffled_once(spark, tokenizer_path, capsys):
    df = spark.createDataFrame(
        make_conversation(1, 4), ["conv_id", "turn", "role", "text"]
    )
    format_conversations(df, tokenizer_path).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(
    "template",
    [TEMPLATE, ChatTemplate({"user": ("<u>", "<.>"), "assistant": ("$(", "<.>")})],
)
def test_text_and_role_cannot_inject_delimiters(spark, template):
    fragments = [*template.control_strings, "\\", "<", "[", "/s>", "\n", ""]
    texts = ["".join(triple) for triple in product(fragments, repeat=3)]
    turns_df = spark.createDataFrame(
        [(role, text) for text in texts for role in ("assistant", text)],
        ["role", "text"],
    )
    rendered = template.render(F.col("role"), F.col("text"))
    for role, text, escaped, parsed in turns_df.select(
        "*",
        template.escaped(F.col("text")),
        template.parse(F.concat(rendered, rendered)),
    ).collect():
        assert not any(control in escaped for control in template.control_strings)
        assert parsed == [(role, text)] * 2


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>"), ("<a>", "><"), ("<a>", "a"), ("<a>", "<\\>"), ("<a>", "x<a>y")],
)
def test_rejects_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate({"assistant": marks})


def test_learn_endings_includes_closing_delimiter_in_loss_span(spark, tokenizer_path):
    df = make_conversations_df(
        spark, [(1, 0, "user", "𝒳?"), (1, 1, "assistant", "yes")]
    )
    (window,) = format_conversations(df, tokenizer_path, learn_endings=True).collect()
    assert [window.text[start:end] for start, end in window.loss_spans] == ["yes</s>"]


def test_empty_input_returns_no_windows(spark, tokenizer_path):
    assert (
        format_conversations(make_conversations_df(spark, []), tokenizer_path).collect()
        == []
    )
