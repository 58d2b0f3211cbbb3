"""Test chat token IDs and loss masks against separately encoded delimiters and texts. All turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from fundtally.llm.chat_template import ChatTemplate
from fundtally.llm.chat_tokens import build_training_examples, tokenize_windows
from fundtally.llm.chat_windows import WindowBudget, format_conversations
from tests.llm.test_chat import (
    BUDGET,
    EDGE_CASE_TURNS,
    make_conversations_df,
    make_conversation,
)


@pytest.fixture
def encoded(spark, tokenizer_path):
    def encode_turns(rows, **options):
        windows_df = format_conversations(
            make_conversations_df(spark, rows), tokenizer_path, BUDGET, **options
        )
        return (
            tokenize_windows(
                windows_df.withColumn("input_ids", F.lit("x")), tokenizer_path
            )
            .sort("start")
            .collect()
        )

    return encode_turns


def get_loss_token_ids(windows):
    return [
        token
        for window in windows
        for token, is_target in zip(window.input_ids, window.loss_mask, strict=True)
        if is_target
    ]


@pytest.mark.parametrize("learn_endings", [False, True])
def test_loss_mask_covers_each_reply_once(encoded, plain_ids, learn_endings):
    roles = ["system", *["user", "assistant"] * 20]
    rows = [
        (1, turn, role, f"Café 😀 number {turn} naïve words")
        for turn, role in enumerate(roles)
    ]
    windows = encoded(rows, learn_endings=learn_endings)
    assert max(window.repeated_turns for window in windows) > 2
    closing_ids = plain_ids("</s>") if learn_endings else []
    replies = [
        plain_ids(text) + closing_ids
        for _, _, role, text in rows
        if role == "assistant"
    ]
    assert get_loss_token_ids(windows) == [
        token for reply in replies for token in reply
    ]


def test_edge_case_turns_match_token_counts_and_have_no_special_tokens(
    encoded, plain_ids
):
    windows = encoded(EDGE_CASE_TURNS)
    assert {window.conv_id for window in windows} == {900, 901, 902, None}
    for window in windows:
        assert len(window.input_ids) == len(window.loss_mask) == window.n_tokens
        assert not set(plain_ids("<|endoftext|>")) & set(window.input_ids)
        assert any(window.loss_mask) == any(
            span.end > span.start for span in window.loss_spans
        )


def test_empty_reply_and_empty_input_have_no_loss_tokens(encoded, plain_ids):
    (window,) = encoded([(1, 0, "user", "hello"), (1, 1, "assistant", None)])
    assert window.input_ids == plain_ids("[INST]hello[/INST]") + plain_ids(
        "[REPLY]</s>"
    )
    assert get_loss_token_ids([window]) == encoded([]) == []


def test_template_must_reserve_special_tokens(spark, tokenizer_path):
    template = ChatTemplate(reserved=("<|startoftext|>",))
    with pytest.raises(ValueError, match="endoftext"):
        tokenize_windows(spark.range(0), tokenizer_path, template)


def reference_chunks(window, budget):
    """Split a window into chunks of (token ID, loss flag) pairs, adding one token at a time."""
    tokens = list(zip(window.input_ids, window.loss_mask))
    prefix_len = window.system_tokens
    chunks = [tokens[:prefix_len]]
    overlap = min(budget.history_tokens, (budget.tokens - prefix_len) // 2)
    for token in tokens[prefix_len:]:
        if len(chunks[-1]) == budget.tokens:
            chunks.append(
                tokens[:prefix_len]
                + [
                    (token_id, False)
                    for token_id, _ in chunks[-1][budget.tokens - overlap :]
                ]
            )
        chunks[-1].append(token)
    return chunks


@pytest.mark.parametrize(
    "budget", [WindowBudget(120, 45), WindowBudget(40, 39), WindowBudget(40, 0)]
)
def test_examples_fit_budget_and_preserve_all_loss_tokens(
    spark, tokenizer_path, budget
):
    # Include a synthetic reply that far exceeds every budget.
    rows = [
        *EDGE_CASE_TURNS,
        *make_conversation(1, 30),
        (1, 30, "assistant", "on and on " * 300),
    ]
    windows_df = tokenize_windows(
        format_conversations(
            make_conversations_df(spark, rows), tokenizer_path, budget
        ),
        tokenizer_path,
    )
    windows = windows_df.collect()
    expected = {
        (window.conv_id, window.start, chunk_index): chunk
        for window in windows
        for chunk_index, chunk in enumerate(reference_chunks(window, budget))
    }
    examples = build_training_examples(
        windows_df.withColumns({"piece": windows_df.text, "offset": windows_df.text}),
        budget,
    ).collect()
    assert {
        tuple(row[:3]): list(zip(row.input_ids, row.loss_mask, strict=True))
        for row in examples
    } == expected
    assert max(len(row.input_ids) for row in examples) == budget.tokens
    assert sum(sum(row.loss_mask) for row in examples) == sum(
        sum(window.loss_mask) for window in windows
    )

    (system_ids,) = {
        tuple(window.input_ids[: window.system_tokens])
        for window in windows
        if window.conv_id == 1
    }
    assert system_ids and all(
        tuple(row.input_ids[: len(system_ids)]) == system_ids
        for row in examples
        if row.conv_id == 1
    )
    assert build_training_examples(windows_df.limit(0), budget).isEmpty()
