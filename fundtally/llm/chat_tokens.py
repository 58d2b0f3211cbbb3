"""Convert chat windows to trainer inputs: token ids and a per-token loss mask. No shuffle is required."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundtally.llm.arrays import lengths_to_bounds, list_array, struct_array
from fundtally.llm.chat_template import ChatTemplate
from fundtally.llm.chat_windows import WindowBudget
from fundtally.llm.tasks import broadcast_lazy


def _load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_unescaped_special_tokens(
    tokenizer: Tokenizer, template: ChatTemplate
) -> list[str]:
    """Return the special tokens that input text could inject because the template does not escape them."""
    special_tokens = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    ]
    return sorted(
        token
        for token in special_tokens
        if not any(control in token for control in template.control_strings)
    )


def _encode_turns(
    tokenizer: Tokenizer, turns: list[str], loss_spans: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of a window's turns and a mask of the tokens that overlap a loss span."""
    turn_starts = lengths_to_bounds([len(turn) for turn in turns])
    char_mask = np.zeros(turn_starts[-1], bool)
    for span in loss_spans:
        char_mask[span["start"] : span["end"]] = True
    mask_prefix_sums = lengths_to_bounds(char_mask)

    ids, mask = [], []
    for turn, turn_start in zip(turns, turn_starts):
        encoded = tokenizer.encode(turn, add_special_tokens=False)
        token_starts, token_ends = (
            turn_start + np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        )
        ids.append(np.array(encoded.ids, np.int32))
        mask.append(mask_prefix_sums[token_ends] > mask_prefix_sums[token_starts])
    return np.concatenate(ids), np.concatenate(mask)


def tokenize_windows(
    windows: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `input_ids` and `loss_mask` to windows built by `format_conversations` with the same tokenizer and template.

    Each turn is encoded separately, so a window has exactly `n_tokens` ids and a repeated turn always gets the same
    ids. A token counts toward the loss if any of its characters is in a loss span. This includes a token that
    straddles assistant text and a template marker. An empty assistant text contributes no such tokens.

    Raises ValueError if the tokenizer has a special token that the template does not escape. Long turns are not
    truncated, and duplicate rows are encoded identically. Other columns are passed through unless they share a name
    with an output column. Empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if unescaped_tokens := _find_unescaped_special_tokens(
        _load_plain_tokenizer(tokenizer_json), template
    ):
        raise ValueError(
            f"A text could forge the special tokens {unescaped_tokens}. Have the template reserve them."
        )
    get_tokenizer = broadcast_lazy(
        windows.sparkSession, lambda: _load_plain_tokenizer(tokenizer_json)
    )

    @F.arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode_windows(turns: pa.Array, spans: pa.Array) -> pa.Array:
        ids, masks = zip(
            *(
                _encode_turns(get_tokenizer(), row_turns.as_py(), row_spans.as_py())
                for row_turns, row_spans in zip(turns, spans)
            )
        )
        bounds = lengths_to_bounds([len(row_ids) for row_ids in ids])
        return struct_array(
            input_ids=list_array(np.concatenate(ids), bounds),
            loss_mask=list_array(np.concatenate(masks), bounds),
        )

    encoded = encode_windows(template.divided(F.col("text")), "loss_spans")
    return windows.withColumns(
        {name: encoded[name] for name in ("input_ids", "loss_mask")}
    )


def build_training_examples(
    tokenized_windows: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Split tokenized windows, built with the same budget, into training examples of at most `budget.tokens` tokens.

    Each example has its window's `conv_id` and `start`, a zero-based `piece` index, `input_ids` and `loss_mask`.
    A window within the budget yields one piece. A window with an oversized turn is split into several, since a
    trainer would otherwise truncate it. Each piece starts with the system turn, followed by an overlap with the
    previous piece of `budget.history_tokens` tokens, capped at half the remaining capacity. The overlap is excluded
    from the loss, so every target token is still trained on exactly once.

    Duplicate rows are split identically, other columns are dropped, and empty input returns an empty result.
    """
    system_tokens = F.col("system_tokens").cast("int")
    capacity = budget.tokens - system_tokens
    overlap = F.least(F.lit(budget.history_tokens), F.floor(capacity / 2).cast("int"))
    last_offset = F.greatest(F.size("input_ids") - overlap - 1, system_tokens)
    offsets = F.posexplode(
        F.sequence(system_tokens, last_offset, capacity - overlap)
    ).alias("piece", "offset")
    pieces = tokenized_windows.select(
        "conv_id", "start", "system_tokens", "input_ids", "loss_mask", offsets
    )

    slice_start = F.col("offset") + 1
    piece_overlap = F.when(F.col("piece") > 0, overlap).otherwise(0)
    ids = F.concat(
        F.slice("input_ids", 1, system_tokens),
        F.slice("input_ids", slice_start, capacity),
    )
    context_mask = F.array_repeat(F.lit(False), system_tokens + piece_overlap)
    mask = F.concat(
        context_mask,
        F.slice("loss_mask", slice_start + piece_overlap, capacity - piece_overlap),
    )
    return pieces.select(
        "conv_id", "start", "piece", ids.alias("input_ids"), mask.alias("loss_mask")
    )
