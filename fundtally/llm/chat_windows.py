"""Split conversations into token-limited training windows with a loss mask.

Prefix sums of token counts give each turn's start and end offset in its conversation. Windows are packed greedily
with whole turns. Each subsequent window starts with the system turn and as much recent history as the budget allows.
The loss mask covers an assistant turn only in the window where it first appears, so it is trained on once.

Conversations are split into sections with a fixed token count. Each section is windowed independently and receives
a copy of the system turn and the history it needs. A task therefore holds at most one section at a time, and a very
long conversation is spread across tasks. All other conversations are shuffled once. Python is only used to count
tokens.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.chat_template import ASSISTANT, SYSTEM, ChatTemplate
from fundtally.llm.corpus import clean_text
from fundtally.llm.tasks import make_text_udf
from fundtally.llm.tokenizing import ENCODED_BYTES, broadcast_encoder
from fundtally.operators.ordered import OrderedGroups

_TURN_GROUPS = OrderedGroups(["conv_id"], ["place"])
# Break ties on turn number and role by a text prefix of this length, then by a hash, to keep sort keys short.
_SORT_PREFIX_CHARS = 64


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for a window: `tokens` in total, including at most `history_tokens` of repeated non-system turns.

    A section is the length of `windows_per_section` full windows. Its last window may be underfilled.
    """

    tokens: int = 2_048
    history_tokens: int = 512
    windows_per_section: int = 64

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.windows_per_section < 1:
            raise ValueError(
                "The history must be shorter than a window, and a section must hold at least one."
            )

    @property
    def section_tokens(self) -> int:
        """The number of conversation tokens between the starts of consecutive sections."""
        return self.tokens * self.windows_per_section


def _render_turns(
    conversations: DataFrame, tokenizer_path: str, template: ChatTemplate
) -> DataFrame:
    get_encoder = broadcast_encoder(conversations.sparkSession, tokenizer_path)

    def count_tokens(turns: pa.Array) -> pa.Array:
        _, bounds = get_encoder().encode(turns, end_id=0)
        return pa.array(np.maximum(np.diff(bounds) - 1, 1))

    role = F.coalesce(F.make_valid_utf8(F.col("role").cast("string")), F.lit(""))
    text = clean_text()
    sort_key = F.struct(
        F.isnull("turn"),
        "turn",
        role,
        F.substring(text, 1, _SORT_PREFIX_CHARS),
        F.xxhash64(text),
    )
    turns = conversations.select(
        "conv_id",
        sort_key.alias("place"),
        role.alias("role"),
        template.render(role, text).alias("rendered"),
    )
    return turns.withColumn(
        "tokens", make_text_udf(count_tokens, "long", ENCODED_BYTES)("rendered")
    )


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per section, with the sorted `turns` that start in it or that it may repeat as context."""
    turns = _TURN_GROUPS.running(turns, "later", F.sum, F.col("tokens"), backwards=True)
    turns = _TURN_GROUPS.running(turns, "start", F.sum, F.col("tokens")).fillna(
        {"start": 0, "later": 0}
    )
    start = F.col("start")
    end = F.col("start") + F.col("tokens")
    is_retained = (start == 0) & (F.col("role") == SYSTEM) & (end < budget.tokens)

    needed_until = F.when(is_retained, end + F.col("later") - 1).otherwise(
        start + budget.history_tokens
    )
    section_ids = F.sequence(
        F.floor(start / budget.section_tokens),
        F.floor(needed_until / budget.section_tokens),
    )
    turn = F.struct(
        start,
        end.alias("end"),
        is_retained.alias("retained"),
        (F.col("role") == ASSISTANT).alias("target"),
        "rendered",
    )
    return (
        turns.withColumn("section", F.explode(section_ids))
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.max(F.when(is_retained, end).otherwise(0)).alias("system_tokens"),
        )
    )


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Return, for each window in a section, the token offsets where its `history` and its new turns (`start`) begin."""
    capacity = budget.tokens - F.col("system_tokens")

    def add_turn(spans: Column, turn: Column) -> Column:
        window_start = F.try_element_at(spans, F.lit(-1))["history"]
        fits = (turn["end"] - window_start <= capacity) | (
            turn["start"] == window_start
        )
        min_start = F.greatest(
            turn["start"] - budget.history_tokens, turn["end"] - capacity
        )
        aligned_start = F.least(
            turn["start"],
            F.array_min(F.filter("turns.start", lambda start: start >= min_start)),
        )
        new_span = F.struct(
            F.greatest(aligned_start, "system_tokens").alias("history"),
            turn["start"].alias("start"),
        )
        return F.when(fits, spans).otherwise(F.array_append(spans, new_span))

    section_turns = F.filter(
        "turns", lambda turn: turn["start"] >= F.col("section") * budget.section_tokens
    )
    return F.aggregate(
        section_turns,
        F.array().cast("array<struct<history: long, start: long>>"),
        add_turn,
    )


def _build_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window, with its `start` offset and all the `turns` it contains."""

    def build_window(span: Column, index: Column) -> Column:
        stop = F.get("spans", index + 1)["start"]

        def is_in_window(turn: Column) -> Column:
            return turn["retained"] | (
                (turn["start"] >= span["history"])
                & (stop.isNull() | (turn["start"] < stop))
            )

        return F.struct(
            span["start"].alias("start"), F.filter("turns", is_in_window).alias("turns")
        )

    return sections.withColumn("spans", _compute_window_spans(budget)).select(
        "conv_id", F.inline(F.transform("spans", build_window))
    )


def _compute_loss_spans(template: ChatTemplate, learn_endings: bool) -> Column:
    prefix_length, suffix_length = map(len, template.marks[ASSISTANT])

    def add_turn(acc: Column, turn: Column) -> Column:
        turn_end = acc["characters"] + F.length(turn["rendered"])
        span_end = turn_end if learn_endings else turn_end - suffix_length
        span = F.struct(
            (acc["characters"] + prefix_length).alias("start"), span_end.alias("end")
        )
        is_new_target = turn["target"] & (turn["start"] >= F.col("start"))
        spans = F.when(is_new_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(turn_end.alias("characters"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<characters: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate("turns", initial, add_turn)["spans"]


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    learn_endings: bool = False,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`. Tokens are counted per turn.

    Each window has a `conv_id`; `start`, the token offset of its first new turn in the conversation; `text`;
    `n_tokens`, of which `system_tokens` belong to the system turn; `repeated_turns`, the number of leading turns
    repeated as context; and `loss_spans`. Loss spans are zero-based, end-exclusive code point ranges covering the
    new assistant texts, including their closing markers if `learn_endings` is set.

    A system turn is repeated in every window only if it is first in its conversation and shorter than a window;
    otherwise it is treated as an ordinary turn. Turns are never truncated or dropped. An oversized turn gets a window
    without history whose `n_tokens` exceeds the budget. Use `chat_tokens.build_training_examples` to split such
    windows at the token level.

    A null role or text is treated as empty, and null ids form a single conversation. Turns are ordered by number,
    nulls last, with ties broken by role and text prefix. Duplicate rows become duplicate turns. Other columns are
    ignored, and empty input returns an empty result.
    """
    sections = _TURN_GROUPS.process(
        _render_turns(conversations, tokenizer_path, template),
        partial(_split_into_sections, budget=budget),
    )
    n_tokens = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda total, turn: total + turn["end"] - turn["start"],
    )
    first_turn = F.get("turns", 0)
    return _build_windows(sections, budget).select(
        "conv_id",
        "start",
        F.array_join("turns.rendered", "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.when(first_turn["retained"], first_turn["end"])
        .otherwise(0)
        .alias("system_tokens"),
        F.size(F.filter("turns", lambda turn: turn["start"] < F.col("start"))).alias(
            "repeated_turns"
        ),
        _compute_loss_spans(template, learn_endings).alias("loss_spans"),
    )


def extract_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a window's text and return the `role` and `text` of the turns not present in any earlier window."""
    return F.filter(
        template.parse(F.col("text")), lambda _, index: index >= F.col("repeated_turns")
    )


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by each of a window's loss spans."""

    def extract_span_text(span: Column) -> Column:
        return template.unescaped(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform("loss_spans", extract_span_text)
