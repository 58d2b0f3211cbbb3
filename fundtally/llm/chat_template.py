"""Column expressions that render conversation turns as a single text and parse them back."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
ASSISTANT = "assistant"

_DEFAULT_ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _can_overlap(left: str, right: str) -> bool:
    return (left != right and right in left) or any(
        right.startswith(left[offset:]) for offset in range(1, len(left))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose `marks` map each role to the markers that open and close its turns.

    For any other role, the role name goes between the first two `other_marks`, and the third closes the turn.
    To prevent injection, markers and `reserved` strings in the text are escaped with a backslash after their
    first character, and literal backslashes are doubled.
    """

    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>", "<|startoftext|>", "<|endoftext|>")

    def __post_init__(self):
        controls = self.control_strings
        openers = [
            *(opener for opener, _ in self.marks.values()),
            *self.other_marks[:2],
        ]
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "Control strings need at least two characters, and none may be a backslash."
            )
        if any(
            _can_overlap(left, right) for left, right in product(controls, repeat=2)
        ):
            raise ValueError(
                "No control string may contain another, or end as one begins."
            )
        if ASSISTANT not in self.marks or len(set(openers) - set(self._closers)) < len(
            openers
        ):
            raise ValueError(
                "The assistant needs marks, and each opening mark may serve only one purpose."
            )

    @property
    def control_strings(self) -> list[str]:
        """The markers and reserved strings, which must not appear unescaped inside a turn."""
        return sorted({*chain(*self.marks.values()), *self.other_marks, *self.reserved})

    @property
    def _closers(self) -> list[str]:
        return [*(closer for _, closer in self.marks.values()), self.other_marks[2]]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        to_escape = ["\\", *self.control_strings]
        # Matching on the first characters is much faster than trying every string at every position.
        first_chars = re.escape("".join(sorted({string[0] for string in to_escape})))
        return F.regexp_replace(
            text,
            rf"(?s)[{first_chars}](?<=(?={_build_alternation_pattern(to_escape)}).)",
            r"$0\\",
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the original text by reversing `escaped`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with its markers. Neither role nor text may be null."""
        role_prefix, role_suffix, closer = map(F.lit, self.other_marks)
        opener = F.concat(role_prefix, self.escaped(role), role_suffix)
        for name, (role_opener, role_closer) in self.marks.items():
            opener = F.when(role == name, role_opener).otherwise(opener)
            closer = F.when(role == name, role_closer).otherwise(closer)
        return F.concat(opener, self.escaped(text), closer)

    def divided(self, rendered: Column) -> Column:
        """Split rendered text into raw turns, preserving markers and escapes."""
        return F.array_remove(
            F.split(rendered, f"(?<={_build_alternation_pattern(self._closers)})"), ""
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of structs with `role` and `text` fields, one per turn."""
        role_prefix, role_suffix, _ = self.other_marks

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescaped(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            role_name = F.substr(
                F.substring_index(turn, role_suffix, 1), F.lit(len(role_prefix) + 1)
            )
            parsed = build_turn(
                self.unescaped(role_name), F.substring_index(turn, role_suffix, -1)
            )
            for role, (opener, _) in self.marks.items():
                role_turn = build_turn(
                    F.lit(role), F.substr(turn, F.lit(len(opener) + 1))
                )
                parsed = F.when(turn.startswith(opener), role_turn).otherwise(parsed)
            return parsed

        return F.transform(
            F.array_remove(
                F.split(rendered, _build_alternation_pattern(self._closers)), ""
            ),
            parse_turn,
        )
