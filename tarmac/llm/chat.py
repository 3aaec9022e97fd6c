"""Format conversations for training using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.expressions import record

_ESCAPE = "\\"
_UNNUMBERED_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, loss mask and allowed role order of a conversation.

    A turn consists of ``turn_start``, its role, a newline, its text, ``turn_end`` and a newline.
    The loss mask includes the text of ``learned_roles`` and, if ``learn_turn_end`` is set, the end
    marker after it. ``transitions`` maps each state and allowed role to the next state. A valid
    conversation starts in the first state and ends in one of the ``accepting`` states.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if not target_states.union(self.accepting) <= self.transitions.keys():
            raise ValueError("every state needs an entry in transitions")
        first_chars = {control[:1] for control in self.controls}
        suffix_chars = [set(control[1:]) for control in self.controls]
        if _ESCAPE in first_chars or any(
            not chars or chars & {_ESCAPE, *first_chars} for chars in suffix_chars
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and a first character "
                "that recurs in none of them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must be escaped in text: the turn markers and ``reserved``."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings in ``text`` by inserting a backslash after their first character.

        If that character is already followed by a backslash, another one is inserted.
        """
        sequences = [
            *self.controls,
            *(control[0] + _ESCAPE for control in self.controls),
        ]
        patterns = dict.fromkeys(
            f"{re.escape(seq[0])}(?={re.escape(seq[1:])})" for seq in sequences
        )
        return F.regexp_replace(text, "|".join(patterns), "$0" + re.escape(_ESCAPE))

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes inserted by `escape`."""
        first_char_pattern = "|".join(
            dict.fromkeys(re.escape(control[0]) for control in self.controls)
        )
        return F.regexp_replace(
            text, f"({first_char_pattern}){re.escape(_ESCAPE)}", "$1"
        )

    def segments(self, turn: Column) -> Column:
        """Format a turn's ``role`` and ``text`` as segments with ``text`` and a ``loss`` flag."""
        in_loss_mask = turn["role"].isin(list(self.learned_roles))
        # Percent-encoding leaves standard roles unchanged and keeps any other role on one line.
        header = F.concat(
            F.lit(self.turn_start), F.url_encode(turn["role"]), F.lit("\n")
        )
        return F.array(
            record(text=header, loss=F.lit(False)),
            record(text=self.escape(turn["text"]), loss=in_loss_mask),
            record(
                text=F.lit(self.turn_end),
                loss=in_loss_mask & F.lit(self.learn_turn_end),
            ),
            record(text=F.lit("\n"), loss=F.lit(False)),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
        turn_pattern = F.lit(
            f"(?s){re.escape(self.turn_start)}(.*?)\n(.*?){re.escape(self.turn_end)}\n"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: record(
                role=F.url_decode(role), text=self.unescape(text)
            ),
        )

    def exits(self, roles: Column) -> Column:
        """Return the state reached by ``roles`` from each state index, or null if rejected."""
        states = list(self.transitions)

        def get_next_state(state: Column, role: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(
                        (state == states.index(source)) & (role == allowed_role),
                        states.index(target),
                    )
                    for source, next_states in self.transitions.items()
                    for allowed_role, target in next_states.items()
                )
            )

        start_states = F.sequence(F.lit(0), F.lit(len(states) - 1))
        return F.transform(
            start_states, lambda state: F.aggregate(roles, state, get_next_state)
        )

    def accepts(self, exit_states: Column) -> Column:
        """Return whether a conversation is valid, given the `exits` of its parts in order."""
        final_state = F.aggregate(
            exit_states, F.lit(0), lambda state, table: F.get(table, state)
        )
        accepting = [list(self.transitions).index(state) for state in self.accepting]
        return F.coalesce(final_state.isin(accepting), F.lit(False))


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=("<|endoftext|>",),
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=("answered",),
)


def format_parts(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 256
) -> DataFrame:
    """Format conversations as ``segments`` with loss flags, one row per ``conv_id`` and ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each part covers ``turns_per_part``
    turn numbers, so a very long conversation is spread over many tasks. Each part is run through
    the template's state machine from every state, and only the resulting small transition tables
    are combined to compute ``is_valid`` for all ``n_parts`` of a conversation. Invalid
    conversations are still formatted.

    A null role or text is treated as empty. Rows with the same turn number are ordered by role and
    text, duplicates are kept, and null turn numbers sort last. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no rows.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_UNNUMBERED_PART))
    by_part = turns.select(
        record(conv_id=F.col("conv_id"), number=part).alias("key"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).groupBy("key")

    def collect_sorted(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*columns)))

    validation_results = (
        by_part.agg(
            template.exits(collect_sorted("turn", "role")["role"]).alias("exits")
        )
        .groupBy("key.conv_id")
        .agg(collect_sorted("key", "exits").alias("parts"))
        .withColumn("is_valid", template.accepts(F.col("parts.exits")))
        .withColumn("n_parts", F.size("parts"))
        .select("is_valid", "n_parts", F.posexplode("parts.key").alias("part", "key"))
    )
    segments = F.flatten(
        F.transform(collect_sorted("turn", "role", "text"), template.segments)
    )
    formatted = by_part.agg(segments.alias("segments")).join(validation_results, "key")
    return formatted.select("key.conv_id", "part", "n_parts", "is_valid", "segments")


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, with ``conv_id``, ``is_valid`` and ``segments``.

    Only multi-part conversations are shuffled again.
    """
    ordered_segments = F.sort_array(F.collect_list(F.struct("part", "segments")))[
        "segments"
    ]
    multi_part = parts.filter(F.col("n_parts") > 1).groupBy("conv_id", "is_valid")
    single_part = parts.filter(F.col("n_parts") == 1).select(
        "conv_id", "is_valid", "segments"
    )
    return single_part.unionByName(
        multi_part.agg(F.flatten(ordered_segments).alias("segments"))
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format ``turns``, parse the result back, and return digests and counts per conversation.

    ``turns_sha256`` hashes the role and text of all turns, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text in the loss mask. They match the digests of the input
    only if formatting was lossless and no text was misparsed as a turn.
    """
    formatted = F.array_join("segments.text", "")
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = assemble_conversations(format_parts(turns, template)).select(
        "conv_id",
        "is_valid",
        F.length(formatted).cast("long").alias("formatted_chars"),
        template.read_turns(formatted).alias("turns"),
        F.array_join(F.transform(loss_texts, template.unescape), "").alias("learned"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "is_valid",
    )
