"""Convert conversations to and from training text with a loss mask, using only Spark expressions.

The rows of a conversation are collected and sorted, consecutive rows with the same role are merged
into one turn, and the turns are concatenated:

    <|im_start|>user<|im_sep|>Hello<|im_next|>Anyone there?<|im_end|><|im_start|>assistant...

Messages are escaped to prevent marker injection. A backslash is inserted after the first character
of each marker or reserved string, and existing backslashes are doubled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.frames import select_rows_with_id, with_position
from tradesift.operators.ingest import compute_once
from tradesift.operators.lookup import Lookup

_ESCAPE = "\\"
_SORT_COLUMNS = ["turn", "role", "text"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, other reserved strings, and the role whose messages contribute to the loss."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    next_message: str = "<|im_next|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learnt_role: str = "assistant"

    def __post_init__(self) -> None:
        strings = self.control_strings
        first_chars = {string[:1] for string in strings}
        if (
            any(len(string) < 2 or _ESCAPE in string for string in strings)
            or any(first_chars.intersection(string[1:]) for string in strings)
            or any(
                sum(other.startswith(string) for other in strings) > 1
                for string in strings
            )
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, none may begin "
                "with another, and their first characters may not occur further inside any"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped in message content."""
        return (
            self.turn_start,
            self.role_end,
            self.next_message,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string and backslash."""
        patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        ]
        escaped = F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
        may_need_escape = F.lit(False)
        for character in sorted(
            {_ESCAPE, *(string[0] for string in self.control_strings)}
        ):
            may_need_escape |= text.contains(character)
        return F.when(may_need_escape, escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by ``escape``."""
        unescaped = F.regexp_replace(text, r"(?s)\\(.)", "$1")
        return F.when(text.contains(_ESCAPE), unescaped).otherwise(text)


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), max_messages: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation part.

    The result has ``conv_id``, ``part``, ``n_parts``, the formatted ``text`` and ``loss_spans``:
    the zero-based ``start`` and the ``length``, in code points, of each ``learnt_role`` message.
    At most ``max_messages`` rows are collected per part. Longer conversations are split into
    several parts, whose concatenated text does not depend on that limit. If a part starts mid-turn,
    ``continued_role`` holds that turn's role; otherwise it is null. Span offsets are relative to
    the start of their part.

    A null text or role is treated as empty, and null turns sort last. Rows with the same turn,
    including duplicates, are all kept and ordered by role and text. Rows with a null ``conv_id``
    are dropped, and other columns are ignored.
    """
    if max_messages < 1:
        raise ValueError("a part must hold at least one message")
    messages = select_rows_with_id(
        df,
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in _SORT_COLUMNS[1:]
        ],
    )

    def escape_message(message: Column) -> Column:
        return F.struct(
            *[template.escape(message[name]).alias(name) for name in _SORT_COLUMNS[1:]]
        )

    def format_turn(turn: Column, index: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start), turn["role"], F.lit(template.role_end)
        )
        return F.concat(
            F.when(starts_mid_turn & (index == 0), template.next_message).otherwise(
                header
            ),
            F.array_join(turn["texts"], template.next_message),
            F.when(ends_mid_turn & (index == F.size("turns") - 1), "").otherwise(
                template.turn_end
            ),
        )

    starts_mid_turn = F.col("role_before").eqNullSafe(
        F.element_at("messages", 1)["role"]
    )
    ends_mid_turn = F.col("role_after").eqNullSafe(F.element_at("messages", -1)["role"])
    return (
        _split_into_parts(messages, max_messages)
        .transform(
            compute_once,
            turns=_merge_consecutive_roles(F.transform("messages", escape_message)),
        )
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.array_join(F.transform("turns", format_turn), "").alias("text"),
            _compute_loss_spans(F.col("turns"), starts_mid_turn, template).alias(
                "loss_spans"
            ),
            F.when(starts_mid_turn, F.col("role_before")).alias("continued_role"),
        )
    )


def parse_messages(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each message.

    Pass ``continued_role`` for a part that starts mid-turn; otherwise that turn's role is null.
    """

    def split_on_marker(column: Column, marker: str) -> Column:
        return F.split(column, re.escape(marker), -1)

    def parse_turn(segments: Column) -> Column:
        has_header = ~segments[0].startswith(template.next_message)
        header_role = template.unescape(
            F.substring_index(segments[0], template.turn_start, -1)
        )
        role = F.when(has_header, header_role).otherwise(continued_role)
        continuation = F.substr(segments[0], F.lit(len(template.next_message) + 1))
        return F.transform(
            split_on_marker(
                F.when(has_header, segments[1]).otherwise(continuation),
                template.next_message,
            ),
            lambda body: F.struct(
                role.alias("role"), template.unescape(body).alias("text")
            ),
        )

    turns = F.array_remove(split_on_marker(text, template.turn_end), "")
    turn_segments = F.transform(
        turns, lambda turn: split_on_marker(turn, template.role_end)
    )
    return F.flatten(F.transform(turn_segments, parse_turn))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the text covered by the loss spans, without separators, and unescape it."""
    span_texts = F.transform(
        loss_spans, lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return template.unescape(F.array_join(span_texts, ""))


def _split_into_parts(messages: DataFrame, max_messages: int) -> DataFrame:
    """Collect the sorted ``messages`` of each ``part``, with ``role_before`` and ``role_after``.

    Only conversations longer than ``max_messages`` need to be ranked.
    """
    n_parts = F.ceil(F.count("*") / max_messages).alias("n_parts")
    multipart = Lookup(
        messages.groupBy("conv_id").agg(n_parts).filter("n_parts > 1"), ["conv_id"]
    )
    part_defaults = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    role_defaults = dict.fromkeys(
        ["role_before", "role_after"], F.lit(None).cast("string")
    )
    single_part = multipart.join(messages, "anti") if multipart.n_rows else messages
    df = single_part.select(
        "conv_id", F.struct(*_SORT_COLUMNS).alias("message")
    ).withColumns(part_defaults | role_defaults)
    if multipart.n_rows:
        ranked = with_position(multipart.join(messages), ["conv_id"], _SORT_COLUMNS)
        df = df.unionByName(_assign_to_parts(ranked, max_messages))
    return df.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list("message")).alias("messages"),
        *[F.max(name).alias(name) for name in role_defaults],
    )


def _assign_to_parts(ranked: DataFrame, max_messages: int) -> DataFrame:
    """Assign each ``message`` to a ``part``, and copy boundary roles to the adjacent parts."""
    part = F.floor(F.col("position") / max_messages)
    offset = F.col("position") % max_messages
    steps = F.array(
        F.lit(0), F.when(offset == 0, -1), F.when(offset == max_messages - 1, 1)
    )
    step = F.col("step")
    return (
        ranked.withColumn("step", F.explode(F.array_compact(steps)))
        .filter((part + step).between(0, F.col("n_parts") - 1))
        .select(
            "conv_id",
            (part + step).alias("part"),
            "n_parts",
            F.when(step == 0, F.struct(*_SORT_COLUMNS)).alias("message"),
            F.when(step == 1, F.col("role")).alias("role_before"),
            F.when(step == -1, F.col("role")).alias("role_after"),
        )
    )


def _merge_consecutive_roles(messages: Column) -> Column:
    """Merge consecutive sorted messages with the same role into turns of ``role`` and ``texts``."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        is_same_role = last_turn["role"].eqNullSafe(message["role"])
        texts = F.when(
            is_same_role, F.array_append(last_turn["texts"], message["text"])
        )
        turn = F.struct(
            message["role"].alias("role"),
            texts.otherwise(F.array(message["text"])).alias("texts"),
        )
        return F.array_append(
            F.slice(turns, 1, F.size(turns) - is_same_role.cast("int")), turn
        )

    return F.aggregate(
        messages,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_message,
    )


def _compute_loss_spans(
    turns: Column, starts_mid_turn: Column, template: ChatTemplate
) -> Column:
    """Compute the start and length of each ``learnt_role`` message in the formatted text."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        def accumulate_text(state: Column, text: Column) -> Column:
            span = F.struct(state["at"].alias("start"), F.length(text).alias("length"))
            is_loss_role = turn["role"] == template.learnt_role
            updated_spans = F.when(is_loss_role, F.array_append(state["spans"], span))
            next_offset = state["at"] + F.length(text) + len(template.next_message)
            return make_state(next_offset, updated_spans.otherwise(state["spans"]))

        body_offset = acc["at"] + F.length(turn["role"]) + turn_overhead
        return F.aggregate(
            turn["texts"], make_state(body_offset, acc["spans"]), accumulate_text
        )

    # Offsets assume a separator after every message; the start of the next turn corrects for this.
    end_adjustment = len(template.turn_end) - len(template.next_message)
    turn_overhead = end_adjustment + len(template.turn_start) + len(template.role_end)
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    mid_turn_offset = (
        len(template.next_message) - turn_overhead - F.length(turns[0]["role"])
    )
    initial_offset = F.when(starts_mid_turn, mid_turn_offset).otherwise(-end_adjustment)
    return F.aggregate(turns, make_state(initial_offset, empty_spans), accumulate_turn)[
        "spans"
    ]
