"""Reconstruct conversations from an event log and render them for training, using only built-in functions.

The log has one row per event: ``conv_id``, the sequence number ``seq`` within the conversation, the target
``message_id``, the event type ``kind``, ``role`` and ``text``.

==============  ============================================================
``message``     creates a message with a role and initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  resets the message, with initial text that may be empty
``delete``      deletes the message, unless a later event recreates it
==============  ============================================================

Merging events is associative, so each chunk of sequence numbers is pre-aggregated independently. This spreads a skewed
conversation across many tasks and passes only one fragment per message and chunk downstream. A log that is already
partitioned by conversation, such as a bucketed table, needs no shuffle.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tallyloom.llm.corpus import null_to_empty

# Sequence numbers per pre-aggregation chunk. Affects performance, but not the reconstructed messages.
SEQ_CHUNK_SIZE = 4096

_EVENT_TYPES = ["message", "edit", "regenerate", "delete", "delta"]
_MAX_SEQ = 2**63 - 1
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``role_open``, the role, ``role_close``, a newline, the text, ``turn_end`` and a newline.

    In message text, the first character of each marker and ``reserved`` string is escaped as a numeric character
    reference, as in ``&#60;/s>``. ``&#`` is escaped the same way, which makes escaping reversible. In roles, every
    character that begins or ends a marker is escaped. Markers must not contain digits or any of ``&#;``.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d\n]+", marker) for marker in self._markers()[1:]
        ):
            raise ValueError(
                "a marker must not be empty or contain a digit, a line feed or one of &#;"
            )

    def escape(self, text: Column) -> Column:
        return _replace_all(
            text,
            {
                marker: _char_reference(marker[0]) + marker[1:]
                for marker in self._markers()
            },
        )

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text,
            {_char_reference(char): char for char in reversed(self._edge_characters())},
        )

    def header(self, role: Column) -> Column:
        escaped_role = _replace_all(
            role, {char: _char_reference(char) for char in self._edge_characters()}
        )
        return concat(lit(self.role_open), escaped_role, lit(f"{self.role_close}\n"))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        raw_turns = array_remove(split(formatted, rf"\Q{self.turn_end}\E\n"), "")
        stripped = transform(
            raw_turns, lambda turn: substr(turn, lit(len(self.role_open) + 1))
        )
        return transform(
            transform(
                stripped, lambda turn: split(turn, rf"\Q{self.role_close}\E\n", 2)
            ),
            parse_turn,
        )

    def read_masked(self, rendered: DataFrame) -> DataFrame:
        """Add a ``masked_texts`` column with the unescaped text of each span in ``loss_spans``.

        Seeking to a code point requires a linear scan, so the string is first split into indexable, fixed-size pages.
        """

        def extract_span(span: Column) -> Column:
            first_page = floor(span["start"] / _PAGE_CHARS)
            n_pages = floor(span["length"] / _PAGE_CHARS) + 2
            page_text = array_join(
                F.slice("_pages", (first_page + 1).cast("int"), n_pages.cast("int")), ""
            )
            return self.unescape(
                substring(page_text, span["start"] % _PAGE_CHARS + 1, span["length"])
            )

        pages = regexp_extract_all("formatted", lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
        # A generator's output is computed once per row; a plain column would be inlined and recomputed for each span.
        paged = rendered.withColumn("_pages", explode(array(pages)))
        return paged.withColumn(
            "masked_texts", transform("loss_spans", extract_span)
        ).drop("_pages")

    def _markers(self) -> list[str]:
        return ["&#", self.role_open, self.role_close, self.turn_end, *self.reserved]

    def _edge_characters(self) -> list[str]:
        return [
            "&",
            *dict.fromkeys(
                marker[index] for marker in self._markers()[1:] for index in (0, -1)
            ),
        ]


def reconstruct_messages(
    event_log: DataFrame, stretch: int = SEQ_CHUNK_SIZE
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``message_id``, ``role``, ``text`` and its first event's ``seq``.

    Duplicate events are applied once. Events with the same ``seq`` are ordered as in the table above, with deltas last,
    then by text; a null ``seq`` sorts last. Unknown event types and extra columns are ignored. Null is a valid id, and
    null text is treated as empty. The role is the first non-null role, or empty if there is none.
    """
    return _merge_fragments(_build_fragments(event_log, stretch))


def render_turns(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each message as a turn in ``piece``, with the ``start`` and ``length`` of its loss span, if any."""
    header = template.header(null_to_empty("role"))
    body = template.escape(null_to_empty("text"))
    parts = messages.select(
        "conv_id",
        "seq",
        "message_id",
        "role",
        header.alias("header"),
        body.alias("body"),
    )
    return parts.select(
        "conv_id",
        "seq",
        "message_id",
        concat("header", "body", lit(f"{template.turn_end}\n")).alias("piece"),
        when(col("role").isin(*template.trained_roles), length("header")).alias(
            "start"
        ),
        length("body").alias("length"),
    )


def format_conversations(
    event_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stretch: int = SEQ_CHUNK_SIZE,
) -> DataFrame:
    """Return ``conv_id``, the ``formatted`` text and ``loss_spans`` for each conversation with a non-deleted message.

    Messages are ordered by their first event, then by id. Each span gives the 0-based ``start`` and the ``length``, in
    code points, of one message text from a trained role. See ``reconstruct_messages`` for edge cases.
    """
    messages = _merge_fragments(
        _build_fragments(event_log, stretch).repartition("conv_id")
    )
    return _assemble_turns(render_turns(messages, template), "conv_id")


def format_in_parts(
    event_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stretch: int = SEQ_CHUNK_SIZE,
) -> DataFrame:
    """Like ``format_conversations``, but return one row per ``part``, for conversations too long for a single string.

    Each part contains the messages created in one chunk of ``stretch`` sequence numbers, with span offsets relative to
    the part. Concatenating the parts in ascending order gives the full conversation. Parts are spread across tasks.
    """
    turns = render_turns(reconstruct_messages(event_log, stretch), template)
    return _assemble_turns(
        turns.withColumn("part", _chunk_index(stretch)), "conv_id", "part"
    )


def _place() -> Column:
    return coalesce(col("seq").cast("long"), lit(_MAX_SEQ))


def _chunk_index(stretch: int) -> Column:
    if stretch < 1:
        raise ValueError("stretch must be positive")
    return call_function("div", _place(), lit(stretch))


def _build_fragments(event_log: DataFrame, stretch: int) -> DataFrame:
    """Pre-aggregate events per message and chunk, keeping the ``text`` from the chunk's last ``restart``, if any."""
    kind = col("kind")
    role = col("role").cast("string")
    text = null_to_empty("text").alias("text")
    event = struct(
        _place().alias("place"), array_position(lit(_EVENT_TYPES), kind), kind, text
    )
    events = event_log.filter(kind.isin(*_EVENT_TYPES))
    aggregated = events.groupBy(
        "conv_id", "message_id", _chunk_index(stretch).alias("stretch")
    ).agg(
        F.min("seq").alias("seq"),
        F.min(when(role.isNotNull(), struct(_place(), role.alias("role")))).alias(
            "first_named"
        ),
        F.max(when(kind != "delta", event)).alias("start"),
        sort_array(collect_set(when(kind == "delta", event))).alias("deltas"),
    )
    active_deltas = F.filter(
        "deltas", lambda delta: isnull("start") | (delta["place"] >= col("start.place"))
    )
    fragment_columns = {
        "restart": col("start.kind"),
        "text": concat_ws("", "start.text", active_deltas["text"]),
    }
    return aggregated.withColumns(fragment_columns).drop("start", "deltas")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate each message's fragments from its last restart onward. Superseded text is never collected."""
    restart = when(isnotnull("restart"), struct("stretch", "restart"))
    annotated = fragments.withColumn(
        "last", F.max(restart).over(Window.partitionBy("conv_id", "message_id"))
    )
    active_text = when(
        isnull("last") | (col("stretch") >= col("last.stretch")),
        struct("stretch", "text"),
    )
    non_deleted = annotated.filter(~col("last.restart").eqNullSafe("delete"))
    return non_deleted.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"),
        coalesce(F.min("first_named")["role"], lit("")).alias("role"),
        array_join(sort_array(collect_list(active_text))["text"], "").alias("text"),
    )


def _assemble_turns(turns: DataFrame, *key_columns: str) -> DataFrame:
    """Aggregate rendered turns by ``key_columns`` into the ``formatted`` text and its ``loss_spans``."""
    running_window = (
        Window.partitionBy(*key_columns)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(length("piece")).over(running_window) - length("piece")
    turns = turns.withColumn("order", struct(col("seq").isNull(), "seq", "message_id"))
    turns = turns.withColumn("start", (col("start") + offset).cast("int"))
    span = when(col("start").isNotNull(), struct("start", "length"))
    return turns.groupBy(*key_columns).agg(
        array_join(
            sort_array(collect_list(struct("order", "piece")))["piece"], ""
        ).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def _char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda result, old: replace(result, lit(old), lit(replacements[old])),
        replacements,
        text,
    )
