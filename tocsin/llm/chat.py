"""Convert chat event logs to training text using built-in Spark SQL functions.

A log has one row per event. ``conv_id``, ``turn`` and ``message_id`` identify a message, and
``seq`` orders its events. Each event has a ``role``, a ``text`` and one of these ``kind`` values:

========== ==========================================================================
start      Starts the message and sets its role and any initial text.
delta      Appends streamed text.
edit       Replaces the text.
regenerate Clears the text; the replacement follows as deltas.
delete     Deletes the message.
========== ==========================================================================

The log is shuffled once, by conversation. Very long conversations are split by turn number into
*parts* that separate tasks aggregate and render. Concatenating the parts in order gives the full
conversation.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    first,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from tocsin.llm.texts import join_lookup
from tocsin.scratch import materialize

# Events with equal ``seq`` are applied in this order.
EVENT_KINDS = ("start", "regenerate", "edit", "delta", "delete")
_REVISION_KINDS = ("regenerate", "edit", "delete")
_MESSAGE_KEY = ("conv_id", "turn", "message_id")
TURNS_PER_PART = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These markers and the ``reserved`` strings are escaped in roles and texts by inserting a
    backslash after their first character. Literal backslashes are doubled. The loss mask covers
    the texts of ``trained_role``.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        lookahead = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) turns."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                split_part(body, lit(self.text_start), lit(n)) for n in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(turns, parse_turn)

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss mask span."""

        def extract_span(span: Column) -> Column:
            return self.unescape(substr(formatted, span["start"] + 1, span["length"]))

        return transform(spans, extract_span)


def _repartition_by_conversation_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    part = greatest(expr(f"turn div {turns_per_part:d}"), lit(0))
    return df.withColumn("part", part).repartition("conv_id", "part")


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Drop events superseded by a later revision, to limit the data collected per message."""
    kind = col("kind")
    message_key = struct(*_MESSAGE_KEY)
    valid_events = events.filter(kind.isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY,
        "seq",
        "kind",
        coalesce(when(kind != "regenerate", col("text")), lit("")).alias("text"),
        when(kind == "start", col("role")).alias("role"),
    )
    revisions = valid_events.filter(kind.isin(*_REVISION_KINDS)).groupBy(
        message_key.alias("message")
    )
    latest_revisions = materialize(
        revisions.agg(F.max("seq").alias("seq")), "revisions"
    )
    joined, revision_column = join_lookup(valid_events, message_key, latest_revisions)
    is_superseded = (col("seq") < col(revision_column)["seq"]) & (kind != "start")
    return joined.filter(~is_superseded.eqNullSafe(True)).drop(revision_column)


def _aggregate_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sorted_events = sort_array(collect_set(struct("seq", precedence, "text", "kind")))
    reset_indices = transform(
        "events", lambda event, i: when(event["kind"] != "delta", i)
    )
    active_events = F.slice(
        "events", zeroifnull(array_max(reset_indices)) + 1, size("events")
    )
    return (
        _repartition_by_conversation_part(
            _drop_superseded_events(events), turns_per_part
        )
        .groupBy(*_MESSAGE_KEY, "part")
        .agg(F.min("role").alias("role"), sorted_events.alias("events"))
        .withColumn("events", active_events)
        .filter(col("events")[0]["kind"] != "delete")
        .select(
            *_MESSAGE_KEY, "part", "role", array_join("events.text", "").alias("text")
        )
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Reconstruct the final state of each message from an event log.

    Returns ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``. The text comes from the
    message's latest start, edit or regenerate event, followed by any later deltas. Deleted messages
    are omitted unless they are revised afterwards.

    Duplicate events are applied once, and events of an unknown kind are ignored. A null ``seq``
    sorts first, and ties are broken by ``EVENT_KINDS`` order and then by text. Null text is treated
    as empty, and null ids are valid keys. A message without a start event has a null role. Other
    columns are ignored.
    """
    return _aggregate_events(events, TURNS_PER_PART).drop("part")


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    header = concat(lit(template.turn_start), role, lit(template.text_start))
    window_spec = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_length = len(template.turn_end)
    with_offsets = (
        messages.fillna("", ["role", "text"])
        .withColumns({"head": header, "body": text})
        .withColumn("length", length("body").cast("long"))
        .withColumn(
            "end", F.sum(length("head") + col("length") + end_length).over(window_spec)
        )
        .withColumn("start", col("end") - end_length - col("length"))
    )
    rendered = struct(
        "start", concat("head", "body", lit(template.turn_end)).alias("text")
    )
    loss_span = when(col("role") == template.trained_role, struct("start", "length"))
    return with_offsets.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(rendered))["text"], "").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. The spans give the
    zero-based ``start`` and the ``length``, in code points, of each text from the trained role. A
    conversation produces one row (part 0) unless its turn numbers reach ``turns_per_part``.

    Every input row is rendered as a turn, including duplicates. Null turns sort first in part 0,
    and ties are broken by role and then by text. Null roles and texts are treated as empty, and
    rows with a null ``conv_id`` form one conversation. Text is never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    turns = messages.select("conv_id", "turn", "role", "text")
    return _render(_repartition_by_conversation_part(turns, turns_per_part), template)


def format_chat_logs(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Combine ``reconstruct_messages`` and ``render_conversations`` in a single shuffle."""
    return _render(_aggregate_events(events, turns_per_part), template)


def _compute_digests(transcript: Column, masked: Column) -> Column:
    return struct(
        sha2(transcript, 256).alias("turns_sha256"),
        length(masked).cast("long").alias("loss_chars"),
        sha2(masked, 256).alias("loss_sha256"),
    )


def _parse_rendered(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Recover each part's transcript and loss mask text from the rendered output alone."""

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    return rendered.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(transform("turns", format_turn), "").alias("transcript"),
        array_join(template.masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).alias("formatted_chars"),
    )


def audit_formatted(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute digests for validation against the source.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over all roles and texts,
    each followed by a line feed; ``loss_chars`` and ``loss_sha256`` for the text covered by the
    loss mask; and ``formatted_chars``.

    Single-part conversations are hashed before the aggregation shuffle. SHA-256 digests cannot be
    merged, so the texts of a multi-part conversation are concatenated and must fit in one value.
    """
    conv_key = struct("conv_id")
    multipart = rendered.filter(col("part") > 0).groupBy(conv_key.alias("key")).count()
    parts, multipart_column = join_lookup(
        _parse_rendered(rendered, template),
        conv_key,
        materialize(multipart, "long-conversations"),
    )
    is_single_part = isnull(multipart_column)
    single_digests = when(
        is_single_part, _compute_digests(col("transcript"), col("masked"))
    )
    part_texts = when(~is_single_part, struct("part", "transcript", "masked"))
    multipart_digests = _compute_digests(
        array_join("parts.transcript", ""), array_join("parts.masked", "")
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            first(single_digests).alias("digests"),
            sort_array(collect_list(part_texts)).alias("parts"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
        .withColumn("digests", coalesce("digests", multipart_digests))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )
