"""Convert a multi-speaker conversation into one training example per speaker.

From a speaker's perspective, their own turns take the assistant role and are included in the loss mask. All other
speakers become named users, and system turns keep their role. Uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.expressions import let, prefix_scan
from cohortkit.operators.joins import fanout_join, lookup_join
from cohortkit.operators.ordering import add_row_index, running_total
from cohortkit.runtime.workspace import materialize


@dataclass(frozen=True)
class ChatFormat:
    """Chat template settings.

    A message is rendered as `start`, the role, " name=" and the name (users only), a newline, the content, `end`
    and a trailing newline. `system` is the speaker whose turns are system prompts, and `unknown` is the name used
    for a null speaker.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unknown: str = "unknown"

    def participant(self, speaker: Column) -> Column:
        """Return the speaker, or null for the system speaker, which has no perspective."""
        return F.nullif(speaker, F.lit(self.system))

    def defused(self, text: Column) -> Column:
        """Escape start and end markers with a space after their first character, to prevent turn injection."""
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )
        has_marker = text.contains(self.start) | text.contains(self.end)
        return F.when(has_marker, F.regexp_replace(text, pattern, "$0 ")).otherwise(
            text
        )


def render_speaker_perspectives(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    max_turns: int = 1000,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation once per non-system speaker.

    Returns the conversation id, the speaker as `perspective`, `part`, the `messages` (role, name, content), the
    rendered `text`, and the loss `mask`: the `start` and exclusive `end`, in code points, of each span to train on.
    A span covers the content and end marker of one of the speaker's own turns.

    Conversations longer than `max_turns` continue in parts 1, 2 and so on, so that no row or task has to hold an
    entire conversation. Every speaker gets every part, and the parts' texts concatenate to the full conversation.

    Turns are sorted by `order_col` (nulls last), then by speaker and text. Duplicate rows are all rendered. Null
    text is treated as empty, and long text is not truncated. Null conversation ids form one conversation. A null
    speaker is an unknown user in every perspective. A conversation with only null and system speakers is rendered
    once, with a null perspective and an empty mask. Other columns are ignored; empty input returns no rows.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    turn = F.struct(
        column(order_col).isNull().alias("unplaced"),
        column(order_col).alias("place"),
        column(speaker_col).cast("string").alias("speaker"),
        chat_format.defused(F.coalesce(column(text_col), F.lit(""))).alias("content"),
    )
    # Serialize the id to JSON to get a null-safe join key.
    conversation_key = F.to_json(F.array(column(conversation_col))).alias(
        "conversation"
    )
    keyed_turns = turns.select(
        conversation_key, column(conversation_col).alias("id"), turn.alias("turn")
    )
    oversized = materialize(
        keyed_turns.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )
    if oversized.isEmpty():
        views = _build_full_views(keyed_turns, chat_format)
    else:
        counted = lookup_join(
            keyed_turns,
            running_total(oversized, ["conversation"], "count", "up_to"),
            "conversation",
        )
        full_views = _build_full_views(counted.filter(F.isnull("count")), chat_format)
        views = full_views.unionByName(
            _build_chunked_views(counted.dropna(subset="count"), chat_format, max_turns)
        )

    messages = _build_messages(chat_format).alias("messages")
    examples = views.select(
        F.col("id").alias(conversation_col), "perspective", "part", messages
    )
    return examples.withColumns(_render_messages(F.col("messages"), chat_format))


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    parts = turns.groupBy("conversation", "id", part.cast("long").alias("part"))
    return parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def _build_full_views(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    speakers = F.array_distinct(
        F.array_compact(F.transform("turns.speaker", chat_format.participant))
    )
    return _collect_turns(turns, F.lit(0)).withColumn(
        "perspective", F.explode_outer(speakers)
    )


def _build_chunked_views(
    turns: DataFrame, chat_format: ChatFormat, max_turns: int
) -> DataFrame:
    """Index turns with a range sort, which distributes a conversation across tasks, and split them into parts."""
    indexed = add_row_index(turns, ["conversation", "turn"], "position")
    parts = _collect_turns(
        indexed, (F.col("position") - F.col("up_to") + F.col("count")) / max_turns
    )
    speakers = indexed.select(
        "conversation",
        chat_format.participant(F.col("turn.speaker")).alias("perspective"),
    )
    return fanout_join(
        parts,
        materialize(speakers.dropna().distinct()),
        "conversation",
        skew_from=indexed,
    )


def _build_messages(chat_format: ChatFormat) -> Column:
    def build_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = F.when(speaker == chat_format.system, "system").when(
            speaker == F.col("perspective"), "assistant"
        )
        name = chat_format.defused(
            F.regexp_replace(
                F.coalesce(speaker, F.lit(chat_format.unknown)), r"\s", "_"
            )
        )
        return F.struct(
            role.otherwise("user").alias("role"),
            F.when(role.isNull(), name).alias("name"),
            turn["content"].alias("content"),
        )

    return F.transform("turns", build_message)


def _render_messages(messages: Column, chat_format: ChatFormat) -> dict[str, Column]:
    def render_message(message: Column) -> Column:
        header = F.concat_ws(" name=", message["role"], message["name"])
        start, end, newline = map(F.lit, (chat_format.start, chat_format.end, "\n"))
        return F.concat(start, header, newline, message["content"], end, newline)

    def build_loss_mask(offsets: Column) -> Column:
        def build_span(message: Column, i: Column) -> Column:
            end = offsets[i + 1] - 1
            start = end - len(chat_format.end) - F.length(message["content"])
            return F.when(
                message["role"] == "assistant",
                F.struct(start.alias("start"), end.alias("end")),
            )

        return F.array_compact(F.transform(messages, build_span))

    offsets = prefix_scan(
        F.transform(messages, lambda message: F.length(render_message(message))),
        lambda a, b: a + b,
    )
    return {
        "text": F.array_join(F.transform(messages, render_message), ""),
        "mask": let(offsets, build_loss_mask),
    }
