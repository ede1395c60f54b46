"""Convert a multi-party conversation into one training dialogue per participant.

In a participant's dialogue, their own messages take the assistant role and contribute to the loss,
and every other participant is a named user. Everything runs in the JVM. Message text is shuffled
once, before it is replicated for each participant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.arrays import cumulative_sum
from hoopmart.operators.lineage import materialize
from hoopmart.operators.ranking import ascending, number_rows

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
INVALID_NAME_CHAR_PATTERN = r"[^\p{L}\p{N}.-]"
# Approximate template overhead per message, so that empty messages also count toward part size.
MARKUP_CHARS = 40
MESSAGES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    name_prefix: str = " name="
    separator: str = "\n"
    closing: str = "<|im_end|>\n"

    def header(self, speaker: Column, assistant: Column) -> Column:
        name = F.regexp_replace(
            F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), INVALID_NAME_CHAR_PATTERN, "_"
        )
        role = (
            F.when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .when(speaker == assistant, "assistant")
            .otherwise(F.concat(F.lit(f"user{self.name_prefix}"), name))
        )
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))


def rotate_perspectives(
    messages: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
    silent_parts: bool = False,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `speaker` and `text` once for each participant.

    Returns `conv_id`, the participant as `assistant`, `part`, `n_messages`, the rendered `text`,
    and `loss_spans`: the `start` and `end` offsets, in code points, of each of the participant's
    messages including its closing marker. Spans are computed from lengths, so a marker that appears
    inside a message does not affect them.

    Messages are ordered by turn, nulls last, with ties broken by a content hash; turn numbers are
    used only for ordering. Duplicate rows are dropped, null text is treated as empty, and rows with
    a null `conv_id` form one conversation. `system` keeps its role, and a null speaker becomes the
    user `unknown`. Neither is a participant, so a conversation with no other speaker yields no rows.

    By default each conversation yields one row per participant (part 0), so the longest one must
    fit in a task's memory. Set `part_chars` to bound the row size by starting a new part after
    every `part_chars` characters. A part is rendered only for the participants who speak in it.
    With `silent_parts` it is rendered for all participants of the conversation, so that
    `merge_conversation_parts` reproduces the unsplit dialogues exactly.
    """
    if part_chars is not None and part_chars < 1:
        raise ValueError("A part must have room for a character")
    cleaned = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("draw", F.expr("xxhash64(speaker IS NULL, speaker, text)"))
    messages_expr = (
        "collect_set((turn IS NULL AS unnumbered, turn, draw, speaker, text))"
    )
    with_part = (
        _with_part_index(cleaned, part_chars)
        if part_chars
        else cleaned.selectExpr("*", "0L part")
    )
    by_part = with_part.groupBy("conversation", "part")
    parts = by_part.agg(F.expr(f"sort_array({messages_expr}) AS messages"))

    if silent_parts:
        speakers = cleaned.selectExpr("conversation", "speaker AS assistant").distinct()
        dialogues = parts.join(speakers, "conversation")
    else:
        dialogues = parts.withColumn(
            "assistant", F.explode(F.array_distinct("messages.speaker"))
        )
    return dialogues.filter(F.col("assistant") != SYSTEM_ROLE).select(
        "conversation.conv_id",
        "assistant",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(_render_messages(template), "").alias("text"),
        _compute_loss_spans(template).alias("loss_spans"),
    )


def merge_conversation_parts(dialogues: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation and assistant. The largest must fit in memory."""
    part_window = Window.partitionBy("conv_id", "assistant").orderBy("part")
    length = F.length("text")
    with_shift = dialogues.withColumn("shift", F.sum(length).over(part_window) - length)
    shift_span = (
        "span -> (int(span.start + shift) AS start, int(span.end + shift) AS end)"
    )
    parts_expr = f"sort_array(collect_list((part, text, transform(loss_spans, {shift_span}) AS spans)))"
    aggregated = with_shift.groupBy("conv_id", "assistant").agg(
        F.sum("n_messages").cast("int").alias("n_messages"),
        F.expr(f"{parts_expr} AS parts"),
    )
    merged_exprs = [
        "array_join(parts.text, '') AS text",
        "flatten(parts.spans) AS loss_spans",
    ]
    return aggregated.selectExpr(
        "conv_id", "assistant", "0L AS part", "n_messages", *merged_exprs
    )


def _with_part_index(messages: DataFrame, part_chars: int) -> DataFrame:
    """Add `part`: the total size of the preceding distinct messages, floor-divided by `part_chars`."""
    with_size = messages.withColumn("size", F.length("text") + MARKUP_CHARS)
    totals = with_size.groupBy("conversation").agg(F.sum("size").alias("with_repeats"))
    oversized = materialize(
        totals.filter(totals.with_repeats > part_chars).select("conversation")
    )
    key_cols = ["conversation", "turn", "draw"]
    deduplicated = (
        with_size.join(oversized, "conversation")
        .groupBy(key_cols)
        .agg(F.max("size").alias("size"))
    )

    # Compute the running total within chunks, then across them, so no task processes all messages.
    ranked = number_rows(
        deduplicated, ["conversation"], ascending("turn", "draw"), "rank"
    )
    chunked = ranked.selectExpr("*", f"rank DIV {MESSAGES_PER_CHUNK} AS chunk")
    chunk_totals = chunked.groupBy("conversation", "chunk").agg(
        F.sum("size").alias("total")
    )
    chunk_offset = (
        "sum(total) OVER (PARTITION BY conversation ORDER BY chunk) - total AS earlier"
    )
    offset_in_chunk = (
        "sum(size) OVER (PARTITION BY conversation, chunk ORDER BY rank) - size"
    )
    assigned = chunked.join(
        chunk_totals.selectExpr("*", chunk_offset), ["conversation", "chunk"]
    ).select(
        F.struct(*key_cols).alias("place"),
        F.expr(f"(earlier + {offset_in_chunk}) DIV {part_chars} AS part"),
    )
    # Materialize so that Spark has accurate size statistics; this table is almost always empty.
    later_parts = materialize(assigned.filter("part > 0"))
    return messages.join(
        later_parts, F.struct(*key_cols) == later_parts.place, "left"
    ).fillna({"part": 0})


def _render_messages(template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        header = template.header(message.speaker, F.col("assistant"))
        return F.concat(header, message.text, F.lit(template.closing))

    return F.transform("messages", render)


def _compute_loss_spans(template: ChatTemplate) -> Column:
    def build_span(message: Column, end: Column) -> Column:
        start = end - F.length(message.text) - len(template.closing)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.when(message.speaker == F.col("assistant"), span)

    end_offsets = cumulative_sum(
        F.transform(_render_messages(template), lambda message: F.length(message))
    )
    return F.array_compact(F.zip_with("messages", end_offsets, build_span))
