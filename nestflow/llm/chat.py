"""Convert multi-party conversations into training examples, one per participant's perspective.

Uses only Spark SQL expressions. Turns are shuffled once, to group them by conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import with_column_once
from nestflow.llm.frames import join_null_safe, materialize_for_join
from nestflow.operators.ordering import with_row_number_per_key

# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


def _escape_chatml(text: Column) -> Column:
    """Escape ChatML delimiters in the text so that it cannot inject a fake turn."""
    for delimiter in (OPEN, CLOSE):
        text = F.replace(text, F.lit(delimiter), F.lit(delimiter.replace("<|", "< |")))
    return text


def _split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column that splits conversations into chunks of up to ``max_turns`` turns."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_conv_ids = materialize_for_join(
        turn_counts_df.filter(F.col("count") > max_turns).select("conv_id")
    )
    short_df = join_null_safe(
        turns_df, long_conv_ids.rows, "anti", ["conv_id"]
    ).withColumn("part", F.lit(0))
    if not long_conv_ids.count:
        return short_df
    order_cols = [F.asc_nulls_last("turn"), "speaker", "text"]
    long_df = join_null_safe(turns_df, long_conv_ids.rows, "semi", ["conv_id"])
    numbered_df = with_row_number_per_key(long_df, ["conv_id"], order_cols, "place")
    part = F.floor((F.col("place") - 1) / max_turns).cast("int")
    return short_df.unionByName(numbered_df.withColumn("part", part).drop("place"))


def _build_message(turn: Column, perspective: Column) -> Column:
    """Convert a turn to a chat message, treating the ``perspective`` speaker as the assistant."""
    speaker = turn["speaker"]
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == perspective, ASSISTANT)
        .otherwise(USER)
    )
    name = F.coalesce(
        F.regexp_replace(_escape_chatml(speaker), r"\s", "_"), F.lit(UNKNOWN_SPEAKER)
    )
    return F.struct(
        role.alias("role"),
        F.when(role == USER, name).alias("name"),
        turn["text"].alias("content"),
    )


def _render_header(message: Column) -> Column:
    role_label = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(F.lit(OPEN), role_label, F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message["content"], F.lit(CLOSE + "\n"))


def _loss_spans(messages: Column) -> Column:
    """Return the spans of assistant content in the rendered text, including closing delimiters."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(CLOSE)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == ASSISTANT, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_value = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_value, accumulate_spans)["spans"]


def render_speaker_perspectives(
    conversations: DataFrame, speaker_column: str = "role", max_turns: int = 256
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``text`` and ``speaker_column``) once per participant.

    That participant, the ``perspective``, becomes the assistant and the others become named users;
    the speaker "system" keeps the system role. Each output row has the ``messages``, their ChatML
    ``text``, and the loss mask ``loss_spans``: the code point ranges of assistant content including
    closing delimiters, with total length ``n_loss_chars``. Conversations longer than ``max_turns``
    are split so that none has to fit in one task, and each ``part`` is rendered only for the
    participants who speak in it.

    Turns are ordered by number, nulls last, with ties broken by speaker and text. Duplicate rows
    are kept. Null text is treated as empty. A null speaker becomes the user "unknown" and is never
    the assistant. Rows with a null ``conv_id`` form one conversation. A part with no participants
    produces no rows, nor does empty input. Other columns are ignored.
    """
    text = _escape_chatml(F.coalesce("text", F.lit(""))).alias("text")
    speaker = F.col(speaker_column).cast("string").alias("speaker")
    turns_df = _split_conversations(
        conversations.select("conv_id", "turn", speaker, text), max_turns
    )
    sortable_turn = F.struct(F.isnull("turn").alias("last"), "turn", "speaker", "text")
    grouped_df = turns_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(sortable_turn)).alias("turns")
    )

    participants = F.array_remove(
        F.array_compact(F.array_distinct("turns.speaker")), SYSTEM
    )
    perspectives_df = grouped_df.withColumn("perspective", F.explode(participants))
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("perspective"))
    )
    examples_df = with_column_once(perspectives_df, "messages", messages).select(
        "conv_id",
        "part",
        "perspective",
        "messages",
        F.array_join(F.transform("messages", _render_message), "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples_df.withColumn("n_loss_chars", n_loss_chars)
