"""Mine templates from log messages, such as ``Task <*> of <*> died on <*>``.

1. Mask variable values (numbers, IDs and lists). This reduces the lines to far fewer distinct
   token sequences, called *shapes*.
2. Find *slots*: positions where shapes that start the same way have many distinct tokens, such as
   after ``Task <*> of``. Low cardinality indicates different messages instead, which keeps a rare
   failure separate from a common success message with the same prefix.
3. From a shape's first slot onward, keep a token only if it is frequent among that slot's shapes.
   This recovers the constant text after a value, however many tokens the value spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import with_column_once
from nestflow.operators.logs.entries import is_error, deduplicate_lines
from nestflow.operators.skew import SaltedKey
from nestflow.operators.summary import Measure, add_counts, roll_up, summarize
from nestflow.scratch import materialize, materialize_with_metrics

WILDCARD = "<*>"

# A token containing a digit, or a hexadecimal ID made up only of letters.
_VALUE_TOKEN_PATTERN = r"(?<!\S)(?:[^\s\d]*+\d|[a-f]{8,}+\b)\S*+"
# A colon followed by five or more comma-separated items.
_VALUE_LIST_PATTERN = r":[^,:;]*+(?:,[^,:;]*+){4,}+"
_REPEATED_WILDCARD_PATTERN = r"<\*>(?: <\*>)++"

_TEMPLATE_MEASURES = (
    Measure("line_count", "count(*)", add_counts),
    Measure("error_lines", "count_if(is_error)", add_counts),
    Measure("first_seen", "min(logged_at)", F.min),
    Measure("last_seen", "max(logged_at)", F.max),
    Measure("example", "min(event)", F.min),
)


def mask_message_values(event: Column) -> Column:
    """Tokenize a message, replacing numbers, IDs and lists with wildcards."""
    without_lists = F.regexp_replace(event, _VALUE_LIST_PATTERN, f": {WILDCARD}")
    masked = F.regexp_replace(without_lists, _VALUE_TOKEN_PATTERN, WILDCARD)
    return F.regexp_extract_all(masked, F.lit(r"\S+"), 0)


def _with_first_slot(
    shapes: DataFrame, token_count: int, min_variants: int
) -> DataFrame:
    """Add each shape's first ``slot``, its position (``place``) and shape count (``slot_shapes``)."""
    shape = F.col("shape")
    contexts = F.transform(
        shape,
        lambda token, pos: F.struct(
            pos.alias("place"),
            F.xxhash64(shape[0], pos, F.get(shape, pos - 1)).alias("slot"),
            token.alias("word"),
        ),
    )
    token_positions = shapes.select("shape_id", F.inline(contexts)).filter(
        F.col("place") > 0
    )
    slots = (
        token_positions.groupBy("slot")
        .agg(
            F.count_distinct("word").alias("variants"),
            F.count("*").alias("slot_shapes"),
        )
        .filter(F.col("variants") >= min_variants)
    )
    by_slot = SaltedKey.from_counts(slots, "slot", "slot_shapes", at_most=token_count)
    first_slots = (
        by_slot.join(token_positions.drop("word"), slots)
        .groupBy("shape_id")
        .agg(
            F.min("place").alias("place"),
            *(F.min_by(name, "place").alias(name) for name in ("slot", "slot_shapes")),
        )
    )
    return materialize(shapes.join(first_slots, "shape_id", "left"))


def _mask_rare_tokens(
    shapes_with_slots: DataFrame, token_count: int, min_support: float
) -> DataFrame:
    """Mask tokens, from the first slot onward, that are rare among that slot's shapes."""
    tokens = shapes_with_slots.select(
        "*", F.posexplode("shape").alias("at", "word")
    ).select(
        "shape_id",
        "slot_shapes",
        "at",
        "word",
        (F.col("at") < F.col("place")).alias("is_before_slot"),
        F.xxhash64("slot", "word").alias("slot_word"),
    )
    frequent_tokens = materialize(
        tokens.filter(~F.col("is_before_slot"))
        .groupBy("slot_word", "slot_shapes")
        .agg(F.count_distinct("shape_id").alias("shapes"), F.count("*").alias("uses"))
        .filter(
            F.col("shapes") >= F.greatest(min_support * F.col("slot_shapes"), F.lit(2))
        )
        .select("slot_word", "uses")
    )
    is_constant = F.col("is_before_slot") | F.col("uses").isNotNull()
    indexed_token = F.struct(
        "at", F.when(is_constant, F.col("word")).otherwise(WILDCARD).alias("word")
    )
    masked_shapes = (
        SaltedKey.from_counts(frequent_tokens, "slot_word", "uses", at_most=token_count)
        .join(tokens, frequent_tokens, "left")
        .groupBy("shape_id")
        .agg(F.sort_array(F.collect_list(indexed_token))["word"].alias("shape"))
    )
    return shapes_with_slots.drop("shape").join(masked_shapes, "shape_id")


def mine_templates(
    entries: DataFrame, min_variants: int = 5, min_support: float = 0.3
) -> DataFrame:
    """Return each template with its line and error counts, first and last timestamps and an example.

    Every distinct line with a non-null event counts toward exactly one template. A slot requires at
    least ``min_variants`` distinct tokens. Later tokens are kept only if they appear in at least a
    ``min_support`` fraction of the slot's shapes.
    """
    with_event = entries.filter(F.col("event").isNotNull())
    lines = deduplicate_lines(
        with_event, "event", "logged_at", is_error().alias("is_error")
    )
    lines = with_column_once(lines, "shape", mask_message_values(F.col("event")))
    shapes = summarize(lines, ["shape"], _TEMPLATE_MEASURES)
    shapes_with_ids = shapes.withColumn("shape_id", F.monotonically_increasing_id())
    shapes, metrics = materialize_with_metrics(
        shapes_with_ids, words=F.sum(F.array_size("shape"))
    )
    token_count = metrics["words"] or 0
    shapes = _with_first_slot(shapes, token_count, min_variants)
    has_slot = F.col("slot").isNotNull()
    masked_shapes = _mask_rare_tokens(shapes.filter(has_slot), token_count, min_support)
    template = F.regexp_replace(
        F.array_join("shape", " "), _REPEATED_WILDCARD_PATTERN, WILDCARD
    )
    templated_shapes = masked_shapes.unionByName(shapes.filter(~has_slot)).withColumn(
        "template", template
    )
    return roll_up(templated_shapes, ["template"], _TEMPLATE_MEASURES)
