"""Fuzzy match place names to the registry within edit distance 1, without a cross join.

A single join resolves exact matches. For the remaining names, an edit affects only one segment of
the registry name, so the text outside that segment serves as a blocking key. Semi-joins first drop
the segments on either side whose blocking key has no match. The remaining segments are indexed by
wildcard patterns, each masking one character. Names become candidate pairs only if they differ at
one position, however many share a prefix or suffix, and duplicate names are matched only once.

Every join is a sort-merge join. Spark estimates table size from compressed files, and would
otherwise broadcast a registry of a few megabytes that explodes into millions of patterns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.text import normalize_text, words
from nestflow.scratch import materialize

PLACE_KEY_COLUMNS = ("municipio_nome", "uf_id")

# A place can only match municipalities in its own ``state``, or in any state if it has none.
STATE_MATCH_CONDITION = "uf_id IS NULL OR uf_id = state"

# Each name is shuffled once per segment. More segments make the blocking key more selective.
NUM_SEGMENTS = 3


def _normalize_name(name: str) -> Column:
    return F.array_join(words(normalize_text(F.col(name))), " ")


def _hash_masked_name(name: str, size: Column, start: Column, end: Column) -> Column:
    """Hash a name, excluding positions ``start`` to ``end`` of a name of length ``size``.

    The suffix is taken from the right, so the excluded span may be longer or shorter in this name.
    """
    return F.xxhash64(size, F.left(name, start), F.right(name, size - end))


def _explode_segments(df: DataFrame) -> DataFrame:
    """Explode each row into one row per segment (``part``) that could contain the edit."""
    return df.withColumn("part", F.explode(F.lit(list(range(NUM_SEGMENTS)))))


def _segment_bounds(size: Column) -> list[Column]:
    """Return the start and end offsets of segment ``part`` in a name of length ``size``."""
    return [
        (size * (F.col("part") + offset) / NUM_SEGMENTS).cast("int")
        for offset in (0, 1)
    ]


def _wildcard_hashes(name: str, size: Column) -> Column:
    """Hash a name once per position in segment ``part``, masking the character at that position."""
    start, end = _segment_bounds(size)
    positions = F.when(start < end, F.sequence(start, end - 1))
    return F.explode(
        F.transform(positions, lambda pos: _hash_masked_name(name, size, pos, pos + 1))
    )


def _filter_by_blocking_key(
    df: DataFrame, blocking_key: Column, other_keys: DataFrame
) -> DataFrame:
    """Keep rows whose ``blocking_key`` appears in ``other_keys`` with a compatible state."""
    join_condition = (blocking_key == F.col("rest")) & F.expr(STATE_MATCH_CONDITION)
    return df.join(other_keys.distinct().hint("merge"), join_condition, "semi")


def _match_names_one_edit_apart(queries: DataFrame, registry: DataFrame) -> DataFrame:
    """Join ``queries`` to ``registry`` rows with a compatible state and edit distance exactly 1."""
    # Try each query name at every length that a matching registry name could have.
    candidate_lengths = F.explode(
        F.sequence(F.length("name") - 1, F.length("name") + 1)
    )
    probes = _explode_segments(
        queries.select("name", "uf_id", candidate_lengths.alias("size"))
    )
    probe_length = F.col("size")
    registry_length = F.length("known_name")
    probe_key = _hash_masked_name("name", probe_length, *_segment_bounds(probe_length))
    registry_key = _hash_masked_name(
        "known_name", registry_length, *_segment_bounds(registry_length)
    )
    registry = _filter_by_blocking_key(
        _explode_segments(registry),
        registry_key,
        probes.select(probe_key.alias("rest"), "uf_id"),
    )
    registry = materialize(registry)
    probes = _filter_by_blocking_key(
        probes, probe_key, registry.select(registry_key.alias("rest"), "state")
    )

    # Pattern count grows with name length, so patterns carry the name's hash instead of its text.
    query_hash = F.xxhash64("name").alias("key")
    registry_hash = F.xxhash64("known_name").alias("known_key")
    query_patterns = probes.select("name", "size", "part").distinct()
    query_patterns = query_patterns.select(
        query_hash, _wildcard_hashes("name", probe_length).alias("pattern")
    )
    registry_patterns = registry.select("known_name", "part").distinct()
    registry_patterns = registry_patterns.select(
        registry_hash, _wildcard_hashes("known_name", registry_length).alias("pattern")
    )
    pairs = (
        query_patterns.join(registry_patterns.hint("merge"), "pattern")
        .drop("pattern")
        .distinct()
    )
    pairs = pairs.join(queries.select("*", query_hash).hint("merge"), "key")
    pairs = pairs.join(
        registry.select("*", registry_hash).hint("merge"), "known_key"
    ).filter(STATE_MATCH_CONDITION)
    return (
        pairs.filter(F.levenshtein("name", "known_name", 1) == 1)
        .drop("part")
        .distinct()
    )


def link_place_names(serving_df: DataFrame, municipios: DataFrame) -> DataFrame:
    """Match each distinct ``municipio_nome, uf_id`` to the closest registry names in that state.

    Matching ignores case, accents and punctuation, and a null state matches any state.
    ``candidates`` counts the municipalities at edit distance ``edits`` (at most 1). ``outcome`` is
    'linked' for exactly one candidate, given in ``linked_id``, and otherwise 'ambiguous' or
    'unmatched'.
    """
    places = serving_df.select("municipio_nome", "uf_id").distinct()
    places = places.withColumn("name", _normalize_name("municipio_nome"))
    registry = municipios.select(
        "municipio_id",
        _normalize_name("nome").alias("known_name"),
        F.col("uf_id").alias("state"),
    )
    min_id = F.min("municipio_id").alias("municipio_id")
    name_counts = registry.groupBy("known_name", "state").agg(
        F.count("*").alias("holders"), min_id
    )
    name_counts = materialize(name_counts).filter("known_name != ''")

    match_columns = [*PLACE_KEY_COLUMNS, "holders", "municipio_id", "edits"]
    is_exact_match = F.expr("name = known_name") & F.expr(STATE_MATCH_CONDITION)
    exact_results = places.join(name_counts.hint("merge"), is_exact_match, "left")
    exact_results = exact_results.withColumn("edits", F.when(F.col("holders") > 0, 0))
    exact_results = materialize(exact_results.select("name", *match_columns))
    unmatched = materialize(
        exact_results.filter("edits IS NULL AND name != ''").select(
            "name", *PLACE_KEY_COLUMNS
        )
    )
    fuzzy_matches = _match_names_one_edit_apart(unmatched, name_counts).withColumn(
        "edits", F.lit(1)
    )

    # An exact match with a known state already has a single row, so aggregate only the rest.
    is_resolved = F.expr("uf_id IS NOT NULL AND edits IS NOT NULL")
    remaining = (
        exact_results.filter(~is_resolved)
        .select(*match_columns)
        .unionByName(fuzzy_matches.select(*match_columns))
    )
    remaining = remaining.groupBy(*PLACE_KEY_COLUMNS).agg(
        F.sum("holders").alias("holders"), min_id, F.min("edits").alias("edits")
    )
    best_matches = (
        exact_results.filter(is_resolved).select(*match_columns).unionByName(remaining)
    )
    candidate_count = F.zeroifnull("holders")
    outcome = F.when(candidate_count == 1, "linked").when(
        candidate_count > 1, "ambiguous"
    )
    return best_matches.select(
        *PLACE_KEY_COLUMNS,
        outcome.otherwise("unmatched").alias("outcome"),
        F.when(candidate_count == 1, F.col("municipio_id")).alias("linked_id"),
        "edits",
        candidate_count.alias("candidates"),
    )
