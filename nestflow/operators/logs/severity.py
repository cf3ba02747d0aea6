"""Predict a log entry's level from its message, to impute missing levels and detect wrong ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import evaluate_once, with_column_once
from nestflow.operators.logs.entries import deduplicate_lines
from nestflow.operators.logs.templates import mask_message_values
from nestflow.scratch import materialize

# Additive smoothing for term counts, kept small so that it does not dominate rare levels.
SMOOTHING = 0.1


def _terms(event: Column) -> Column:
    """Return the distinct unigrams and bigrams of a message after masking its variable values."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, pos: F.concat_ws(" ", token, F.get(tokens, pos + 1))
        )
        return F.array_union(tokens, bigrams)

    return evaluate_once(
        mask_message_values(F.lower(F.coalesce(event, F.lit("")))), add_bigrams
    )


@dataclass(frozen=True)
class SeverityModel:
    """A Naive Bayes classifier stored as a DataFrame, so it supports any number of terms and levels.

    ``evidence`` has one row per (term, level) pair seen in training. A level's score for a message
    is its ``prior``, plus ``per_term`` for each of the message's terms, plus the ``gain`` of each
    term that co-occurred with that level.
    """

    evidence: DataFrame
    commonest_level: str | None

    @classmethod
    def train(cls, entries: DataFrame) -> "SeverityModel":
        """Train on entries with a non-null event and level.

        The logs are scanned once. Lines that differ only in masked values are aggregated into one
        weighted example.
        """
        labelled = entries.filter(
            F.col("event").isNotNull() & F.col("level").isNotNull()
        )
        terms = _terms(F.col("event")).alias("terms")
        lines = deduplicate_lines(labelled, terms, F.lower("level").alias("level"))
        examples = materialize(
            lines.groupBy("terms", "level").agg(F.count("*").alias("lines"))
        )
        exploded_terms = examples.select(
            F.explode("terms").alias("term"), "level", "lines"
        )
        vocabulary_size = exploded_terms.select("term").distinct().count()

        smoothed_total = F.sum(F.col("lines") * F.size("terms")) + SMOOTHING * (
            vocabulary_size + 1
        )
        level_stats = examples.groupBy("level").agg(
            F.log(F.sum("lines")).alias("prior"),
            F.log(SMOOTHING / smoothed_total).alias("per_term"),
        )
        level_stats = materialize(level_stats)
        gain = F.log1p(F.sum("lines") / SMOOTHING).alias("gain")
        evidence = (
            exploded_terms.groupBy("term", "level").agg(gain).join(level_stats, "level")
        )
        majority_class = level_stats.orderBy(F.desc("prior"), "level").first()
        return cls(materialize(evidence), majority_class and majority_class.level)

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add the ``predicted`` level, based only on ``event``.

        Picks the highest-scoring level that co-occurred with any of the message's terms, falling
        back to the most frequent level. Out-of-vocabulary terms are ignored.
        """
        df = with_column_once(entries, "_terms", _terms(F.col("event")))
        df = materialize(df.withColumn("_shape", F.sha2(F.to_json("_terms"), 256)))
        term_sets = df.select("_shape", "_terms").distinct()
        exploded_terms = term_sets.select("_shape", F.explode("_terms").alias("term"))
        known_terms = exploded_terms.join(self.evidence, "term")
        term_counts = known_terms.groupBy("_shape").agg(
            F.count_distinct("term").alias("terms")
        )
        gain = F.sum("gain").alias("gain")
        level_gains = known_terms.groupBy("_shape", "level", "prior", "per_term").agg(
            gain
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        score = F.round(
            F.col("prior") + F.col("terms") * F.col("per_term") + F.col("gain"), 9
        )
        best_level = F.min_by("level", F.struct(-score, "level")).alias("_best")
        predictions = materialize(
            level_gains.join(term_counts, "_shape").groupBy("_shape").agg(best_level)
        )
        predicted_level = F.coalesce("_best", F.lit(self.commonest_level)).alias(
            "predicted"
        )
        return df.join(predictions, "_shape", "left").select(
            *entries.columns, predicted_level
        )
