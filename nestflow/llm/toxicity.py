"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Toxic text often mentions an identity group, so a naive classifier learns to flag the identity term
itself. Training therefore generates counterfactuals of each labelled text by swapping identity
terms, and penalises any change in its score.

Feature selection and vectorization run in Spark. Only the sparse vectors, bounded in rows and
features, are collected to fit the model on the driver. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.llm.arrays import (
    Ragged,
    expand_struct,
    lengths_to_offsets,
    is_run_start,
    map_text_slices,
    struct_array,
    text_slices,
)
from nestflow.llm.frames import store, materialize_for_join
from nestflow.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from nestflow.llm.logit_pairing import Sparse, fit_with_logit_pairing, sigmoid
from nestflow.llm.words import TokenizedTexts, split_terms
from nestflow.scratch import temporary_stages

# Minimum score at which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Prefix lengths used as stem features, so the model generalises to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)

# Feature values are counts per this many words. Shorter texts are treated as having this length.
UNIT_WORDS = 100

# Sliding window size in words. A long text is scored by its most toxic window.
PASSAGE_WORDS = 500

# Fixed-point scale. Weights are summed as integers so a score is independent of other texts.
WEIGHT_UNIT = 2.0**-24

# Minimum G statistic for a feature to be selected (p = 0.001).
MIN_G_STATISTIC = 10.8

SPARSE_VECTOR_SCHEMA = "array<struct<feature: int, value: double>>"


def _words_and_stems(tokens: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary's features: the full words, then one array per stem length."""
    words = tokens.vocabulary.cast(pa.string())
    word_lengths = pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length),
            pc.if_else(pc.greater_equal(word_lengths, length), "*", None),
            "",
        )
        for length in STEM_LENGTHS
    ]
    return [words, *stems]


def _lookup_feature_indices(tokens: TokenizedTexts, features: pa.Array) -> np.ndarray:
    """Return the feature index for each form (word or stem) and vocabulary entry, or -1."""
    return np.stack(
        [pc.index_in(form, features).fill_null(-1) for form in _words_and_stems(tokens)]
    )


def _vectorize(texts: pa.Array, features: pa.Array) -> Sparse:
    """Build a sparse text-by-feature density matrix. Duplicate entries are not yet summed."""
    tokens = split_terms(texts)
    feature_indices = _lookup_feature_indices(tokens, features)
    matched_ids = tokens.ids.keep((feature_indices >= 0).any(axis=0)[tokens.ids.values])
    columns = feature_indices[:, matched_ids.values]
    rows = np.broadcast_to(matched_ids.row_numbers(), columns.shape)[columns >= 0]
    scale = UNIT_WORDS / np.maximum(tokens.ids.lengths(), UNIT_WORDS)
    return Sparse(rows, columns[columns >= 0], scale[rows], (len(texts), len(features)))


def _max_density(word_weights: Ragged) -> np.ndarray:
    """Return the maximum weight per ``UNIT_WORDS`` over each full text and its passages."""
    prefix_sums = lengths_to_offsets(word_weights.values)
    offsets = word_weights.offsets
    density = np.diff(prefix_sums[offsets]) / np.maximum(
        word_weights.lengths(), UNIT_WORDS
    )
    starts = np.flatnonzero(word_weights.values > 0)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(starts + PASSAGE_WORDS, offsets[rows + 1])
    np.maximum.at(
        density, rows, (prefix_sums[ends] - prefix_sums[starts]) / PASSAGE_WORDS
    )
    return density * UNIT_WORDS


@dataclass(frozen=True)
class ToxicityModel:
    """A JSON-serializable linear model with one weight per word or stem (suffixed with "*")."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text or any passage is toxic. Null is treated as empty."""
        features = pa.array(self.weights.keys(), pa.string())
        weights = np.rint(np.array([*self.weights.values(), 0]) / WEIGHT_UNIT).astype(
            np.int64
        )
        bias = self.bias

        def score_toxicity(texts: pa.Array) -> pa.Array:
            tokens = split_terms(texts)
            word_weights = weights[_lookup_feature_indices(tokens, features)].sum(
                axis=0
            )
            density = _max_density(
                Ragged(word_weights[tokens.ids.values], tokens.ids.offsets)
            )
            return pa.array(sigmoid(density * WEIGHT_UNIT + bias))

        return map_text_slices(score_toxicity, "double", text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each feature per batch slice."""
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            tokens = split_terms(batch["text"][text_slice])
            rows, word_ids, _ = tokens.counts()
            for form in _words_and_stems(tokens):
                encoded = form.dictionary_encode("encode")
                num_features = max(len(encoded.dictionary), 1)
                pairs = np.sort(
                    rows * num_features + encoded.indices.to_numpy()[word_ids]
                )
                counts = np.bincount(pairs[is_run_start(pairs)] % num_features)
                yield pa.record_batch(
                    {"feature": encoded.dictionary, "texts": counts}
                ).drop_null()


def _matrix_to_arrow(matrix: Sparse) -> pa.Array:
    """Convert a sparse matrix to an Arrow array of ``SPARSE_VECTOR_SCHEMA`` rows."""
    num_rows, num_cols = matrix.shape
    keys, inverse = np.unique(
        matrix.rows * num_cols + matrix.columns, return_inverse=True
    )
    rows, columns = np.divmod(keys, max(num_cols, 1))
    values = np.bincount(inverse, matrix.values, len(keys)).astype(float)
    nonzero = ~np.isclose(values, 0, atol=1e-12)
    entries = struct_array(
        feature=columns[nonzero].astype(np.int32), value=values[nonzero]
    )
    return Ragged(
        entries, np.searchsorted(rows[nonzero], np.arange(num_rows + 1))
    ).to_lists()


def _arrow_to_matrix(array: pa.Array, num_cols: int) -> Sparse:
    """Convert an Arrow array to a sparse matrix, reversing :func:`_matrix_to_arrow`."""
    columns, values = (field.to_numpy() for field in array.flatten().flatten())
    return Sparse(
        pc.list_parent_indices(array).to_numpy(),
        columns,
        values,
        (len(array), num_cols),
    )


def _stratified_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return up to ``max_rows // 2`` distinct texts per class, and the unsampled class counts."""
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = store(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ).rows
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (True, False)
    )
    sampled_labels = materialize_for_join(toxic.unionByName(clean)).rows
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = store(deduplicated.select("text", "toxic").distinct()).rows
    return sample, dict(doc_labels.groupBy("toxic").count().collect())


def _select_features(
    sample: DataFrame, class_counts: dict, max_features: int
) -> list[str]:
    """Select the features most significantly overrepresented in toxic texts, using a G-test."""
    toxic, clean = (
        sample.filter(F.col("toxic") == label)
        .mapInArrow(_count_features, "feature string, texts long")
        .withColumnRenamed("texts", count_col)
        for label, count_col in ((True, "in_toxic"), (False, "in_clean"))
    )
    counts = (
        toxic.unionByName(clean, allowMissingColumns=True).fillna(0).groupBy("feature")
    )
    counts = counts.agg(F.sum("in_toxic").alias("a"), F.sum("in_clean").alias("b"))

    def entropy(*freqs: Column) -> Column:
        return sum(
            F.when(freq > 0, freq * F.log(sum(freqs) / freq)).otherwise(0)
            for freq in freqs
        )

    a, b = F.col("a"), F.col("b")
    n_toxic = F.lit(class_counts.get(True, 0))
    n_clean = F.lit(class_counts.get(False, 0))
    gain = entropy(n_toxic, n_clean) - entropy(a, b) - entropy(n_toxic - a, n_clean - b)
    significant = counts.filter(
        (a * n_clean > b * n_toxic) & (2 * gain >= MIN_G_STATISTIC)
    )
    return [
        row.feature
        for row in significant.orderBy(gain.desc(), "feature").take(max_features)
    ]


def _counterfactual_vectors(
    feature_names: list[str], swapper: IdentitySwapper
) -> Column:
    """Compute each text's feature vector (``cells``) and counterfactual deltas (``changes``)."""
    features = pa.array(feature_names, pa.string())
    is_identity = np.array([name in swapper.places for name in feature_names], bool)

    def vectorize_pairs(texts: pa.Array) -> pa.Array:
        vectors = _vectorize(texts, features)
        counterfactuals = [[] for _ in texts]
        for row in np.unique(vectors.rows[is_identity[vectors.columns]]):
            counterfactuals[row] = swapper.counterfactuals(texts[row].as_py())
        counterfactuals = pa.array(counterfactuals, pa.list_(pa.string()))
        swapped = _vectorize(counterfactuals.flatten(), features)
        original = _vectorize(
            texts.take(pc.list_parent_indices(counterfactuals)), features
        )
        coo_parts = zip(swapped[:3], original._replace(values=-original.values))
        deltas = _matrix_to_arrow(
            Sparse(*map(np.concatenate, coo_parts), swapped.shape)
        )
        deltas = pa.ListArray.from_arrays(counterfactuals.offsets, deltas)
        return struct_array(cells=_matrix_to_arrow(vectors), changes=deltas)

    return expand_struct(
        map_text_slices(
            vectorize_pairs,
            f"cells {SPARSE_VECTOR_SCHEMA}, changes array<{SPARSE_VECTOR_SCHEMA}>",
            "text",
        )
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_training_rows: int = 20_000,
    max_features: int = 1_000,
    l1: float = 0.1,
    l2: float = 0.1,
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``) that have labels (``doc_id``, ``toxic``).

    Training uses at most ``max_training_rows`` full texts, sampled by id hash and reweighted to
    the original class distribution, and at most ``max_features`` features plus the identity
    terms. ``pairing`` is the logit pairing penalty; 0 gives an ordinary classifier.

    Rows with a null id or label are dropped. Conflicting labels for an id resolve to toxic,
    multiple texts for an id resolve to the lexicographic maximum, and texts are deduplicated.
    Null text is treated as empty. Other columns are ignored. If there are no toxic examples, or
    the input is empty, all scores are below 0.5.
    """
    swapper = IdentitySwapper(identity_terms)
    sort_key = F.xxhash64("text", "toxic").alias("lot")
    with temporary_stages(documents.sparkSession):
        sample, full_sizes = _stratified_sample(documents, labels, max_training_rows)
        sizes = dict(sample.groupBy("toxic").count().collect())
        features = sorted(
            {*_select_features(sample, sizes, max_features), *swapper.places}
        )
        vectors = sample.select(
            sort_key, "toxic", _counterfactual_vectors(features, swapper)
        )
        vectors = vectors.toArrow().sort_by("lot")

    toxic = vectors["toxic"].to_numpy()
    class_weights = {
        label: full_sizes[label] / sum(full_sizes.values()) / sizes[label]
        for label in sizes
    }
    row_weights = len(toxic) * np.where(
        toxic, class_weights.get(True, 0), class_weights.get(False, 0)
    )

    # Append a bias column, and a row for the empty text as a known non-toxic example.
    num_rows = len(toxic) + 1
    num_cols = len(features) + 1
    feature_matrix = _arrow_to_matrix(vectors["cells"].combine_chunks(), num_cols)
    bias_column = (
        np.arange(num_rows),
        np.full(num_rows, num_cols - 1),
        np.ones(num_rows),
    )
    is_feature = np.arange(num_cols) < len(features)
    *weights, bias = fit_with_logit_pairing(
        Sparse(
            *map(np.concatenate, zip(feature_matrix, bias_column)), (num_rows, num_cols)
        ),
        np.append(toxic, False),
        np.append(row_weights, 1),
        _arrow_to_matrix(vectors["changes"].combine_chunks().flatten(), num_cols),
        pairing,
        l1 * is_feature,
        l2 * is_feature + 1e-9,
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(features, weights) if weight}, bias
    )
