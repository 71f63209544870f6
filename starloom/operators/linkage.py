"""Probabilistic record linkage (Fellegi and Sunter, 1969) without enumerating record pairs.

Each field is compared on keys ordered from coarse to fine, such as a name's skeleton and its exact spelling. A
pair's agreement *level* for a field is the number of leading keys that match, and its agreement *pattern* is its
level for every field. Since agreement is exact equality, aggregation can replace pairwise comparison:

* Group sizes give the number of pairs with each pattern, which is sufficient to fit the model.
* Records that share the keys of a match pattern all match, so that tuple of keys serves as an identifier.

Agreement on a frequent value is weaker evidence (Winkler, 1988). Adjusting for frequency keeps placeholders
such as a shared mailbox from dominating the model or causing false matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.operators.joins import balanced_join
from starloom.shipping import ship_package

# Latent classes of record pairs. Without _NEIGHBOURS, EM treats everyone who shares a workplace as one person.
_SAME, _NEIGHBOURS, _STRANGERS = _KINDS = range(3)

# Weight of the prior, as a pseudo-count of pairs per class. This regularizes the model on small datasets.
_PRIOR_PAIRS = 10
_EM_ITERATIONS = 300


@dataclass(frozen=True)
class ComparisonField:
    """A field's comparison columns, coarsest first. ``of_place`` marks a location field shared by neighbours."""

    keys: tuple[str, ...]
    of_place: bool = False


@dataclass(frozen=True)
class LinkageModel:
    """Pair counts per latent class (``weights``) and per-field level probabilities for each class (``chances``)."""

    weights: np.ndarray
    chances: Sequence[np.ndarray]

    def match_probabilities(self, frequencies: np.ndarray) -> np.ndarray:
        """Return, per record and pattern, the probability that another record with that pattern is the same entity.

        ``frequencies`` holds, per record and key, the fraction of other entities with the same value. This is a
        lower bound on the probability that different entities agree on that value.
        """
        joint = np.tile(self.weights, (len(frequencies), 1))
        end_offsets = np.cumsum(
            [level_probs.shape[1] - 1 for level_probs in self.chances]
        )
        for level_probs, field_freqs in zip(
            self.chances, np.split(frequencies, end_offsets[:-1], axis=1)
        ):
            adjusted = np.tile(level_probs, (len(frequencies), 1, 1))
            level_freqs = -np.diff(field_freqs, append=0)
            adjusted[:, _NEIGHBOURS:, 1:] = np.maximum(
                level_probs[_NEIGHBOURS:, 1:], level_freqs[:, None]
            )
            joint = np.einsum("rk...,rkl->rk...l", joint, adjusted)
        return joint[:, _SAME] / joint.sum(axis=1)


def with_value_frequencies(
    records: DataFrame,
    key: str,
    fields: Sequence[ComparisonField],
    identity_cols: Sequence[str],
) -> DataFrame:
    """Add ``holders``, an array with the number of entities that share the record's value for each comparison key.

    Records that match on ``identity_cols`` count as one entity, so duplicates don't inflate the frequencies. A
    value unique to one record can't match anything, and is set to null to reduce downstream work.
    """
    key_cols = _get_field_keys(fields)
    values = F.posexplode(F.array(*key_cols)).alias("key_no", "value")
    unpivoted = records.select(
        key, F.xxhash64(F.to_json(F.array(*identity_cols))).alias("entity"), values
    ).dropna()
    counts = unpivoted.groupBy("key_no", "value").agg(
        F.count("*").alias("rows"), F.count_distinct("entity").alias("held")
    )
    shared_values = balanced_join(
        unpivoted, counts.filter(F.col("rows") > 1), ["key_no", "value"]
    )
    entity_counts = F.array(
        *(
            F.max(F.when(F.col("key_no") == i, F.col("held")))
            for i in range(len(key_cols))
        )
    )
    with_counts = records.join(
        shared_values.groupBy(key).agg(entity_counts.alias("held")), key, "left"
    )
    masked_keys = {
        name: F.when(F.get("held", i).isNotNull(), F.col(name))
        for i, name in enumerate(key_cols)
    }
    frequencies = F.array(
        *(F.coalesce(F.get("held", i), F.lit(1)) for i in range(len(key_cols)))
    )
    return with_counts.withColumns({**masked_keys, "holders": frequencies}).drop("held")


def agreement_weights(
    records: DataFrame, fields: Sequence[ComparisonField]
) -> list[Column]:
    """Return an agreement weight per field that down-weights values more frequent than the median."""
    frequencies = [
        F.get("holders", _get_field_keys(fields).index(field.keys[0]))
        for field in fields
    ]
    medians = records.agg(
        *(F.percentile_approx(count, 0.5) for count in frequencies)
    ).first()
    return [
        (median or 1) / F.greatest(count - 1, F.lit(median or 1))
        for count, median in zip(frequencies, medians)
    ]


def count_patterns(
    records: DataFrame,
    fields: Sequence[ComparisonField],
    weights: Sequence[Column] = (),
) -> np.ndarray:
    """Count the record pairs with each agreement pattern, returning an array with one axis per field.

    Null keys never agree. With ``weights``, a pair that agrees on a field counts as agreeing by that weight and
    as disagreeing by the remainder. The cost is one hash per record and pattern whose keys are all non-null.
    """
    shape = _get_pattern_shape(fields)
    patterns = list(np.ndindex(shape))
    exploded = _explode_patterns(
        records, fields, F.sequence(F.lit(0), F.lit(len(patterns) - 1)), F.xxhash64
    )
    factors = (
        F.when(F.get("pattern", i) > 0, weight).otherwise(1.0)
        for i, weight in enumerate(weights)
    )
    weight = F.max(prod(factors, start=F.lit(1.0))).alias("weight")
    size = F.count("*").cast("double").alias("size")
    groups = exploded.groupBy("pattern_no", F.xxhash64("keys")).agg(weight, size)
    totals = groups.groupBy("pattern_no").agg(
        F.expr("sum(weight * size * (size - 1) / 2)")
    )

    counts = np.zeros(shape)
    for pattern_no, pair_count in totals.collect():
        counts[patterns[pattern_no]] = pair_count
    # The counts are cumulative (agreement at or above each level). Difference them to get exact-level counts.
    for axis in range(len(fields)):
        counts = -np.diff(counts, axis=axis, append=0)
    return np.maximum(counts, 0)


def fit_linkage_model(
    counts: np.ndarray, fields: Sequence[ComparisonField]
) -> LinkageModel:
    """Fit an unsupervised three-class mixture model to the pattern counts by expectation-maximization (EM)."""
    pair_counts = counts.ravel()
    # Per field: the agreement level of each pattern, and the level probabilities of each class.
    levels = np.indices(counts.shape).reshape(len(fields), -1)
    level_probs = priors = [
        np.array(
            [_initial_level_probabilities(field, pair_class) for pair_class in _KINDS]
        )
        for field in fields
    ]
    # Related pairs grow linearly with the record count, and unrelated pairs quadratically.
    related_rate = 1 / np.sqrt(pair_counts.sum() + 100)
    weights = prior_weights = np.array([[related_rate / 10], [related_rate], [1.0]])

    for _ in range(_EM_ITERATIONS):
        joint = weights * np.prod(
            [probs[:, level] for probs, level in zip(level_probs, levels)], axis=0
        )
        expected_counts = joint / joint.sum(axis=0) * pair_counts
        class_sizes = expected_counts.sum(axis=1, keepdims=True)
        weights = class_sizes + prior_weights
        level_counts = (
            [np.bincount(level, class_counts) for class_counts in expected_counts]
            for level in levels
        )
        level_probs = [
            (_PRIOR_PAIRS * prior + count) / (_PRIOR_PAIRS + class_sizes)
            for prior, count in zip(priors, level_counts)
        ]
    return LinkageModel(weights.ravel(), level_probs)


def select_match_patterns(probabilities: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of each record's minimal patterns that meet the threshold along with all stronger patterns."""
    is_match = probabilities >= threshold
    axes = range(1, is_match.ndim)
    is_match[:, *(0 for _ in axes)] = False
    for axis in axes:
        is_match = np.flip(
            np.logical_and.accumulate(np.flip(is_match, axis), axis), axis
        )
    return np.logical_and.reduce(
        [np.diff(is_match, axis=axis, prepend=False) for axis in axes]
    )


def build_pattern_identifiers(
    records: DataFrame,
    key: str,
    fields: Sequence[ComparisonField],
    pattern_indices: Column,
) -> DataFrame:
    """Return ``key, identifier`` rows. Records share an identifier if they agree on all keys of a common pattern."""
    return _explode_patterns(records, fields, pattern_indices, F.array).select(
        key, F.to_json("keys").alias("identifier")
    )


def build_match_identifiers(
    records: DataFrame,
    key: str,
    fields: Sequence[ComparisonField],
    entity_count: int,
    threshold: float,
) -> DataFrame:
    """Fit a model to the output of ``with_value_frequencies`` and return identifiers for the match patterns."""
    ship_package(records.sparkSession)
    model = fit_linkage_model(
        count_patterns(records, fields, agreement_weights(records, fields)), fields
    )

    def select_pattern_indices(value_counts: pa.Array) -> pa.Array:
        frequencies = (
            value_counts.flatten().to_numpy().reshape(len(value_counts), -1) - 1
        ) / entity_count
        pattern_mask = select_match_patterns(
            model.match_probabilities(frequencies), threshold
        )
        row_indices, pattern_indices = pattern_mask.reshape(
            len(frequencies), -1
        ).nonzero()
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(frequencies) + 1)),
            pattern_indices.astype(np.int32),
        )

    return build_pattern_identifiers(
        records,
        key,
        fields,
        F.arrow_udf(select_pattern_indices, "array<int>")("holders"),
    )


def _get_field_keys(fields: Sequence[ComparisonField]) -> list[str]:
    return [key for field in fields for key in field.keys]


def _get_pattern_shape(fields: Sequence[ComparisonField]) -> tuple[int, ...]:
    return tuple(len(field.keys) + 1 for field in fields)


def _keys_by_level(field: ComparisonField, combine: Callable[..., Column]) -> Column:
    """Return an array of the combined keys for each agreement level from 0. An entry is null if any of its keys is."""
    levels = [combine(F.lit(""))]
    keys_not_null = F.lit(True)
    for level, key in enumerate(field.keys, start=1):
        keys_not_null &= F.col(key).isNotNull()
        levels.append(F.when(keys_not_null, combine(F.lit(""), *field.keys[:level])))
    return F.array(*levels)


def _explode_patterns(
    records: DataFrame,
    fields: Sequence[ComparisonField],
    pattern_indices: Column,
    combine: Callable[..., Column],
) -> DataFrame:
    """Explode each record into one row per pattern in ``pattern_indices`` whose ``keys`` are all non-null."""
    level_cols = {
        f"_levels_{i}": _keys_by_level(field, combine) for i, field in enumerate(fields)
    }
    pattern = F.get(
        array_literal(np.ndindex(_get_pattern_shape(fields)), "array<int>"),
        "pattern_no",
    )
    keys = {name: F.get(name, F.get("pattern", i)) for i, name in enumerate(level_cols)}
    exploded = records.withColumns(level_cols).withColumn(
        "pattern_no", F.explode(pattern_indices)
    )
    exploded = exploded.withColumn("pattern", pattern).withColumns(keys)
    return exploded.dropna(subset=list(keys)).withColumn("keys", F.struct(*keys))


def _initial_level_probabilities(field: ComparisonField, pair_class: int) -> np.ndarray:
    usually_agrees = pair_class == _SAME or (
        pair_class == _NEIGHBOURS and field.of_place
    )
    weights = np.full(len(field.keys) + 1, 0.1 if usually_agrees else 0.001)
    weights[-1 if usually_agrees else 0] = 1
    return weights / weights.sum()
