"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-versus-one linear SVMs over hashed character n-grams of the full text. Each second-stage
classifier is trained on only two related languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, flatten_lists
from starloom.llm.names import with_struct_fields
from starloom.llm.svm import OneVersusOne, SparseVector
from starloom.llm.workers import prepare_text_workers
from starloom.operators.joins import balanced_join
from starloom.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped into a single fallback family.
_LANGUAGES_BY_FAMILY = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
LANGUAGE_FAMILIES = {
    language: family
    for family, members in _LANGUAGES_BY_FAMILY.items()
    for language in members.split()
}

_LETTER = r"\p{L}"
_HASH_BITS = 13
_DIMENSIONS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_AT_ONCE, _CHARACTERS_AT_ONCE = 32, 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, in the order of ``families.classes``."""

    families: OneVersusOne
    languages: tuple[OneVersusOne, ...]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram profile's predicted language and its score, P(family) * P(language | family)."""
        labels = np.full(len(profiles), UNDETERMINED, object)
        scores = np.zeros(len(profiles))
        if self.languages:
            family_indices, family_scores = self.families.choose(profiles)
            has_letters = profiles.any(axis=1)
            for family_index, classifier in enumerate(self.languages):
                rows = np.flatnonzero(has_letters & (family_indices == family_index))
                language_indices, language_scores = classifier.choose(profiles[rows])
                labels[rows] = np.array(classifier.classes, object)[language_indices]
                scores[rows] = family_scores[rows] * language_scores
        return labels, scores


def train_language_model(
    training_data: DataFrame,
    *,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    max_examples: int = 4000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` rows, sampled evenly across languages.

    Rows are sampled by a hash of their text, so the model doesn't depend on partitioning and duplicate texts count
    as one example. Rows with no label or no letters are ignored. If none remain, the model always predicts ``und``.
    """
    prepare_text_workers(training_data.sparkSession)
    schema = "lang string, turn double, indices array<smallint>, values array<float>"
    profiles = _sample_examples(training_data, max_examples).mapInArrow(
        _build_sparse_profiles, schema
    )
    sample = (
        profiles.dropDuplicates(["lang", "turn"])
        .orderBy("turn", "lang")
        .limit(max_examples)
        .toArrow()
    )

    (indices, offsets), (values, _) = flatten_lists(sample["indices"]), flatten_lists(
        sample["values"]
    )
    examples = defaultdict(lambda: defaultdict(list))
    for language, start, stop in zip(sample["lang"].to_pylist(), offsets, offsets[1:]):
        examples[families.get(language, "")][language].append(
            SparseVector(indices[start:stop], values[start:stop])
        )
    family_examples = {
        family: list(chain(*by_language.values()))
        for family, by_language in examples.items()
    }
    family_classifier = OneVersusOne.fit(family_examples, _DIMENSIONS)
    return LanguageModel(
        family_classifier,
        tuple(
            OneVersusOne.fit(examples[family], _DIMENSIONS)
            for family in family_classifier.classes
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, overwriting any existing columns with those names.

    Only ``text`` is read, without truncation. Rows are classified independently, so duplicate rows and nulls in other
    columns are preserved, and empty input gives empty output. Null texts and texts without letters get ``und`` with
    score 0. Ties are broken alphabetically.
    """
    prediction = _build_prediction_column(documents.sparkSession, model)
    return with_struct_fields(
        documents, prediction, {"language": "lang_pred", "score": "score"}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``identify_languages`` score is at least ``min_score``, unchanged.

    A model trained on no languages cannot score texts, so in that case every text that contains a letter is kept.
    """
    if min_score <= 0:
        raise ValueError(
            "min_score must be above 0, the score of a text without a language"
        )
    if not model.languages:
        return documents.filter(F.col("text").cast("string").rlike(_LETTER))
    return documents.filter(
        _build_prediction_column(documents.sparkSession, model)["score"] >= min_score
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_text_workers(spark)

    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = map(
            np.concatenate, zip(*map(model.predict, _iter_profile_batches(texts)))
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(6)], ["language", "score"]
        )

    return F.arrow_udf(predict, "language string, score double")(
        F.col("text").cast("string")
    )


def _sample_examples(training_data: DataFrame, max_examples: int) -> DataFrame:
    """Take a stratified sample by lowest ``turn``, a text's approximate rank in a hash ordering within its language."""
    examples = training_data.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    examples = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    examples = examples.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sample_keys = materialize(examples.select("lang", "draw").distinct())
    ranked_keys = balanced_join(
        sample_keys, sample_keys.groupBy("lang").count(), "lang"
    )
    ranked_keys = ranked_keys.select(
        "lang", "draw", (F.col("draw") * F.col("count")).alias("turn")
    )
    return examples.join(
        F.broadcast(ranked_keys.orderBy("turn", "lang").limit(max_examples)),
        ["lang", "draw"],
    )


def _build_sparse_profiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_index, profiles in enumerate(_iter_profile_batches(batch["text"])):
            chunk = batch.select(["lang", "turn"]).slice(
                chunk_index * _TEXTS_AT_ONCE, len(profiles)
            )
            rows, indices = profiles.nonzero()
            offsets = np.searchsorted(rows, np.arange(len(profiles) + 1))
            chunk = chunk.append_column(
                "indices", to_list_array(indices.astype(np.int16), offsets)
            )
            yield chunk.append_column(
                "values",
                to_list_array(profiles[rows, indices].astype(np.float32), offsets),
            )


def _iter_profile_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of profiles: unit vectors holding the square roots of each text's relative n-gram frequencies."""
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        counts = _count_ngrams(
            texts[start : start + _TEXTS_AT_ONCE].fill_null("").to_pylist()
        )
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_ngrams(texts: list[str]) -> np.ndarray:
    """Count hashed character n-grams in each text.

    Each letter contributes its unigram, the bigram ending at it and the trigram centred on it. All non-letters are
    treated as the same character.
    """
    joined = f" {' '.join(texts)} "
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.zeros(len(texts) * _DIMENSIONS, np.int64)
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        window = joined[start : start + _CHARACTERS_AT_ONCE + 2]
        letters = _build_lowercase_table().take(
            np.frombuffer(window.encode("utf-32-le"), np.uint32)
        )
        positions = np.flatnonzero(letters[1:-1])
        row_offsets = np.repeat(
            np.arange(len(texts)) * _DIMENSIONS,
            np.diff(np.searchsorted(positions, text_offsets - start)),
        )
        hashes = np.zeros(len(positions), np.uint32)
        for characters in (letters[1:], letters, letters[2:]):
            hashes = (hashes + characters.take(positions)) * _HASH_MULTIPLIER
            counts += np.bincount(
                row_offsets + (hashes >> (32 - _HASH_BITS)), minlength=len(counts)
            )
    return counts.reshape(len(texts), _DIMENSIONS)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase code point, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ),
        np.uint32,
    )
