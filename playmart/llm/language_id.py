"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random sign vector. A trigram's vector *binds* its letter vectors: each is
permuted by its offset from the end of the trigram, and the three are multiplied. A document's
profile *bundles* (sums) its trigram vectors, and a language's prototype bundles its documents. The
predicted language is the one whose prototype has the highest cosine similarity to the profile.

Signs are stored as bits, so binding is an XOR. A trigram that occurs ``n`` times in a text is
weighted by about ``sqrt(n)``, so that a single repeated word cannot dominate the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    median,
    posexplode,
)

from playmart.llm.ragged import Ragged, lengths_to_bounds, factorize
from playmart.llm.words import mix64
from playmart.llm.workers import prepare_workers

DIMENSIONS = 2048
UNDETERMINED = "und"
# An even mix of two known languages gets about 0.7 of the expected score, an unknown one about 0.3.
MIN_EXPECTED_SCORE_RATIO = 0.6
# Minimum number of distinct labelled text lengths needed to estimate a language's expected score.
MIN_LENGTH_SAMPLES = 10

_CODE_POINT_BITS = 21
_CHUNK_BYTES = 2**18
_CHUNK_TEXTS = 64
_TRIGRAMS_AT_ONCE = 128


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[[ord(letter) for letter in letters]] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return table


def _trigram_weights(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a text-by-trigram weight matrix.

    Each run of non-letters, and each end of a text, is treated as a single separator.
    """
    padded = [f" {str(text, 'utf-8', 'replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = Ragged(
        _letter_table().take(code_points),
        lengths_to_bounds([len(text) for text in padded]),
    )
    keep_mask = letters.values > 0
    keep_mask[1:] |= letters.values[:-1] > 0
    keep_mask[letters.bounds[:-1]] = True
    letters = letters.where(keep_mask)

    chars = letters.values.astype(np.uint64)
    text_indices = letters.owners()
    codes = (chars[:-2] << _CODE_POINT_BITS | chars[1:-1]) << _CODE_POINT_BITS | chars[
        2:
    ]
    is_same_text = text_indices[:-2] == text_indices[2:]
    trigrams, trigram_indices = factorize(codes[is_same_text])
    flat_indices = text_indices[2:][is_same_text] * len(trigrams) + trigram_indices
    counts = np.bincount(flat_indices, minlength=len(texts) * len(trigrams)).astype(
        np.float32
    )
    return trigrams, np.ceil(np.sqrt(counts)).reshape(len(texts), len(trigrams))


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors. The permutation is a rotation by 64 bits."""
    word_keys = np.arange(dimensions // 64, dtype=np.uint64) << _CODE_POINT_BITS
    vectors = np.zeros((len(trigrams), len(word_keys)), np.uint64)
    for offset in range(3):
        codes = trigrams >> offset * _CODE_POINT_BITS & np.uint64(
            2**_CODE_POINT_BITS - 1
        )
        letters, letter_indices = factorize(codes)
        vectors ^= np.roll(mix64(letters[:, None] | word_keys), offset, axis=1)[
            letter_indices
        ]
    return vectors.view(np.uint8)


def _sum_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``."""
    bit_counts = np.zeros((len(weights), dimensions), np.float32)
    vectors = _encode_trigrams(trigrams, dimensions)
    for start in range(0, len(trigrams), _TRIGRAMS_AT_ONCE):
        batch = slice(start, start + _TRIGRAMS_AT_ONCE)
        bit_counts += weights[:, batch] @ np.unpackbits(vectors[batch], axis=1).astype(
            np.float32
        )
    return weights.sum(axis=1, keepdims=True) - 2 * bit_counts


@dataclass(frozen=True)
class LanguageModel:
    """A unit-length prototype and its original norm for each language, in alphabetical order."""

    languages: list[str]
    prototypes: np.ndarray
    norms: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
        """Fit one prototype per ``lang`` from each row's full ``text``, ignoring null labels.

        Each task emits one vector per language. The sums are integers, so the model does not
        depend on the input partitioning. ``dimensions`` must be a multiple of 64.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and 192 at least"
            )

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[str, np.ndarray] = {}
            for batch in batches:
                labels = batch["lang"].to_numpy(zero_copy_only=False)
                for texts in Ragged.from_arrow(batch["text"]).chunks(
                    _CHUNK_BYTES, _CHUNK_TEXTS
                ):
                    chunk_labels = labels[: len(texts)]
                    labels = labels[len(texts) :]
                    langs, (trigrams, weights) = np.unique(
                        chunk_labels
                    ), _trigram_weights(texts)
                    weights = (langs[:, None] == chunk_labels).astype(
                        np.float32
                    ) @ weights
                    for lang, vector in zip(
                        langs, _sum_trigram_vectors(trigrams, weights, dimensions)
                    ):
                        sums[lang] = sums.get(lang, 0) + vector.astype(np.int64)
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "vector": list(sums.values())}
                )

        prepare_workers(docs.sparkSession)
        component_sums = (
            docs.select(col("lang").cast("string"), "text")
            .dropna()
            .mapInArrow(sum_by_language, "lang string, vector array<long>")
            .select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").cast("double").alias("sum"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("pos", "ascending")])
        )
        vectors = component_sums["sum"].to_numpy().reshape(-1, dimensions)
        norms = np.linalg.norm(vectors, axis=1)
        langs = component_sums["lang"].to_numpy()[::dimensions][norms > 0]
        nonzero_norms = norms[norms > 0]
        return cls(
            list(langs), vectors[norms > 0] / nonzero_norms[:, None], nonzero_norms
        )

    def identify(self, texts: Ragged) -> pa.StructArray:
        """Return the ``lang`` and ``score`` of each text; see :meth:`predict`."""
        langs, scores = [], []
        for chunk in texts.chunks(_CHUNK_BYTES, _CHUNK_TEXTS):
            profiles = _sum_trigram_vectors(
                *_trigram_weights(chunk), self.prototypes.shape[1]
            ).astype(float)
            norms = np.linalg.norm(profiles, axis=1)
            for dot_products, norm in zip(profiles @ self.prototypes.T, norms):
                is_known = norm > 0 and bool(self.languages)
                langs.append(
                    self.languages[dot_products.argmax()] if is_known else UNDETERMINED
                )
                scores.append(dot_products.max() / norm if is_known else 0.0)
        scores = np.clip(scores, 0, 1).round(9)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with each full text's best-matching ``lang`` and its ``score``.

        The score is the cosine similarity, clipped to [0, 1]. Null texts and texts without letters
        get ``und`` with score 0, as does every text if the model has no languages. Ties are broken
        alphabetically. The result depends only on the text, so duplicate rows get the same result.
        """
        prepare_workers(spark)

        @arrow_udf("struct<lang: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            return self.identify(Ragged.from_arrow(texts))

        return identify(text)


@dataclass(frozen=True)
class ExpectedScore:
    """A language's expected score as a function of effective length; see :func:`_score_texts`.

    A profile is its language's direction plus noise that averages out, so the squared cosine is
    about ``length / (length + midpoint)``. Lengths are capped at the ``longest`` text observed.
    """

    midpoint: float
    longest: int

    def at(self, lengths: np.ndarray) -> np.ndarray:
        lengths = np.minimum(lengths, self.longest)
        return np.sqrt(lengths / (lengths + self.midpoint))


def _score_texts(
    model: LanguageModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield effective lengths, profile norms and per-language cosine similarities for each chunk.

    The effective length is the number of equally weighted trigrams that would be as noisy as the
    profile, so a text that mostly repeats one phrase counts as short.
    """
    for chunk in Ragged.from_arrow(texts).chunks(_CHUNK_BYTES, _CHUNK_TEXTS):
        trigrams, weights = _trigram_weights(chunk)
        profiles = _sum_trigram_vectors(
            trigrams, weights, model.prototypes.shape[1]
        ).astype(float)
        norms = np.linalg.norm(profiles, axis=1)
        cosines = profiles @ model.prototypes.T / np.maximum(norms, 1)[:, None]
        total, sum_squares = (
            matrix.sum(axis=1, dtype=float) for matrix in (weights, weights**2)
        )
        yield np.rint(total**2 / np.maximum(sum_squares, 1)).astype(
            np.int64
        ), norms, cosines


def fit_expected_scores(
    docs: DataFrame, model: LanguageModel
) -> dict[str, ExpectedScore]:
    """Fit an expected score curve per language from the model's full training set.

    Scoring is leave-one-out: each text is subtracted from its prototype to simulate unseen data.
    The midpoint is a median over distinct lengths within each power-of-two bucket, then over
    buckets, so a large group of duplicates or near-duplicates cannot dominate it. Languages with
    too few samples are omitted.
    """

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lang_to_index = {lang: index for index, lang in enumerate(model.languages)}
        for batch in batches:
            labels = np.array(
                [lang_to_index[lang] for lang in batch["lang"].to_pylist()], np.int64
            )
            for lengths, norms, cosines in _score_texts(model, batch["text"]):
                chunk_labels = labels[: len(norms)]
                labels = labels[len(norms) :]
                cosines = cosines[np.arange(len(chunk_labels)), chunk_labels]
                lang_norms = model.norms[chunk_labels]
                residual_norms = np.sqrt(
                    np.maximum(
                        lang_norms**2 - 2 * lang_norms * norms * cosines + norms**2, 1
                    )
                )
                scores = ((lang_norms * cosines - norms) / residual_norms).round(3)
                yield pa.record_batch(
                    {"place": chunk_labels, "length": lengths, "score": scores}
                )

    if not model.languages:
        return {}
    prepare_workers(docs.sparkSession)
    midpoint = col("length") * (greatest(median("score"), lit(0.001)) ** -2 - 1)
    agg_exprs = [median("midpoint").alias("midpoint"), F.max("length").alias("length")]
    curves = (
        docs.select(col("lang").cast("string"), "text")
        .where(col("lang").isin(model.languages))
        .mapInArrow(score_leave_one_out, "place long, length long, score double")
        .where("length > 0 AND score < 1")
        .groupBy("place", "length")
        .agg(midpoint.alias("midpoint"))
        .groupBy("place", floor(log2("length")))
        .agg(*agg_exprs, count("*").alias("lengths"))
        .groupBy("place")
        .agg(*agg_exprs, F.sum("lengths").alias("lengths"))
        .where(col("lengths") >= MIN_LENGTH_SAMPLES)
        .collect()
    )
    return {
        model.languages[row.place]: ExpectedScore(row.midpoint, row.length)
        for row in curves
    }


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    lowest_score: float,
    expected_scores: Mapping[str, ExpectedScore] | None = None,
) -> DataFrame:
    """Filter to the rows whose text scores at least ``lowest_score`` in a known language.

    If the best-matching language is in ``expected_scores``, the score must also reach
    ``MIN_EXPECTED_SCORE_RATIO`` times the expected score at that length, minus ``lowest_score``.
    A model with no languages cannot score texts, so it only drops rows that contain no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prepare_workers(docs.sparkSession)
    curves = {
        model.languages.index(lang): curve
        for lang, curve in (expected_scores or {}).items()
    }

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        keep_mask = []
        for lengths, norms, cosines in _score_texts(model, texts):
            predicted = cosines.argmax(axis=1)
            expected = np.zeros(len(lengths))
            for lang_index, curve in curves.items():
                expected[predicted == lang_index] = curve.at(
                    lengths[predicted == lang_index]
                )
            thresholds = np.maximum(
                lowest_score, MIN_EXPECTED_SCORE_RATIO * expected - lowest_score
            )
            keep_mask += (
                (norms > 0) & (cosines.max(axis=1, initial=0) >= thresholds)
            ).tolist()
        return pa.array(keep_mask, pa.bool_())

    return docs.where(is_identified("text"))
