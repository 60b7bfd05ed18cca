"""Toxicity scoring using a bidirectional GRU with attention over word and character inputs.

Each word's input is its embedding concatenated with the sum of its character n-gram embeddings, so
the model also handles unseen inflections and compounds. Each text is fully covered by overlapping
windows and gets the maximum window score, so a single insult in a long text is not averaged out.

Labels are available only at the document level. Training therefore alternates between selecting
each document's highest-scoring window and fitting the network to those windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from playmart.llm.minhash import shingle_sets
from playmart.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    factorize,
    concat_ranges,
    run_starts,
    sorted_distinct,
)
from playmart.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from playmart.llm.words import WHITESPACE, Words, read_bytes
from playmart.llm.workers import prepare_workers
from playmart.storage.scratch import materialize

SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 8 * 2**20

WINDOW_WORDS, WINDOW_STEP = 32, 24
NGRAM_BYTES = (4, 6, 8)
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 12
COMMON_WORDS, TELLING_FEATURES = 1024, 4096

# G-test threshold for a feature's association with toxic texts to be significant (p ~ 1e-5).
_SIGNIFICANCE_THRESHOLD = 19.5
_EPOCHS = 4
_STEPS_PER_EPOCH = 100
_WINDOWS_PER_KIND = 32
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.5
_DROPOUT = 0.1
# Probability that a clean window is labeled toxic. Such windows then contribute almost no gradient.
_LABEL_NOISE = 0.05
_CHUNK_BYTES, _WINDOWS_AT_ONCE = 2**21, 512

_SEPARATORS = (WHITESPACE + punctuation + "\0").encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class _Tokens:
    """Lowercased texts encoded as indices into their distinct words.

    ASCII punctuation separates words, and consecutive duplicate words are collapsed.
    """

    def __init__(self, texts: Ragged):
        padded = [
            f" {str(text, 'utf-8', 'replace').lower()} ".encode() for text in texts
        ]
        self._data = np.frombuffer(b"".join(padded).translate(_TO_SPACES), np.uint8)
        hashes, starts, ends, offset = [], [], [], 0
        for chunk in Ragged(
            self._data, lengths_to_bounds(list(map(len, padded)))
        ).chunks(2**19):
            words = Words.of(chunk)
            hashes.append(words.hashes())
            starts.append((offset + words.starts).astype(np.uint32))
            ends.append((offset + words.ends).astype(np.uint32))
            offset += len(chunk.values)
        hashes = Ragged.stack(hashes)
        self.words, word_ids = factorize(hashes.values)
        is_run_start = run_starts(word_ids) | run_starts(hashes.owners())
        self.texts = Ragged(word_ids, hashes.bounds).where(is_run_start)
        self._starts, self._ends = np.zeros((2, len(self.words)), np.int64)
        self._starts[word_ids], self._ends[word_ids] = np.concatenate(
            starts
        ), np.concatenate(ends)

    def whole_words(self) -> Ragged:
        """Return the hash of each distinct word."""
        return Ragged(self.words, np.arange(len(self.words) + 1))

    def grams(self, size: int) -> Ragged:
        """Return the ``size``-byte n-grams of each distinct word, including surrounding spaces."""
        counts = np.maximum(self._ends - self._starts + 3 - size, 0)
        ngrams = read_bytes(self._data, concat_ranges(self._starts - 1, counts), size)
        return Ragged(ngrams, lengths_to_bounds(counts))

    def windows(self) -> Ragged:
        """Return each text's sliding windows. The last is end-aligned; short texts are padded."""
        lengths = self.texts.lengths
        max_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = -(-max_starts // WINDOW_STEP) + (lengths > 0)
        starts = np.minimum(
            concat_ranges(0, counts, WINDOW_STEP), np.repeat(max_starts, counts)
        )
        starts += np.repeat(self.texts.bounds[:-1], counts)
        padded = np.append(self.texts.values, np.zeros(WINDOW_WORDS, np.int32))
        word_ids = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_WORDS)[
            starts
        ]
        word_ids[np.arange(WINDOW_WORDS) >= np.repeat(lengths, counts)[:, None]] = len(
            self.words
        )
        return Ragged(word_ids, lengths_to_bounds(counts))

    def documents_with(self, mask: np.ndarray) -> np.ndarray:
        """Return each distinct word's document frequency in the texts selected by ``mask``."""
        counts = np.zeros(len(self.words))
        for row in np.flatnonzero(mask):
            counts[self.texts[row]] += 1
        return counts


@dataclass(frozen=True)
class _Embedding:
    """Feature embedding table. A word's input is the sum of its in-vocabulary feature vectors."""

    features: np.ndarray
    vectors: np.ndarray

    @classmethod
    def choose(
        cls,
        features: Ragged,
        counts: np.ndarray,
        num_common: int,
        rng: np.random.Generator,
    ) -> _Embedding:
        """Embed the ``num_common`` most frequent features and those most associated with toxicity.

        ``counts`` holds each word's clean and toxic document frequencies. Rare features are dropped
        to avoid overfitting. Significant features are initialized from their log odds ratio.
        """
        vocabulary, inverse = factorize(features.values)
        observed = np.stack(
            [np.bincount(inverse, np.repeat(row, features.lengths)) for row in counts]
        )
        frequent = np.flatnonzero(observed.sum(axis=0) > 2)
        vocabulary = vocabulary[frequent]
        observed = observed[:, frequent]
        expected = observed.sum(axis=0) * (counts.sum(axis=1) / counts.sum())[:, None]
        g_test = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        g_test[observed[1] < expected[1]] = 0
        significant = np.argsort(-g_test, kind="stable")[:TELLING_FEATURES]
        significant = significant[g_test[significant] >= _SIGNIFICANCE_THRESHOLD]

        vectors = rng.normal(0, 0.02, (len(vocabulary), EMBEDDING_SIZE)).astype(
            np.float32
        )
        clean_rate, toxic_rate = (observed[:, significant] + 0.5) / (
            expected[:, significant] + 0.5
        )
        vectors[significant, 0] = np.log(toxic_rate / clean_rate) / 8
        selected = sorted_distinct(
            np.append(significant, np.argsort(-observed.sum(axis=0))[:num_common])
        )
        return cls(vocabulary[selected], vectors[selected])

    def look_up(self, features: Ragged) -> Ragged:
        """Return each word's in-vocabulary feature indices, plus an empty row for the pad token."""
        indices = (
            pc.index_in(features.values, pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        matched = Ragged(indices, features.bounds).where(indices >= 0)
        return Ragged(matched.values, np.append(matched.bounds, matched.bounds[-1]))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with word embeddings, embeddings per n-gram size and network weights.

    A model trained on a single class has no embeddings or weights and predicts ``constant``.
    """

    embeddings: tuple[_Embedding, ...] = ()
    weights: Weights | None = None
    constant: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

        A deterministic pseudo-random sample of full texts is collected to the driver, limited to
        ``sample_documents`` documents and ``sample_bytes`` bytes per class. Null ids, labels and
        texts are ignored. A document with multiple labels is toxic if any of them is positive.
        """
        doc_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(
            (F.max("toxic") > 0).alias("toxic")
        )
        texts, toxic = _sample_per_class(
            docs, doc_labels, sample_documents, sample_bytes, seed
        )
        return cls.train(texts, toxic, seed)

    @classmethod
    def train(cls, texts: Ragged, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
        """Train a model on in-memory texts and their boolean labels."""
        unique_rows = _find_non_duplicate_rows(texts, toxic)
        texts = Ragged.from_arrow(texts.to_arrow().take(unique_rows))
        toxic = toxic[unique_rows]
        if toxic.all() or not toxic.any():
            return cls(constant=float(toxic.any()))
        tokens = _Tokens(texts)
        rng = np.random.default_rng(seed)
        counts = np.stack([tokens.documents_with(~toxic), tokens.documents_with(toxic)])
        if not counts.any(axis=1).all():
            return cls(constant=float(counts[1].any()))
        embeddings = [
            _Embedding.choose(tokens.whole_words(), counts, COMMON_WORDS, rng)
        ]
        embeddings += [
            _Embedding.choose(tokens.grams(n), counts, 0, rng) for n in NGRAM_BYTES
        ]
        model = cls(
            tuple(embeddings), init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
        )
        model._improve(tokens, toxic, rng)
        return model

    def _improve(
        self, tokens: _Tokens, toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on the top-scoring windows of toxic and clean texts, plus random clean windows."""
        features = self._features(tokens)
        windows = tokens.windows()
        optimizer = Adam(self.weights)
        is_toxic = toxic[windows.owners()]
        last_indices = windows.bounds[1:][windows.lengths > 0] - 1
        scores = (
            self._inputs(features)[:, ::EMBEDDING_SIZE]
            .sum(axis=1)[windows.values]
            .max(axis=1)
        )
        for epoch in range(_EPOCHS):
            if epoch:
                scores = self._logits(self._inputs(features), windows.values)
            top_windows = np.lexsort([scores, windows.owners()])[last_indices]
            strata = (
                top_windows[is_toxic[top_windows]],
                top_windows[~is_toxic[top_windows]],
                np.flatnonzero(~is_toxic),
            )
            lr_scale = 1 - epoch / _EPOCHS
            for _ in range(_STEPS_PER_EPOCH):
                batch = np.concatenate(
                    [rng.choice(stratum, _WINDOWS_PER_KIND) for stratum in strata]
                )
                batch_features = [
                    rows.take(windows.values[batch].T.ravel()) for rows in features
                ]
                batch_features = [
                    rows.where(rng.random(len(rows.values)) > _DROPOUT)
                    for rows in batch_features
                ]
                self._step(batch_features, is_toxic[batch], optimizer, lr_scale)

    def _step(
        self,
        features: list[Ragged],
        toxic: np.ndarray,
        optimizer: Adam,
        lr_scale: float,
    ) -> None:
        """Take one cross-entropy gradient step on a batch of windows, given per-word features."""
        inputs = self._inputs(features).reshape(WINDOW_WORDS, len(toxic), -1).mT
        forward = ForwardPass(self.weights, inputs, training=True)
        probs = sigmoid(forward.logits)
        soft_targets = toxic * probs / (probs + _LABEL_NOISE * (1 - probs))
        weight_grads, input_grads = forward.gradients(
            (probs - soft_targets) / len(toxic)
        )
        optimizer.step(weight_grads, lr_scale * _LEARNING_RATE)
        input_grads = input_grads.mT.reshape(-1, 2, EMBEDDING_SIZE) * (
            lr_scale * _EMBEDDING_RATE
        )
        for i, (embedding, rows) in enumerate(zip(self.embeddings, features)):
            np.subtract.at(
                embedding.vectors, rows.values, input_grads[rows.owners(), min(i, 1)]
            )

    def _features(self, tokens: _Tokens) -> list[Ragged]:
        word_embedding, *ngram_embeddings = self.embeddings
        ngram_features = [
            embedding.look_up(tokens.grams(n))
            for embedding, n in zip(ngram_embeddings, NGRAM_BYTES)
        ]
        return [word_embedding.look_up(tokens.whole_words()), *ngram_features]

    def _inputs(self, features: list[Ragged]) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        inputs = np.zeros((len(features[0]), 2, EMBEDDING_SIZE), np.float32)
        for i, (embedding, rows) in enumerate(zip(self.embeddings, features)):
            non_empty = np.flatnonzero(rows.lengths)
            sums = np.add.reduceat(
                embedding.vectors[rows.values], rows.bounds[non_empty]
            )
            inputs[non_empty, min(i, 1)] += sums
        return inputs.reshape(len(inputs), -1)

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.zeros(len(windows))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            batch_inputs = np.ascontiguousarray(
                inputs.take(windows[batch].T, axis=0).mT
            )
            logits[batch] = ForwardPass(self.weights, batch_inputs).logits
        return logits

    def score_texts(self, texts: Ragged) -> np.ndarray:
        """Return the toxicity score of each text; see :meth:`score`."""
        scores = [np.zeros(0)]
        for chunk in texts.chunks(_CHUNK_BYTES):
            tokens = _Tokens(chunk)
            windows = tokens.windows()
            max_scores = np.zeros(len(chunk))
            probs = self.constant
            if self.weights:
                inputs = self._inputs(self._features(tokens))
                probs = sigmoid(self._logits(inputs, windows.values))
            np.maximum.at(max_scores, windows.owners(), probs)
            scores.append(max_scores)
        return np.concatenate(scores)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the toxicity probability of a text of any length: the maximum over its windows.

        Null texts and texts without words score 0. Only the text column is read, so other columns
        have no effect and every row, including duplicates, is scored independently.
        """
        prepare_workers(spark)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(Ragged.from_arrow(texts)))

        return score(text)


def _find_non_duplicate_rows(texts: Ragged, toxic: np.ndarray) -> np.ndarray:
    """Return the indices of texts that are not near-duplicates of earlier texts in their class.

    Duplicates of a single toxic text would make all of its rare words appear toxic.
    """
    seen_by_class = {False: set(), True: set()}
    rows = []
    for row, shingles in enumerate(shingle_sets(texts, width=5)):
        sketch = set(shingles[:16].tolist())
        seen = seen_by_class[bool(toxic[row])]
        if 4 * len(sketch & seen) <= len(sketch):
            rows.append(row)
        seen |= sketch
    return np.array(rows, np.int64)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> tuple[Ragged, np.ndarray]:
    """Sample full texts and their labels, limited to ``max_docs`` and ``max_bytes`` per class."""
    sort_key = xxhash64("doc_id", lit(seed))
    clean, toxic = (
        labels.where(col("toxic") == label).orderBy(sort_key, "doc_id").limit(max_docs)
        for label in (False, True)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .dropna()
    )
    texts = texts.select(
        xxhash64("text", "toxic").alias("key"), "toxic", "text"
    ).distinct()
    texts = materialize(texts)
    candidates = (
        texts.select("key", "toxic", octet_length("text"))
        .orderBy("key")
        .take(2 * max_docs)
    )
    remaining_bytes = {False: max_bytes, True: max_bytes}
    keys = []
    for key, label, length in candidates:
        if length <= remaining_bytes[label]:
            remaining_bytes[label] -= length
            keys.append(key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = texts.join(broadcast(keys_df), "key").toArrow().sort_by("key")
    return Ragged.from_arrow(sample["text"]), sample["toxic"].to_numpy().astype(bool)
