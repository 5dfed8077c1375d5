"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over each
window's bytes, the strongest response of each filter feeds a softmax layer, and a
text's language is the one its windows favour on average.  The network is trained in
numpy, on the driver, from a bounded sample of labelled texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_bytes import text_blocks

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
UNDETERMINED = "und"


@dataclass
class ByteConvolution:
    """``kernels[w][k, byte]`` is what a byte at place k adds to each filter of width w."""

    languages: list[str]
    kernels: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @staticmethod
    def untrained(languages: list[str], rng: np.random.Generator) -> ByteConvolution:
        kernels = {w: rng.normal(0, 0.3 / w**0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return ByteConvolution(languages, kernels, dense, np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Strongest response of each filter, not below 0, and where it occurs."""
        pooled, places = [], {}
        for width, kernel in self.kernels.items():
            span = windows.shape[1] - width + 1
            total = sum(kernel[k][windows[:, k:k + span]] for k in range(width))
            places[width] = total.argmax(1)
            pooled.append(total.max(1))
        return np.maximum(np.concatenate(pooled, 1), 0), places

    def train(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator,
              epochs: int = 8, batch: int = 64, rate: float = 0.3) -> None:
        """Gradient descent on the cross-entropy; only the strongest places pass it back."""
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                pooled, places = self.responses(windows[rows])
                error = softmax(pooled @ self.dense + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (pooled > 0)
                self.dense -= step * pooled.T @ error
                self.bias -= step * error.sum(0)
                for i, (width, kernel) in enumerate(self.kernels.items()):
                    own = step * back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(width):
                        held = windows[rows[:, None], places[width] + k]
                        np.subtract.at(kernel[k], (held, np.arange(FILTERS)[None, :]), own)

    def pair_kernels(self) -> dict[int, list[np.ndarray]]:
        """Kernels by pairs of neighbouring bytes, which halves the lookups of a prediction."""
        return {width: [(kernel[k][:, None] + kernel[k + 1][None, :]).reshape(65536, FILTERS)
                        for k in range(0, width, 2)] for width, kernel in self.kernels.items()}

    def predict(self, windows: np.ndarray, pairs: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Probability of each language per window."""
        codes = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        pooled = []
        for width, tables in pairs.items():
            span = windows.shape[1] - width + 1
            total = tables[0].take(codes[:, :span], 0)
            for j, table in enumerate(tables[1:], 1):
                total += table.take(codes[:, 2 * j:2 * j + span], 0)
            pooled.append(total.max(1))
        return softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.dense + self.bias)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def as_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block of texts, the last of each text filled up with zeros, and their owners."""
    counts = -(-np.diff(bounds) // WINDOW)
    owners = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (bounds[owners] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    windows = np.append(data, np.uint8(0))[np.minimum(places, len(data))]
    windows[places >= bounds[owners + 1][:, None]] = 0
    return windows, owners


def rows_per_language(counts: list[int], sample_documents: int) -> int:
    """The most rows to draw of one language, so that about ``sample_documents`` are drawn of all; at least 1."""
    room = sample_documents
    for number, count in enumerate(sorted(counts)):
        most = room // (len(counts) - number)
        if count > most:
            return max(1, most)
        room -= count
    return max([1, *counts])


def scrambled(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Windows in no language: half have their own bytes in random order, half random letters and digits."""
    mixed = rng.permuted(windows, axis=1)
    symbols = np.frombuffer((string.ascii_letters + string.digits + "+/ ").encode(), np.uint8)
    for window in mixed[::2]:
        window[:] = rng.choice(symbols[:rng.integers(16, len(symbols) + 1)], WINDOW)
    return mixed


def train_language_model(labelled: DataFrame, sample_documents: int = 6_000, seed: int = 0,
                         learn_noise: bool = False) -> ByteConvolution | None:
    """Train on one window from each of about ``sample_documents`` rows of (doc_id, text, lang).

    Every language with a labelled text is learned: rare ones give all their rows, and the
    others share what is left evenly.  Rows without text or language are skipped.  Rows and
    windows are drawn by a hash of the id, so a rerun draws the same ones; twice the sample,
    or two rows per language if that is more, is the most that the driver ever receives.
    Without any labelled text there is no model.  With ``learn_noise`` the model also learns
    what text in no language looks like, and calls it ``und``.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    draw = F.xxhash64("doc_id", F.lit(seed))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.min(draw).alias("first")).collect()
    if not sizes:
        return None
    most = rows_per_language([size["rows"] for size in sizes], sample_documents)
    shares = labelled.sparkSession.createDataFrame(
        [(size["lang"], max(1, size["rows"] // most), size["first"]) for size in sizes], "lang string, share long, first long")
    start = F.pmod(F.shiftright(draw, 20), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    # The first row of a language stays even if the draw leaves out all others.
    drawn = (labelled.join(F.broadcast(shares), "lang").where((F.pmod(draw, "share") == 0) | (draw == F.col("first")))
             .select("doc_id", "lang", F.substr("text", start.cast("int"), F.lit(WINDOW)).alias("text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text")))
    rows = drawn.withColumn("place", place).where(F.col("place") <= 2 * most).drop("place").collect()
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"], row["text"]))
    languages = sorted({row["lang"] for row in rows})
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, row in zip(windows, rows):
        held = row["text"].encode()[:WINDOW]
        window[:len(held)] = np.frombuffer(held, np.uint8)
    labels = np.array([languages.index(row["lang"]) for row in rows])
    rng = np.random.default_rng(seed)
    if learn_noise:
        windows, labels = np.concatenate([windows, scrambled(windows, rng)]), np.append(labels, np.full(len(rows), len(languages)))
        languages = [*languages, UNDETERMINED]
    model = ByteConvolution.untrained(languages, rng)
    model.train(windows, labels, rng)
    return model


def identify_languages(documents: DataFrame, model: ByteConvolution | None, at_once: int = 32) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the mean probability of its windows.

    Whole texts are read.  A null text, or one without any letter, is ``und`` with score 0.
    Without a model, the language of all other texts is null, with score 0 too.
    Rows are judged one by one on their text alone; other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = model.pair_kernels()
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            lettered = np.asarray(batch.column("lettered"))
            for first, last, data, bounds in text_blocks(batch, "text"):
                windows, owners = as_windows(data, bounds)
                scores = np.zeros((last - first, len(model.languages)))
                for start in range(0, len(windows), at_once):
                    part = slice(start, start + at_once)
                    np.add.at(scores, owners[part], model.predict(windows[part], pairs))
                scores /= np.maximum(np.bincount(owners, minlength=last - first), 1)[:, None]
                known = lettered[first:last]
                best = np.where(known, scores.argmax(1), len(model.languages))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), names.take(pa.array(best)),
                     pa.array(np.where(known, np.minimum(scores.max(1), 1.0), 0.0))], names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if model is None:
        return rows.select("doc_id", F.when(~F.col("lettered"), UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def held_out(documents: DataFrame) -> DataFrame:
    """``documents`` with ``held_out``: the quarter that no model learns from, by a checksum of the id."""
    return documents.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))


def label_languages(documents: DataFrame, learn_noise: bool = False) -> DataFrame:
    """Train on documents that aren't held out and predict all: doc_id, held_out, lang_pred, score.

    An empty table gives no rows; see ``identify_languages`` for one without labels and
    ``train_language_model`` for ``learn_noise``.
    """
    texts = documents.select("doc_id", "text", "lang")
    model = train_language_model(held_out(texts).where(~F.col("held_out")).drop("held_out"), learn_noise=learn_noise)
    return held_out(identify_languages(texts, model)).select("doc_id", "held_out", "lang_pred", "score")


def without_language(documents: DataFrame, sure: float = 0.9) -> DataFrame:
    """Documents in no known language: null texts, texts without a letter, and random strings.

    A text with letters counts only if the network is ``sure`` on average over all its
    windows, so that short, shouted or number-laden prose stays.  Without labelled
    texts there is no network, and all texts with letters stay.
    """
    noise = (F.col("score") == 0) | (F.col("score") >= sure)
    return label_languages(documents, learn_noise=True).where((F.col("lang_pred") == UNDETERMINED) & noise)
