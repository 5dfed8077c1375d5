"""Benchmark decontamination: documents that contain a benchmark item, edits allowed.

An item within ``k`` edits shares at least m - q + 1 - q * k of its character q-grams with
the document, along nearly one diagonal.  Shared q-grams are counted in overlapping
diagonal bands, bands that reach the bound are aligned with the item, and only an
alignment within the edit budget is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_bytes import text_blocks

Q = 8  # as many bytes as one 64-bit number holds
_FILTER_BITS = 22

# Case and the kind of white space don't matter.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of ``Q`` bytes as a number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), 0, (1,)).copy()


def _cell(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def align(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the item's best place in ``text``, if within ``budget``.

    ``text`` is the band's part of a document, so the table has a column per place in it
    and a row per byte of the item.  The first best end and its latest start win ties.
    """
    places = np.arange(len(text) + 1)
    # Edits and start travel together, edits first, so that one minimum keeps both.
    unit = np.int64(1) << 32
    best = -places.astype(np.int64)
    for byte in item:
        step = best + unit
        step[1:] = np.minimum(step[1:], best[:-1] + unit * (text != byte))
        best = np.minimum.accumulate(step - unit * places) + unit * places
        if best.min() > unit * budget:
            return None
    end = int((-(-best // unit)).argmin())
    edits = int(-(-best[end] // unit))
    return (edits, int(edits * unit - best[end]), end) if edits <= budget else None


class BenchmarkIndex:
    """The q-grams of benchmark items, with the edit budget and the least count of each item."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [_FOLD[np.frombuffer(text.encode(), np.uint8)] for _, text in items]
        sizes = np.array([len(text) for text in self.texts])
        # A budget that leaves at least one shared q-gram.
        self.budget = np.maximum(np.minimum((sizes * edit_rate).astype(int), (sizes - Q) // Q), 0)
        self.least = sizes - Q + 1 - Q * self.budget
        codes = [grams(text) for text in self.texts]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner, self.place = codes[order], owner[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_cell(codes)] = True

    def search(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, start, end and edits of every item found in a block of texts."""
        data = _FOLD[data]
        codes = grams(data)
        places = np.flatnonzero(self.filter[_cell(codes)])
        low = np.searchsorted(self.codes, codes[places], "left")
        hits = np.searchsorted(self.codes, codes[places], "right") - low
        nth = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        entry, places = np.repeat(low, hits) + nth, np.repeat(places, hits)
        row = np.searchsorted(bounds, places, "right") - 1
        inside = places + Q <= bounds[row + 1]
        entry, places, row = entry[inside], places[inside], row[inside]
        item = self.owner[entry]
        diagonal = places - self.place[entry]
        # Bands of twice the width, one starting at every width: budget's worth of drift fits in one.
        width = self.budget[item] + 1
        band = (diagonal + len(data)) // width
        if not len(band):
            return
        # Row, item and band in one number, which sorts much faster than three.
        bands = 2 * len(data) + 2
        keys = np.concatenate([(row * len(self.ids) + item) * bands + b + 1 for b in (band, band - 1)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(np.r_[new, len(keys)])
        enough = counts >= self.least[keys[new] // bands % len(self.ids)]
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for first, count in zip(new[enough], counts[enough]):
            hits = order[first:first + count] % len(band)
            row, item = map(int, divmod(keys[first] // bands, len(self.ids)))
            # A q-gram of the item counts once, however often the band repeats it.
            if len(np.unique(self.place[entry[hits]])) < self.least[item]:
                continue
            text, budget = self.texts[item], int(self.budget[item])
            begin = max(int(bounds[row]), int(diagonal[hits].min()) - budget)
            finish = min(int(bounds[row + 1]), int(diagonal[hits].max()) + len(text) + budget)
            exact = data[begin:finish].tobytes().find(text.tobytes())
            place = (0, exact, exact + len(text)) if exact >= 0 else align(text, data[begin:finish], budget)
            if place:
                shift = begin - int(bounds[row])
                found.setdefault((row, item), []).append((place[0], place[1] + shift, place[2] + shift))
        for (row, item), spans in found.items():
            kept: list[tuple[int, int, int]] = []
            for span in sorted(set(spans)):
                if all(span[2] <= other[1] or other[2] <= span[1] for other in kept):
                    kept.append(span)
            for edits, start, end in sorted(kept, key=lambda s: s[1]):
                yield row, item, start, end, edits


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1,
                            slice_bytes: int = 8 << 20) -> DataFrame:
    """Every place where a document holds a whole benchmark item, up to some edits.

    Returns doc_id, item_id, start, end (bytes of the document's UTF-8 text, end
    exclusive) and edits, one row per place.  An item of m bytes may differ by
    ``edit_rate`` * m edits, fewer where that would leave no shared q-gram; case and the
    kind of white space are ignored.  Items under ``Q`` bytes, null and empty texts match
    nothing.  Repeated documents and repeated items each give their own rows; other
    columns are ignored.

    The benchmark is matched in slices of about ``slice_bytes``, each small enough to
    send to every task, so its size is not limited.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where(F.octet_length("text") >= Q)
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-total // slice_bytes))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, start long, end long, edits int"

    def matches(nth: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == nth).collect()
        if not held:
            return documents.sparkSession.createDataFrame([], schema)
        shared = documents.sparkSession.sparkContext.broadcast([tuple(item) for item in held])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(shared.value, edit_rate)
            for batch in batches:
                for first, _, data, bounds in text_blocks(batch, "text"):
                    if rows := list(index.search(data, bounds)):
                        row, item, start, end, edits = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(np.array(row) + first)),
                             pa.array([index.ids[i] for i in item], pa.int64()), pa.array(start, pa.int64()),
                             pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                            names=["doc_id", "item_id", "start", "end", "edits"])

        return texts.mapInArrow(search, schema)

    found = matches(0)
    for nth in range(1, slices):
        found = found.unionByName(matches(nth))
    return found
