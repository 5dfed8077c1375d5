"""Exact and near duplicates, and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_duplicates, near_duplicates
from tessera.llm.exact_duplicates import build_directory, find_exact_duplicates
from tessera.llm.graph import connected_components
from tessera.llm.near_duplicates import find_near_duplicates
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.storage import settle
from tessera.llm.suffix_sort import suffix_order

from llm_texts import edited, prose


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = {}
    for plain, members in groups.items():
        keep = min(members)[2]
        for _, _, doc_id in members:
            want[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest())
    rows = find_exact_duplicates(documents, bucket_rows=2, depth=4).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == want


def test_buckets_group_their_texts(documents, monkeypatch):
    stored = []
    monkeypatch.setattr(exact_duplicates, "settle", lambda df: stored.append(settle(df)) or stored[-1])
    find_exact_duplicates(documents, bucket_rows=2, depth=4)
    # Texts are grouped once, by the tasks that own the buckets.
    assert ["bucket" in df.columns for df in stored] == [True]
    owners = stored[0].select("bucket", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(owners) == len({row.bucket for row in owners}) > 1


def test_directory_splits_only_overfull_buckets():
    assert build_directory([1, 1, 1, 1], 10) == [0, 0]
    directory = build_directory([9, 9, 1, 1, 0, 0, 0, 1], 10)
    assert len(directory) == 8 and directory[0] != directory[1]
    assert len({directory[i] for i in (4, 5, 6, 7)}) == 1
    assert len(build_directory([100, 0], 10)) == 2


def _components(texts, words, percent):
    sets = {}
    for doc_id, text in texts.items():
        found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        runs = zip(*(found[k:] for k in range(words))) if len(found) >= words else [tuple(found)] * bool(found)
        sets[doc_id] = set(runs)
    parent = {doc_id: doc_id for doc_id in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations([i for i in texts if i is not None], 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {doc_id: (len(sets[doc_id]), root(doc_id), root(doc_id) == doc_id) for doc_id in texts}


def test_near_duplicates(documents, texts):
    rows = find_near_duplicates(documents, words=4).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == _components(texts, 4, 80)


def test_near_duplicates_in_long_lists(spark, monkeypatch):
    """A large group of slightly different copies, dealt in several blocks and by runs of hashes."""
    monkeypatch.setattr(near_duplicates, "FREQUENT", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 25)
    rng, base = random.Random(5), prose(9, 150)
    texts = {i: edited(base, rng.sample(range(150), rng.randint(0, 6))) for i in range(120)}
    texts |= {200 + i: prose(100 + i, 60) + " " + " ".join(base.split()[:20]) for i in range(60)}
    rows = find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=4).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == _components(texts, 4, 80)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("crowd", [1, 2, 20_000])
def test_repeated_passages(documents, texts, crowd):
    length = 200
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = Counter(text[i:i + length] for text in data.values() for i in range(len(text) - length + 1))
    for row in remove_repeated_passages(documents, length, crowd).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert row.n_removed == gone.sum() and row.n_bytes == len(text)
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert len(row.spans) == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_suffix_order():
    rng = random.Random(1)
    for letters in ("a", "ab", "abc"):
        for size in (0, 1, 2, 50):
            text = "".join(rng.choices(letters, k=size)).encode()
            order = suffix_order(np.frombuffer(text, np.uint8), 64)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])


@pytest.mark.parametrize("find", [find_exact_duplicates, find_near_duplicates, remove_repeated_passages])
def test_empty_table(nothing, find):
    assert find(nothing).count() == 0


def test_repeated_rows(documents, texts):
    twice = documents.unionByName(documents)
    assert find_exact_duplicates(twice).count() == find_near_duplicates(twice).count() == 2 * len(texts)
    assert all(row.n_removed == row.n_bytes for row in remove_repeated_passages(twice).collect() if row.n_bytes >= 200)
