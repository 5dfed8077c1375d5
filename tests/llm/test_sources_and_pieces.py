"""Source audits and piece encoding against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.piece_encoding import PieceEncoder, encode_documents
from tessera.llm.source_divergence import audit_sources, count_words

from llm_texts import prose


def words_of(text: str) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]


def plain_audit(rows: list[tuple], least_texts: int, most_terms: int) -> set[tuple]:
    counts, texts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        sources[lang].add(source)
        counts[lang, source].update(words_of(text))
        texts[lang].update(set(words_of(text)))
    found = set()
    for lang in sources:
        terms = [term for term in texts[lang] if texts[lang][term] >= least_texts]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in terms)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(terms)) for term in terms}

        own = {source: shares(counts[lang, source]) for source in sources[lang]}
        whole = shares(sum((counts[lang, source] for source in sources[lang]), Counter()))
        for source, share in own.items():
            pairs = [(-sum(abs(share[t] - own[other][t]) for t in terms), other.encode(), other) for other in own if other != source]
            above = [(whole[t] - share[t], t.encode(), t) for t in terms if counts[lang, source][t] and share[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:most_terms])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


def test_sources_are_compared_exactly(spark):
    rng, rows = random.Random(3), []
    odd = ["Émile", "Ünder-way", "x" * 8, "x" * 16, "x" * 17, "x" * 8 + "y", "abcdefgh", "\0b", "don't", "a1b", "日本", "ABCDEFGHIJ"]
    for i in range(400):
        text = " ".join(rng.choices(odd, k=rng.randint(0, 30))) + prose(i % 9, rng.randint(0, 20)).upper()
        rows.append((rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "é", None]), text))
    rows += [("en", "silent", None), ("en", "mute", "12 34"), ("xx", "a", "one"), ("xx", "b", "two"), ("yy", "only", "one"), rows[0]]
    table = spark.createDataFrame([(*row, 1, "p") for row in rows], "lang string, source string, text string, place long, term string")
    result = audit_sources(table.repartition(5), least_texts=20, most_terms=7)
    found = [tuple(row) for row in result.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 20, 7)
    assert audit_sources(table.limit(0)).count() == 0


def test_words_are_counted_where_texts_touch():
    texts = [b"ab", b"", b"ab cd", b"cd", b"", b"A" * 4000 + b" " + b"a" * 4000]
    bounds = np.cumsum([0, *map(len, texts)])
    counted = count_words(np.frombuffer(b"".join(texts), np.uint8), bounds, np.array([0, 0, 0, 1, 1, 1]))
    assert sorted(zip(counted[0], *(part.tolist() for part in counted[1:]))) == [
        (b"a" * 4000, 1, 2, 1), (b"ab", 0, 2, 2), (b"cd", 0, 1, 1), (b"cd", 1, 1, 1)]


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_are_those_of_merging(encoder):
    rng, pieces = random.Random(8), [piece.replace("▁", " ") for piece in encoder.scores]
    # Made up for the test: control strings and characters that no piece holds.
    odd = ["a", "e", "th", " ", "   ", "\n", "é", "▁", "\0", "\U0001f600", "梦", "</s>", "<0x41>", "́", "1", "--"]
    texts = ["", " ", "a" * 50_000, " " * 20_000, "ab" * 20_000, "".join(rng.choices("etaoin", k=50_000))]
    for _ in range(4000):
        texts.append("".join(rng.choices(odd, k=rng.randint(0, 40))))
        texts.append("".join(rng.choices(pieces, k=rng.randint(0, 12))))
    assert [encoder.encode(text) for text in texts] == encoder.model.encode(texts, add_eos=True)


def test_documents_are_encoded_whole(spark, documents, texts, encoder):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {row.doc_id: (row.ids, row.decoded) for row in encode_documents(documents, model_file).collect()}
    want = {doc_id: encoder.model.encode(text or "", add_eos=True) for doc_id, text in texts.items()}
    assert found == {doc_id: (ids, encoder.model.decode(ids)) for doc_id, ids in want.items()}
    assert encode_documents(documents.limit(0), model_file).count() == 0
    assert encode_documents(documents.where(F.col("doc_id") == 1).crossJoin(spark.range(3)), model_file).count() == 3
