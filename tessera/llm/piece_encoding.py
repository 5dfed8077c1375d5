"""SentencePiece encoding by backtracking instead of merging a whole text.

A text has exactly one division into pieces in which merging any two neighbours anew gives
these two again, and that is the one that merging the text yields.  So the encoder takes the
longest piece that fits at each place, shortens it while it disagrees with its neighbour, and
steps back where none fits.  Places it has stepped back from are marked and never tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a blank in pieces
# Runs of letters and runs of other characters, each with the blanks before it.  Digits that
# stand above or below the line count as other characters.
LETTER = r"[^\W\d_²³¹¼-¾⁰-₉]"
WORDS = rf"{BLANK}*{LETTER}+|{BLANK}*(?:(?!{LETTER})[^{BLANK}])+|{BLANK}+"
# Longer words are too rare to be worth remembering.
LONGEST_KNOWN_WORD = 64
# Pairs of neighbours to remember; beyond that the table starts afresh.
MOST_PAIRS = 500_000


class PieceEncoder(dict):
    """Piece ids of texts, by a BPE model with byte pieces.

    The encoder is a table of the words it knows, since looking a word up is far faster than
    encoding it anew.  The table starts afresh when it holds ``most`` words.
    """

    def __init__(self, model_file: str, most: int = 300_000):
        import ahocorasick
        import sentencepiece

        super().__init__()
        self.most = most
        model = self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        own = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.texts = list(map(model.id_to_piece, ids))
        piece_ids = {self.texts[i]: i for i in own}
        if any(map(model.is_unused, ids)) or not any(map(model.is_byte, ids)) or not set("".join(piece_ids)) <= set(piece_ids):
            raise ValueError("the model needs byte pieces and one for each character, and no unused pieces")
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.scores = {self.texts[i]: model.get_score(i) for i in own}
        # A character without a piece goes by the id for unknown ones; it never merges.
        self.unknown = model.unk_id()
        self.sizes = list(map(len, self.texts))
        self.sizes[self.unknown] = 1
        # For each piece the next shorter one that it begins with, or -1.
        self.shorter = [-1] * len(ids)
        for text, i in piece_ids.items():
            self.shorter[i] = next((piece_ids[text[:end]] for end in range(len(text) - 1, 0, -1) if text[:end] in piece_ids), -1)
        self.matches = ahocorasick.Automaton()
        for text, i in piece_ids.items():
            self.matches.add_word(text, i)
        self.matches.make_automaton()
        # Texts can be cut wherever no piece reaches across, as between letters and commas.
        cut = next(pattern for pattern in (WORDS, r"(?s).+") if all(len(re.findall(pattern, text)) == 1 for text in piece_ids))
        self.words = re.compile(cut)
        self.merges = lru_cache(None)(self._merges)
        self.agreed: dict[int, bool] = {}

    def _merges(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """How the characters of a piece merge into it, or None if they don't.

        The best-scored pair merges first, of equal ones the first.  Returns the cost of each
        merge and, before each merge and at the end, the first and the last part.
        """
        parts = list(self.texts[piece])
        costs, firsts, lasts = [], [parts[0]], [parts[-1]]
        while len(parts) > 1:
            cost, i = min((-self.scores.get(a + b, -inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == inf:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            costs.append(cost)
            firsts.append(parts[0])
            lasts.append(parts[-1])
        return [*costs, inf], firsts, lasts

    def _agree(self, left: int, right: int) -> bool:
        """Whether merging two neighbours anew gives the same two.

        Both merge side by side, the cheaper next merge first.  They agree unless the parts that
        touch each other would merge before that.
        """
        if right == self.unknown:
            return True
        after = self.merges(right)
        if left == self.unknown or after is None:
            return after is not None
        (costs, _, lasts), (next_costs, firsts, _), i, j = self.merges(left), after, 0, 0
        while True:
            across = -self.scores.get(lasts[i] + firsts[j], -inf)
            if across < costs[i] and across <= next_costs[j] and across < inf:
                return False
            if costs[i] <= next_costs[j]:
                if costs[i] == inf:
                    return True
                i += 1
            else:
                j += 1

    def pieces(self, word: str) -> list[int]:
        """Divide a word into pieces and unknown characters."""
        sizes, shorter, agreed = self.sizes, self.shorter, self.agreed
        longest = [self.unknown] * len(word)
        for last, piece in self.matches.iter(word):  # by their ends, so the longest comes last
            longest[last + 1 - sizes[piece]] = piece
        # What comes before the word is like an unknown character: it never merges.
        found, failed, place, piece = [self.unknown], bytearray(len(word) + 1), 0, longest[0]
        while True:
            left = found[-1]
            while piece >= 0:
                if not failed[place + sizes[piece]]:
                    fits = agreed.get(left << 32 | piece)
                    if fits is None:
                        if len(agreed) >= MOST_PAIRS:
                            agreed.clear()
                        fits = agreed[left << 32 | piece] = self._agree(left, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                place += sizes[piece]
                if place == len(word):
                    return found[1:]
                piece = longest[place]
            else:
                failed[place] = 1
                piece = found.pop()
                place -= sizes[piece]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.pieces(word)
        if self.unknown in ids:
            found, ids, place = ids, [], 0
            for piece in found:
                ids.extend([piece] if piece != self.unknown else [self.byte_ids[byte] for byte in word[place].encode()])
                place += self.sizes[piece]
        if len(word) <= LONGEST_KNOWN_WORD:
            if len(self) >= self.most:
                self.clear()
            self[word] = tuple(ids)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, with the model's end id last."""
        words = self.words.findall(self.model.normalize(text))
        return [*chain.from_iterable(map(self.__getitem__, words)), self.model.eos_id()]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every text and the text that they decode to: doc_id, ids, decoded.

    ``ids`` ends with the model's end id.  A null text counts as empty and has that id only.
    Texts are encoded whole, whatever their length; every row is encoded, repeated ones too,
    and other columns are ignored.  ``model_file`` must exist on every machine.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in batches:
            for first in range(0, len(batch), 128):
                rows = batch.slice(first, 128)
                ids = [encoder.encode(text.as_py() or "") for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(encoder.model.decode(ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoding_report(encoded: DataFrame) -> DataFrame:
    """Number and digest of each document's ids, and a digest of what they decode to."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
