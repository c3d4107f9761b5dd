"""Pack tokenised documents into as few fixed-length training sequences as possible.

Every document is its token ids and an end id; only documents longer than a sequence are
cut, into full pieces and a rest. How pieces combine depends on nothing but their
lengths, so one histogram (at most ``capacity`` rows, however many documents there are)
is enough to plan all sequences:

1. take the longest length left and look up what fills its gap exactly: a single piece,
   else a pair, else three, as far as pieces of these lengths are left;
2. if nothing does, add the longest piece that fits and look again;
3. repeat the combination as often as its lengths allow.

Each combination uses up a length, so the plan stays short. Spark numbers the pieces of
every length, and a piece finds its sequence from its number.

A null or empty text is its end id alone. Rows that repeat are packed as documents of
their own; other columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tomo.llm.batches import map_columns, text_bytes
from tomo.session import pin

CAPACITY = 2048
END_ID = 0
# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 700_000
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    For tokenizers that drop white space and capitals and never join text across words or from
    letters to signs: each distinct word is encoded once, which takes a fraction of the time
    of encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        # Their text stands for one id each, wherever it occurs, but not in capitals.
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whole words, and the parts that others are made of.
        self.ids: dict[bytes, bytes] = {b"": b""}

    def split(self, word: bytes) -> tuple[bytes, bytes]:
        """The word in lower case, and the signs behind its last letter, which have tokens of
        their own."""
        lower = word.lower()
        stem = lower.rstrip(SIGNS)
        if any(special in lower for special in self.specials):
            return word, b""
        if stem and stem.decode()[-1].lower()[-1].isalpha():
            return stem, lower[len(stem):]
        return lower, b""

    def _encode_parts(self, parts: list[bytes], letters: bool) -> None:
        texts, ends = [part.decode() for part in parts], []
        if letters:
            found = self.tokenizer.encode_batch_fast([" ".join(texts)], add_special_tokens=False)[0].ids
            ends = np.flatnonzero(self.ends_word[found]) + 1
        if len(ends) != len(parts):
            # The tokenizer may take a part for several words, or for none.
            encoding = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
            found = encoding.ids
            ends = np.searchsorted(encoding.word_ids, np.arange(1, len(parts) + 1))
        ids, ends = np.array(found, "<u4").tobytes(), (4 * ends).tolist()
        self.ids.update(zip(parts, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=False))

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are not known yet."""
        splits = list(map(self.split, words))
        new = {part for split in splits for part in split if part not in self.ids}
        # Nearly all words of letters alone are one word for the tokenizer too.
        plain = [part for part in new if part.isalpha() or part.decode().isalpha()]
        for own in (plain, list(new.difference(plain))):
            for i in range(0, len(own), 1000):
                self._encode_parts(own[i:i + 1000], own is plain)
        for word, (stem, signs) in zip(words, splits, strict=True):
            self.ids[word] = self.ids[stem] + self.ids[signs]

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        ids = self.ids
        for text in texts:
            words = text.split()
            try:
                yield b"".join([ids[w] for w in words])
            except KeyError:
                self.learn([w for w in set(words) if w not in ids])
                yield b"".join([ids[w] for w in words])
            if len(ids) > REMEMBERED_WORDS:
                # Frequent words come early.
                for word in list(ids)[REMEMBERED_WORDS // 2:]:
                    del ids[word]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One for the life of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, part, place)``: ``place`` numbers the
    pieces of one length within the task ``part`` that made them."""
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "place")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = word_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(),
                                encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                for i in range(0, len(ids), 4 * capacity):
                    own = ids[i:i + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc, i // (4 * capacity), i // 4, length, zlib.crc32(own), part,
                                 seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.select(F.col(doc_id).cast("bigint"), text_bytes(text)).mapInArrow(
        pieces, ", ".join(f"{n} bigint" for n in names))


def exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths that add up to ``gap`` and are left, longest first."""
    def pair(total: int, most: int) -> list[int]:
        there = left[1:total] > 0
        both = there & there[::-1]
        if total % 2 == 0 and left[total // 2] < 2:
            both[total // 2 - 1] = False
        fits = np.flatnonzero(both[:most]) + 1
        return [int(fits[-1]), total - int(fits[-1])] if len(fits) else []

    if left[gap] > 0:
        return [gap]
    if found := pair(gap, gap):
        return found
    for first in (np.flatnonzero(left[:gap - 1]))[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        found = pair(gap - first, first)
        left[first] += 1
        if found:
            return [first, *found]
    return []


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows ``(length, first place, uses, first sequence, offset)`` for a histogram of piece
    lengths: from its first place on, ``uses`` pieces of the length go into each sequence,
    one behind the other from ``offset`` on. Sorted by length and place."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        left[length] = count
    used, sequence, rows = np.zeros_like(left), 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            own, now, gap = [longest], left.copy(), capacity - longest
            now[longest] -= 1
            while gap and (fits := np.flatnonzero(now[:gap + 1])).size:
                more = exact_fill(now, gap) or [int(fits[-1])]
                own += more
                gap -= sum(more)
                np.subtract.at(now, more, 1)
            uses = Counter(own)
            times = min(int(left[n]) // k for n, k in uses.items())
            offset = 0
            for n, k in uses.items():
                rows.append((n, used[n], k, sequence, offset))
                offset += n * k
                used[n] += times * k
                left[n] -= times * k
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece."""
    pieces = pin(token_pieces(docs, tokenizer, capacity, doc_id, text))
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    starts = plan[:, 0] << 48 | plan[:, 1]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    numbered = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("n")).alias("place"))
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

    def place(batch: pa.RecordBatch) -> dict:
        length, at = (batch.column(i).to_numpy() for i in (3, 5))
        row = plan[np.searchsorted(starts, length << 48 | at, side="right") - 1]
        behind = at - row[:, 1]
        return dict(zip(names, [*batch.columns[:5], row[:, 3] + behind // row[:, 2],
                                row[:, 4] + behind % row[:, 2] * length], strict=True))

    placed = map_columns(numbered, place, ", ".join(f"{n} bigint" for n in names),
                         pa.schema([(n, pa.int64()) for n in names]))
    return placed.withColumn("piece", F.col("piece").cast("int"))
