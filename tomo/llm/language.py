"""Language of texts from piece probabilities, summed over all segmentations.

The pieces are those of a fixed public subword vocabulary. A language is a probability
for every piece, and a word's probability in it is the sum over all ways to cut the word
into pieces, found by a forward pass over the word's letters. A text is scored by all of
its words; the answer is the language with the greatest likelihood and the score its
share among all languages.

Training takes one pass over the labelled texts: every word adds the pieces expected in
its segmentations (a forward and a backward pass with equally likely pieces) to its
language. Tasks send one sum per language and piece, so neither words nor texts travel.
Both passes work on the distinct words of a batch at a time.

Words are runs of letters in lower case, cut every ``LONGEST`` letters. Texts without
letters and null texts are ``und`` with score 0. Rows without a language or without text
teach nothing.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns

LONGEST = 32
SMOOTHING = 0.5
UNKNOWN = "und"
WORDS_AT_ONCE = 50_000
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
# The same without numerals like ² and ½, which takes several times as long.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())
LETTERS = re.compile(rf"[^\W_{NUMERALS}]{{1,{LONGEST}}}")
WORD_START = "▁"


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentencepiece vocabulary file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


class Segmenter:
    """All segmentations of words into ``pieces``. A letter that is no piece counts as the
    unknown piece, numbered ``len(pieces)``."""

    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]) -> None:
        self.unknown = len(pieces)
        # Every beginning of a piece by its hash, with the piece's number or -1.
        number: dict[str, int] = {}
        for piece in pieces:
            for n in range(1, len(piece)):
                number.setdefault(piece[:n], -1)
        number |= {piece: i for i, piece in enumerate(pieces)}
        length = np.array([len(x) for x in number])
        codes = self._codes("".join(number))
        start, hashes = np.cumsum(length) - length, np.zeros(len(number), np.uint64)
        for n in range(length.max(initial=0)):
            own = length > n
            hashes[own] = (hashes[own] + codes[start[own] + n]) * self.FACTOR
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array(list(number.values()), np.int64)[order]

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(source, target, piece)`` of every edge between the places before, between and
        after the words' letters, and the first place of each word and of the end."""
        codes = self._codes(WORD_START + WORD_START.join(words))
        length = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), length)
        left = np.cumsum(length)[word] - np.arange(len(codes))
        at, hashes, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        single = np.zeros(len(codes), bool)
        n = 0
        while len(at):
            hashes = (hashes + codes[at + n]) * self.FACTOR
            n += 1
            row = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            there = self.hashes[row] == hashes
            piece = np.where(there, self.pieces[row], -1)
            if n == 1:
                single[at] = piece >= 0
            own = at[piece >= 0]
            found.append((own + word[own], own + word[own] + n, piece[piece >= 0]))
            on = there & (left[at] > n)
            at, hashes = at[on], hashes[on]
        other = np.flatnonzero(~single)
        found.append((other + word[other], other + word[other] + 1,
                      np.full(len(other), self.unknown)))
        source, target, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        return source, target, piece, np.concatenate(([0], np.cumsum(length + 1)))

    @staticmethod
    def _flow(source: np.ndarray, target: np.ndarray, weight: np.ndarray, order_by: np.ndarray,
              total: np.ndarray) -> None:
        """Add each edge's source total, times its weight, to its target. Edges go in the
        order of ``order_by``, their target's distance from the start of the flow."""
        order = np.lexsort((target, order_by))
        source, target, weight, order_by = source[order], target[order], weight[order], order_by[order]
        steps = np.concatenate(([0], np.flatnonzero(np.diff(order_by)) + 1, [len(order)]))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            to = target[a:b]
            groups = np.concatenate(([0], np.flatnonzero(np.diff(to)) + 1))
            total[to[groups]] = np.add.reduceat(total[source[a:b]] * weight[a:b], groups, axis=0)

    def forward(self, words: list[str], chance: np.ndarray) -> np.ndarray:
        """Log probability of each word under each column of ``chance`` (piece by
        language)."""
        source, target, piece, first = self.edges(words)
        start = np.repeat(first[:-1], np.diff(first))
        total = np.zeros((first[-1], chance.shape[1]))
        total[first[:-1]] = 1.0
        # A factor for each letter keeps long words of rare pieces within the range of numbers.
        scale = chance.min() ** -0.5
        weight = chance[piece] * (scale ** np.arange(LONGEST + 1))[target - source, None]
        self._flow(source, target, weight, target - start[source], total)
        return np.log(total[first[1:] - 1]) - (np.diff(first) - 1)[:, None] * np.log(scale)

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Pieces expected in the words' segmentations if all pieces are equally likely;
        one row per language, to which word ``i`` adds with ``weights[i]``."""
        source, target, piece, first = self.edges(words)
        word = np.repeat(np.arange(len(words)), np.diff(first))
        chance = np.full(len(piece), 1.0 / (self.unknown + 1))
        ahead, behind = np.zeros(first[-1]), np.zeros(first[-1])
        ahead[first[:-1]] = 1.0
        behind[first[1:] - 1] = 1.0
        self._flow(source, target, chance, target - first[word[source]], ahead)
        self._flow(target, source, chance, first[word[source] + 1] - source, behind)
        share = ahead[source] * chance * behind[target] / ahead[first[1:] - 1][word[source]]
        return np.array([np.bincount(piece, share * own[word[source]], self.unknown + 1)
                         for own in weights.T])


def _words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words, the number of every word in turn, and where each text ends."""
    number: dict[str, int] = {}
    every, ends, total = [], [], 0
    for text in texts:
        text = (text or "").lower()
        words = WORD.findall(text)
        if words and not "".join(words).isalpha():
            words = LETTERS.findall(text)
        for word in set(words):
            number.setdefault(word, len(number))
        every.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        total += len(words)
        ends.append(total)
    return list(number), np.concatenate([*every, np.zeros(0, np.int64)]), np.array(ends, np.int64)


def train_languages(docs: DataFrame, pieces: list[str], text: str = "text",
                    lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` in order, and each piece's probability by language."""
    segmenter = Segmenter(pieces)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            known = sorted(set(langs))
            words, every, ends = _words(batch.column(0).to_pylist())
            spoken = np.repeat([known.index(x) for x in langs], np.diff(ends, prepend=0))
            uses = np.bincount(every * len(known) + spoken, minlength=len(words) * len(known))
            uses = uses.reshape(len(words), len(known))
            for i in range(0, len(words), WORDS_AT_ONCE):
                found = segmenter.expected(words[i:i + WORDS_AT_ONCE], uses[i:i + WORDS_AT_ONCE])
                for name, own in zip(known, found, strict=True):
                    sums[name] = sums.get(name, 0) + own
        for name, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "piece": used,
                                              "n": own[used]})

    sums = docs.where(f"`{text}` is not null and `{lang}` is not null").select(text, lang) \
        .mapInArrow(count, "lang string, piece bigint, n double") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.full((len(pieces) + 1, len(langs)), SMOOTHING)
    counts[sums["piece"].to_numpy(np.int64), np.searchsorted(langs, sums["lang"])] += sums["n"]
    return langs, counts / counts.sum(axis=0)


def predict_languages(docs: DataFrame, pieces: list[str], langs: list[str], chance: np.ndarray,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``."""
    segmenter = Segmenter(pieces)

    def predict(batch: pa.RecordBatch) -> dict:
        words, every, ends = _words(batch.column(1).to_pylist())
        found = [segmenter.forward(words[i:i + WORDS_AT_ONCE], chance)
                 for i in range(0, len(words), WORDS_AT_ONCE)]
        scores = np.concatenate(found) if found else np.zeros((0, len(langs)))
        names, shares, start = [], [], 0
        for end in ends.tolist():
            if start == end or not langs:
                names.append(UNKNOWN)
                shares.append(0.0)
            else:
                total = scores[every[start:end]].sum(axis=0)
                names.append(langs[int(total.argmax())])
                shares.append(1.0 / float(np.exp(total - total.max()).sum()))
            start = end
        return {"doc_id": batch.column(0), "lang_pred": names, "score": shares}

    return map_columns(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text), predict,
                       "doc_id bigint, lang_pred string, score double",
                       pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()),
                                  ("score", pa.float64())]))
