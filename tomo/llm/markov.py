"""Exact likelihood of texts under a hidden Markov language model.

A text is its words in turn and one end mark. A chain of hidden states emits a symbol per
word: the ``OWN_SYMBOLS`` most frequent words have one each, all others share symbols by
their last letters, and a word's probability within its symbol is its smoothed share of
the symbol's training count. So every word keeps its own probability however large the
vocabulary grows, while the state tables have a fixed size.

1. Spark counts the words of all training texts.
2. Texts become arrays of symbols, written once to the shared checkpoint folder.
3. Baum-Welch: in each round, every task runs scaled forward and backward passes over its
   training texts and sends its expected counts; their sums are the next tables.
4. A scaled forward pass gives each text's exact likelihood over all state sequences.

Counts of the ``SENT_WORDS`` most frequent words (a fixed number) are sent to the tasks;
rarer words are joined to their counts. Every row is scored by itself, repeated ones
included; a null text is an empty one, which is its end mark alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns, text_bytes
from tomo.session import pin

STATES = 8
ROUNDS = 5
OWN_SYMBOLS = 8192
ENDINGS = 256
SENT_WORDS = 200_000
SYMBOLS = OWN_SYMBOLS + ENDINGS + 1
END = SYMBOLS - 1
SMOOTHING = 0.01
TOKENS_AT_ONCE = 500_000


def ending(word: bytes) -> int:
    """The symbol that a less frequent word shares with others."""
    return OWN_SYMBOLS + zlib.crc32(word[-2:]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the column ``text``: words between ASCII white space, A to Z in
    lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return texts.select(F.explode(F.split(lower, "[\\x20\\x09-\\x0D]+")).alias("word")) \
        .where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """At most ``most`` words, all more frequent than the others, the most frequent first."""
    step = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    total, least = 0, math.inf
    for size in sorted(sizes, reverse=True):
        total += size.n
        if total > most:
            break
        least = size.step
    if least == math.inf:
        return []
    found = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return list(zip(found["word"], found["n"].tolist(), strict=True))


def symbol_texts(docs: DataFrame, words: dict[bytes, int], counts: np.ndarray) -> DataFrame:
    """``docs`` (``doc_id``, ``held_out``, ``text`` as bytes) with the text as symbols, the
    words that are not among ``words``, and sums over those that are."""
    sent = docs.sparkSession.sparkContext.broadcast((words, np.log10(counts + 1.0)))

    def convert(batch: pa.RecordBatch) -> dict:
        number, logs = sent.value
        symbols, rare, common, known = [], [], [], []
        for text in batch.column(2).to_pylist():
            own = text.lower().split()
            at = np.fromiter((number.get(w, -1) for w in own), np.int64, len(own))
            new = np.flatnonzero(at < 0)
            values = np.append(at, END).astype("<u2")
            for i in np.flatnonzero((at < 0) | (at >= OWN_SYMBOLS)).tolist():
                values[i] = ending(own[i])
            symbols.append(values.tobytes())
            rare.append([own[i] for i in new.tolist()])
            common.append(float(logs[at[at >= 0]].sum()))
            known.append(len(own) - len(new))
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "symbols": symbols,
                "rare": rare, "common": common, "known": known}

    return map_columns(
        docs, convert, "doc_id bigint, held_out boolean, symbols binary, rare array<binary>, "
        "common double, known bigint",
        pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("symbols", pa.binary()),
                   ("rare", pa.list_(pa.binary())), ("common", pa.float64()),
                   ("known", pa.int64())]))


class Chain:
    """Tables of a hidden Markov chain: ``first`` (by state), ``move`` (from, to) and
    ``emit`` (symbol, state)."""

    def __init__(self, first: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.first, self.move, self.emit = first, move, emit

    @classmethod
    def start(cls, symbol_counts: np.ndarray) -> Chain:
        """States that mostly stay and differ slightly in what they emit."""
        noise = np.exp(0.5 * np.random.default_rng(0).standard_normal((len(symbol_counts), STATES)))
        return cls.of(np.ones(STATES), np.eye(STATES) * 9 + 1, symbol_counts[:, None] * noise)

    @classmethod
    def of(cls, first: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Chain:
        """From expected counts, smoothed."""
        first, move, emit = (x + SMOOTHING for x in (first, move, emit))
        return cls(first / first.sum(), move / move.sum(axis=1, keepdims=True),
                   emit / emit.sum(axis=0))

    def passes(self, texts: list[np.ndarray], learn: bool) -> tuple[np.ndarray, tuple | None]:
        """Natural log likelihood of each symbol array and, to ``learn``, the expected
        counts. All texts advance together, so the longest stand first."""
        length = np.array([len(t) for t in texts])
        order = np.argsort(-length, kind="stable")
        active = np.searchsorted(-length[order], -np.arange(length.max()), side="left")
        at = np.concatenate(([0], np.cumsum(active)))
        flat = np.concatenate([texts[i] for i in order])
        start = np.cumsum(length[order]) - length[order]
        symbols = np.concatenate([flat[start[:n] + t] for t, n in enumerate(active)])
        emit = self.emit[symbols]
        ahead, scale = np.empty_like(emit), np.empty(len(symbols))
        for t, n in enumerate(active):
            own = slice(at[t], at[t] + n)
            value = (ahead[at[t - 1]:at[t - 1] + n] @ self.move if t else self.first) * emit[own]
            scale[own] = value.sum(axis=1)
            ahead[own] = value / scale[own, None]
        logs, likelihood = np.log(scale), np.zeros(len(texts))
        for t, n in enumerate(active):
            likelihood[order[:n]] += logs[at[t]:at[t] + n]
        if not learn:
            return likelihood, None
        emit /= scale[:, None]
        move, behind = np.zeros_like(self.move), np.ones((active[-1], STATES))
        for t in range(len(active) - 1, -1, -1):
            own = slice(at[t], at[t] + active[t])
            if t:
                before = ahead[at[t - 1]:at[t - 1] + active[t]]
                value = emit[own] * behind
                move += before.T @ value
                longer = np.ones((active[t - 1], STATES))
                longer[:active[t]] = value @ self.move.T
            ahead[own] *= behind
            behind = longer if t else behind
        found = np.stack([np.bincount(symbols, ahead[:, k], SYMBOLS) for k in range(STATES)], axis=1)
        return likelihood, (ahead[:active[0]].sum(axis=0), move * self.move, found)


def _in_parts(column: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Symbol arrays of similar length together, with their rows."""
    texts = [np.frombuffer(x, "<u2") for x in column.to_pylist()]
    rows, total = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        rows.append(i)
        total += len(texts[i])
        if total >= TOKENS_AT_ONCE:
            yield rows, [texts[j] for j in rows]
            rows, total = [], 0
    if rows:
        yield rows, [texts[j] for j in rows]


def baum_welch(texts: DataFrame, rounds: int = ROUNDS) -> Chain:
    """Train a chain on the column ``symbols`` of all ``texts``."""
    def counts(run):
        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for _, part in _in_parts(batch.column(0)):
                    own = run(part)
                    total = own if total is None else total + own
            if total is not None:
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"cell": used, "n": total[used]})
        sums = texts.select("symbols").mapInArrow(apply, "cell bigint, n double") \
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        found = np.zeros(STATES + STATES * STATES + SYMBOLS * STATES)
        found[sums["cell"].to_numpy(np.int64)] = sums["n"]
        return found

    seen = counts(lambda part: np.bincount(np.concatenate(part), minlength=SYMBOLS).astype(float))
    chain = Chain.start(seen[:SYMBOLS])
    for _ in range(rounds):
        found = counts(lambda part, now=chain: np.concatenate(
            [x.ravel() for x in now.passes(part, learn=True)[1]]))
        first, move, emit = np.split(found, [STATES, STATES + STATES * STATES])
        chain = Chain.of(first, move.reshape(STATES, STATES), emit.reshape(SYMBOLS, STATES))
    return chain


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every
    row of ``docs``; only rows that are not ``held_out`` are learnt from. ``base_score`` is
    the log10 probability under single-word counts with one added, ``score`` under the
    chain."""
    training = docs.where(~held_out)
    counts = pin(word_counts(training.select(F.col(text).alias("text"))))
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()
    tokens, distinct = total + ends, distinct + (ends > 0)
    frequent = frequent_words(counts, SENT_WORDS)
    words = {w.encode(): i for i, (w, _) in enumerate(frequent)}

    # Each symbol's tokens and distinct words; the most frequent words are alone in theirs.
    own = [w for w, _ in frequent[:OWN_SYMBOLS]]
    number = F.lit(OWN_SYMBOLS) + F.pmod(F.crc32(F.expr("substring(cast(word as binary), -2)")),
                                         F.lit(ENDINGS))
    shared = np.zeros((2, SYMBOLS))
    for row in counts.groupBy(number.alias("symbol")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        shared[:, row.symbol] = row.n, row.v
    for word, (_, n) in zip(own, frequent, strict=False):
        shared[:, ending(word.encode())] -= n, 1
    spread = np.log10(shared.sum(axis=0) + 1.0)

    texts = pin(symbol_texts(docs.select(F.col(doc_id).cast("bigint"), held_out, text_bytes(text)),
                             words, np.array([n for _, n in frequent]))
                .withColumn("row", F.monotonically_increasing_id()))
    chain = baum_welch(texts.where("not held_out"), rounds)
    logs = np.log10(np.array([n for _, n in frequent[:OWN_SYMBOLS]]) + 1.0)
    spread[:len(logs)] = logs

    def likelihood(batch: pa.RecordBatch) -> dict:
        score, size = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for rows, part in _in_parts(batch.column(1)):
            # A word's share of its symbol is (n + 1) / spread; (n + 1) is added below.
            score[rows] = chain.passes(part, learn=False)[0] / math.log(10) - [
                spread[t].sum() for t in part]
            size[rows] = [len(t) for t in part]
        return {"row": batch.column(0), "score": score, "n_tokens": size}

    scored = map_columns(texts.select("row", "symbols"), likelihood,
                         "row bigint, score double, n_tokens bigint",
                         pa.schema([("row", pa.int64()), ("score", pa.float64()),
                                    ("n_tokens", pa.int64())]))
    rare = texts.select("row", F.explode("rare").alias("word")).select(
        "row", F.col("word").cast("string").alias("word"))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare"),
        F.count("n").alias("rare_known"))
    end = math.log10(ends + 1.0)
    return texts.select("row", "doc_id", "held_out", "common", "known").join(scored, "row").join(
        rare, "row", "left").na.fill(0, ["rare", "rare_known"]).select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.col("rare") + end
         - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("score") + F.col("common") + F.col("rare")).alias("score"))
