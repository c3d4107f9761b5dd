"""Align the tokens of two tokenizers, and count over the corpus which go together.

Both tokenizers cut the same bytes. Wherever a token of each ends, a group ends; all tokens of
one side in a group are linked to all of the other. How often two ids are linked, counted in
documents, tells how well the one stands for the other.

Counting never holds the corpus' pairs in memory:

1. Tasks encode texts in chunks. A chunk's pair-document records are sorted by pair and dealt by
   the first side's id (its last bits: the radix) into ``RADIX`` compressed runs.
2. The runs of ``MERGED_CHUNKS`` chunks go through a heap, which counts each pair's documents.
3. So do the counts of all these groups. Pairs are sorted by the first side's id, so its
   most frequent partner is known as soon as its pairs have passed.
4. Counts go back to the runs, and each run adds what its records contribute to its documents.

A pair that stands in every document is one entry per chunk, and then one per group of chunks,
so frequent tokens make no task larger. Only ``MERGED_CHUNKS`` runs, or one id's partners
once per group of chunks, meet in one task.

Null and empty texts, and those that a tokenizer does not give back byte for byte, have no tokens.
Repeated rows are documents of their own.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.session import scratch_path

RADIX = 32
MERGED_CHUNKS = 128
CHUNK_BYTES = 16 << 20
ENCODED_AT_ONCE = 1 << 20
IDS = 1 << 16
# A run's count shares a 64-bit number with its pair.
COUNT_BITS = 31
MOST_COUNTED = (1 << COUNT_BITS) - 1

# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
ENCODED = pa.schema([
    *((name, pa.int64()) for name in ("chunk", "place", "doc_id", *MEASURES)), ("groups_sha256", pa.string()),
    ("radix", pa.int64()), ("pairs", pa.binary()), ("records", pa.binary())])
COUNTS = pa.schema([("radix", pa.int64()), ("chunks", pa.int64()), ("ids", pa.int64()), ("counts", pa.binary())])
SHARES = pa.schema([("chunk", pa.int64()), ("shares", pa.binary())])
ALIGNED = pa.schema([*((name, pa.int64()) for name in ("doc_id", *MEASURES, "n_best", "count_sum")),
                     ("groups_sha256", pa.string())])
SQL_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {SQL_TYPES[field.type]}" for field in schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers, all first bytes before all second ones, which compresses well."""
    planes = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes.transpose(0, 2, 1)).data)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(columns, -1)


class Aligner:
    """Encodes texts with both tokenizers. Side A sees the text behind a space; side B
    adds that space itself."""

    def __init__(self, ranks_path: str, pieces_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{end}" for end in ",|;" for i in range(IDS)]

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray]:
        """``(n_a, n_b, n_groups, n_links, groups_sha256)`` of every text, and all records
        ``(text, pair, links)``, a pair being both ids in one number."""
        measures: list[tuple] = [(0, 0, 0, 0, "")] * len(texts)
        used, a_ids, b_ids = [], [], []
        for i, (text, b) in enumerate(zip(texts, self.b.encode(texts, num_threads=1), strict=True)):
            if text:
                a, data = self.a.encode_ordinary(" " + text), b" " + text.encode()
                if data == b"".join([self.a_bytes[t] for t in a]) == b"".join([self.b_bytes[t] for t in b]):
                    used.append(i)
                    a_ids.append(np.array(a))
                    b_ids.append(np.array(b))
        if not used:
            return measures, np.zeros((3, 0), np.int64)
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        # Texts stand behind each other on both sides, so they end together.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_in, b_in = np.bincount(a_group), np.bincount(b_group)
        a_tokens, b_tokens = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        last_group = a_group[np.cumsum(a_tokens) - 1]
        groups = np.diff(last_group, prepend=-1)
        links = np.add.reduceat(a_in * b_in, last_group - groups + 1)

        # Groups in order, side A first, every id followed by the sign behind it.
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group]] = a + IDS * np.isin(a_ends, ends)
        signs[np.arange(len(b)) + np.cumsum(a_in)[b_group]] = b + 2 * IDS * np.isin(b_ends, ends)
        names, start = [self.names[s] for s in signs.tolist()], 0
        for i, *counts in zip(used, *(x.tolist() for x in (a_tokens, b_tokens, groups, links)), strict=True):
            stop = start + counts[0] + counts[1]
            measures[i] = (*counts, hashlib.sha256("".join(names[start:stop])[:-1].encode()).hexdigest())
            start = stop

        # Equal ids within a group are linked at once.
        a_own, a_times = np.unique(a_group * IDS + a, return_counts=True)
        b_own, b_times = np.unique(b_group * IDS + b, return_counts=True)
        b_first = np.searchsorted(b_own, np.arange(len(ends) + 1) * IDS)
        partners = np.diff(b_first)[a_own // IDS]
        left = np.repeat(np.arange(len(a_own)), partners)
        right = np.arange(len(left)) + np.repeat(b_first[a_own // IDS] - np.cumsum(partners) + partners, partners)
        text = np.searchsorted(last_group, a_own[left] // IDS)
        key = text << 32 | (a_own[left] % IDS) << 16 | b_own[right] % IDS
        order = np.argsort(key, kind="stable")
        key, times = key[order], (a_times[left] * b_times[right])[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        return measures, np.stack([np.array(used)[key[first] >> 32], key[first] & 0xFFFFFFFF,
                                   np.add.reduceat(times, first)])


@cache
def aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """One for the life of a Python worker."""
    return Aligner(ranks_path, pieces_path)


def _runs(records: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A chunk's records as runs: ``(radix, pairs with their number of documents, records)``."""
    place, pair, times = records
    radix = (pair >> 16) % RADIX
    order = np.lexsort((place, pair, radix))
    place, pair, times, radix = (x[order] for x in (place, pair, times, radix))
    bounds = np.searchsorted(radix, np.arange(RADIX + 1))
    for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a < b:
            pairs, documents = np.unique(pair[a:b], return_counts=True)
            yield number, _pack(pairs, documents), _pack(place[a:b], times[a:b])


def encode_documents(docs: DataFrame, ranks_path: str, pieces_path: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """A row for every document, and one for every run (those have a ``radix``)."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, chunk = aligner(ranks_path, pieces_path), TaskContext.get().partitionId() << 32
        records, place, size = [], 0, 0
        blank = [None] * 3

        def finish() -> pa.RecordBatch:
            return _rows([(chunk, *[None] * 7, *run) for run in _runs(np.concatenate(records, axis=1))], ENCODED)

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            bytes_before = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(bytes_before // ENCODED_AT_ONCE)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                measures, found = own.align([t or "" for t in texts[a:b].to_pylist()])
                found[0] += place
                records.append(found)
                yield _rows([(chunk, place + i, doc, *m, *blank) for i, (doc, m) in enumerate(
                    zip(ids[a:b], measures, strict=True))], ENCODED)
                place += b - a
                size += int(bytes_before[b - 1] - (bytes_before[a - 1] if a else 0)) if b > a else 0
                if size > CHUNK_BYTES:
                    yield finish()
                    records, place, size, chunk = [], 0, 0, chunk + 1
        if records:
            yield finish()

    return docs.select(F.col(f"`{doc_id}`").cast("bigint"), F.col(f"`{text}`").cast("string")).mapInArrow(
        encode, _sql(ENCODED))


def heap_merge(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of sorted runs (rows: pairs, documents), and their documents in all."""
    pairs, counts, last = [], [], -1
    for entry in heapq.merge(*((run[0] << COUNT_BITS | run[1]).tolist() for run in runs)):
        pair = entry >> COUNT_BITS
        if pair == last:
            counts[-1] += entry & MOST_COUNTED
        else:
            pairs.append(pair)
            counts.append(entry & MOST_COUNTED)
            last = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """For every document ``doc_id``, its tokens on both sides (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, the links whose ids go together in most documents for side A's id (``n_best``),
    the links' document counts in all (``count_sum``) and a digest of the groups."""
    path = scratch_path(docs.sparkSession, "aligned")
    encode_documents(docs, ranks_path, pieces_path, doc_id, text).write.parquet(path)
    encoded = docs.sparkSession.read.parquet(path)
    merged = 1 + encoded.agg(F.count_distinct("chunk")).first()[0] // MERGED_CHUNKS
    parts = min(RADIX * merged, IDS)
    runs = encoded.where("radix is not null").select(
        "chunk", "radix", F.pmod(F.xxhash64("chunk"), F.lit(merged)).alias("chunks"), "pairs", "records")

    def count_chunks(key: tuple, group: pa.Table) -> pa.Table:
        pairs, counts = heap_merge([_unpack(run, 2) for run in group["pairs"].to_pylist()])
        ids = (pairs >> 16) % parts
        return pa.Table.from_batches([_rows(
            [(key[0].as_py(), key[1].as_py(), i, _pack(pairs[ids == i], counts[ids == i]))
             for i in np.unique(ids).tolist()], COUNTS)])

    def count_all(group: pa.Table) -> pa.Table:
        each = [_unpack(run, 2) for run in group["counts"].to_pylist()]
        pairs, counts = heap_merge(each)
        # All pairs of one side A id are neighbours.
        first = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
        at = [np.searchsorted(pairs, own) for own, _ in each]
        return pa.Table.from_batches([_rows(
            [(radix, chunks, ids, _pack(own[0], counts[i], counts[i] == most[i])) for radix, chunks, ids, own, i in zip(
                *(group[c].to_pylist() for c in ("radix", "chunks", "ids")), each, at, strict=True)], COUNTS)])

    def contribute(group: pa.Table, counted: pa.Table) -> pa.Table:
        known = np.concatenate([_unpack(c, 3) for c in counted["counts"].to_pylist()], axis=1)
        known = known[:, np.argsort(known[0])]
        rows = []
        for chunk, pairs, records in zip(*(group[c].to_pylist() for c in ("chunk", "pairs", "records")), strict=True):
            (pair, documents), (place, times) = _unpack(pairs, 2), _unpack(records, 2)
            _, count, best = np.repeat(known[:, np.searchsorted(known[0], pair)], documents, axis=1)
            shares = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(shares[0], place, times * best)
            np.add.at(shares[1], place, times * count)
            rows.append((chunk, _pack(*shares)))
        return pa.Table.from_batches([_rows(rows, SHARES)])

    def add_up(own: pa.Table, shares: pa.Table) -> pa.Table:
        total = np.zeros((2, own.num_rows), np.int64)
        for each in map(lambda data: _unpack(data, 2), shares["shares"].to_pylist()):
            total[:, :each.shape[1]] += each
        place = own["place"].to_numpy()
        for name, values in zip(("n_best", "count_sum"), total[:, place], strict=True):
            own = own.append_column(name, pa.array(values))
        return own.select(ALIGNED.names)

    counts = (runs.select("radix", "chunks", "pairs").groupBy("radix", "chunks").applyInArrow(count_chunks, _sql(COUNTS))
              .groupBy("ids").applyInArrow(count_all, _sql(COUNTS)))
    shares = runs.groupBy("radix", "chunks").cogroup(counts.groupBy("radix", "chunks")).applyInArrow(
        contribute, _sql(SHARES))
    documents = encoded.where("radix is null").select("chunk", "place", "doc_id", *MEASURES, "groups_sha256")
    return documents.groupBy("chunk").cogroup(shares.groupBy("chunk")).applyInArrow(add_up, _sql(ALIGNED))
