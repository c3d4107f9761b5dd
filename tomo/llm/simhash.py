"""Near-duplicate groups by SimHash fingerprints and a trie self-join.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Texts are linked when their fingerprints differ in
at most ``MAX_BITS`` bits, and groups are the connected components of the links.

The distinct fingerprints form a binary trie, one level per bit. The join walks pairs of
its nodes from the top, adds up the bits in which they differ and drops a pair as soon as
that exceeds its budget. At the root every pair would be alive, so the walk starts
further down: the 64 bits are cut into ``MAX_BITS + 1`` blocks read as a ring. For any
linked pair there is a block to start from such that the first ``k`` blocks hold at most
``k - 1`` differing bits, for every ``k``. So the trie is built once per starting block,
its first block must agree (which splits the work into many independent subtries), and
the budget grows by one bit per block. No link is lost.

Each subtrie's links are reduced to groups where they are found: a fingerprint is sent on
at most once per starting block, with its group's least fingerprint, and never as pairs. Pairs
of nodes whose leaves are all in one group already are not walked further.

Null and empty texts have fingerprint zero and are linked like any other. Texts with
fewer words than a shingle hash their whole word sequence. Rows with the same id count as
one document, whose fingerprints are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns, text_bytes
from tomo.operators.components import connected_components
from tomo.session import pin

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Node pairs walked at once; more are put off, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20
# Up to so many ids to drop are sent to the documents; beyond, documents are joined to them.
MAX_SENT_IDS = 2_000_000


def fingerprint(data: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text given as UTF-8 bytes."""
    words = data.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(text[a:b], SEED) for a, b in zip(
        starts[:n].tolist(), ends[-n:].tolist(), strict=True)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        part = values[i:i + 4096]
        votes += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""
    def rows(batch: pa.RecordBatch) -> dict:
        bits = np.array([fingerprint(x, width) for x in batch.column(1).to_pylist()], np.uint64)
        return {"doc_id": batch.column(0), "bits": bits.view(np.int64)}
    return map_columns(docs.select(F.col(doc_id).cast("bigint"), text_bytes(text)), rows,
                       "doc_id bigint, bits bigint",
                       pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())]))


def block_starts(max_bits: int) -> list[int]:
    """Where the ring's blocks begin, with 64 as the last."""
    return [64 * i // (max_bits + 1) for i in range(max_bits + 2)]


class Groups:
    """Groups of the numbers below ``n``, each named by its least member."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put ``a[i]`` and ``b[i]`` into one group, for every ``i``."""
        while len(a):
            left, right = self.of[a], self.of[b]
            apart = left != right
            a, b = a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
            while not np.array_equal(up := self.of[self.of], self.of):
                self.of = up


def trie_groups(keys: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct 64-bit ``keys``, read from their starting block on, the least
    index in each key's group. Keys link within the growing budget of bits."""
    cuts = block_starts(max_bits)
    groups = Groups(len(keys))
    # First leaf of every node, level by level; a node is a distinct prefix.
    first = []
    for depth in range(65):
        prefix = keys >> np.uint64(64 - depth) if depth else np.zeros_like(keys)
        first.append(np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1]))))
    top = first[cuts[1]]
    for budget in range(1, max_bits + 1):
        # Close pairs first: what they join need not be walked again with more bits.
        pending = [(cuts[1], np.arange(len(top)), np.arange(len(top)), np.zeros(len(top), np.int8))]
        while pending:
            depth, a, b, off = pending.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                pending += [(depth, a[half:], b[half:], off[half:])]
                a, b, off = a[:half], b[:half], off[:half]
            if depth == 64:
                groups.join(a[a != b], b[a != b])
                continue
            nodes = first[depth]
            ends = np.append(nodes[1:], len(keys))
            least = np.minimum.reduceat(groups.of, nodes)
            most = np.maximum.reduceat(groups.of, nodes)
            open_ = ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
            a, b, off = a[open_], b[open_], off[open_]
            below = first[depth + 1]
            low = np.searchsorted(below, nodes)
            high = np.searchsorted(below, ends) - 1
            one = (keys[nodes] >> np.uint64(63 - depth)) & np.uint64(1) == 1
            allowed = min(budget, next(i for i, c in enumerate(cuts) if depth < c) - 1)
            parts = []
            for bit_a in (0, 1):
                for bit_b in (0, 1):
                    # A node with one child has it under the bit of its first leaf.
                    has = ((low != high) | (one == bit_a))[a] & ((low != high) | (one == bit_b))[b]
                    more = off + (bit_a != bit_b)
                    has &= more <= allowed
                    if bit_a > bit_b:
                        has &= a != b
                    parts.append(((high if bit_a else low)[a[has]], (high if bit_b else low)[b[has]],
                                  more[has]))
            a, b, off = (np.concatenate(x) for x in zip(*parts, strict=True))
            if len(a):
                pending.append((depth + 1, a, b, off))
    return groups.of


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(bits, hub)``: fingerprints that share a hub are in one group. Only those with a
    link appear."""
    starts = block_starts(max_bits)[:-1]

    def turned(start: int):
        return F.shiftleft("bits", start).bitwiseOR(
            F.shiftrightunsigned("bits", 64 - start)) if start else F.col("bits")

    width = 64 - block_starts(max_bits)[1]
    dealt = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), turned(s).alias("key"))
        for i, s in enumerate(starts)])).alias("t")).select(
        "t.turn", "t.key", F.shiftrightunsigned("t.key", width).alias("prefix"))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task holds whole subtries; each start of the ring is walked by itself.
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        turns = table["turn"].to_numpy()
        keys = table["key"].to_numpy().view(np.uint64)
        for turn in np.unique(turns):
            own = np.sort(keys[turns == turn])
            group = trie_groups(own, max_bits)
            size = np.bincount(group, minlength=len(own))[group]
            linked = size > 1
            start = np.uint64(starts[turn])
            bits, hub = (((x >> start) | (x << (np.uint64(64) - start)) if start else x).view(np.int64)
                         for x in (own[linked], own[group[linked]]))
            yield pa.RecordBatch.from_pydict(
                {"bits": bits, "hub": [f"{turn}:{h}" for h in hub.tolist()]},
                schema=pa.schema([("bits", pa.int64()), ("hub", pa.string())]))

    return dealt.repartition("turn", "prefix").mapInArrow(walk, "bits bigint, hub string")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``: the fingerprint in
    hexadecimal and the least id of the row's group (null if it has no id at all)."""
    prints = pin(fingerprints(docs, doc_id, text, width))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"),
                                          F.max("doc_id").alias("most"))
    links = linked_fingerprints(distinct.select("bits"), max_bits)
    repeated = prints.where("doc_id is not null").groupBy("doc_id").agg(
        F.collect_set("bits").alias("all")).where("size(all) > 1").select(
        F.explode("all").alias("bits"), F.concat(F.lit("id:"), "doc_id").alias("hub"))
    links = pin(links.unionByName(repeated))
    groups = connected_components(links.select("bits"), links, member="bits", hub="hub")
    named = groups.join(distinct, "bits").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(named, "component").select("bits", "component_id")
    least = distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(least, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, with the least id of each near-duplicate group. Of
    rows that share an id one stays, as of equal rows without an id."""
    groups = near_duplicate_groups(docs, doc_id, text, width, max_bits)
    ids = pin(groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_id") > F.col("component_id")).alias("later"))
        .where("later or rows > 1"))
    later, repeated = (ids.where(c).select(F.col("doc_id").alias(doc_id))
                       for c in ("later", "not later"))
    if ids.count() <= MAX_SENT_IDS:
        later, repeated = F.broadcast(later), F.broadcast(repeated)
    first = docs.where(F.col(doc_id).isNotNull()).join(later, doc_id, "left_anti")
    return first.join(repeated, doc_id, "left_anti").unionByName(
        first.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id])).unionByName(
        docs.where(F.col(doc_id).isNull()).dropDuplicates()).select(docs.columns)
