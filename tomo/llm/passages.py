"""Remove passages that stand in an earlier document already, byte for byte.

A byte goes if any ``WIDTH``-byte string over it also starts in a document with a smaller
id. Sorting the suffixes of all texts would move every byte many times, so only places that
can match travel:

1. Documents are dealt into blocks of some megabytes. In each ``WIDTH``-byte window, the
   ``GRAM``-byte string with the least hash is its anchor. Equal windows have equal anchors,
   and neighbouring windows mostly share one, which makes a *run*: one key for a dozen bytes.
2. Blocks send their distinct anchor keys with a check of the run's bytes; keys that only one
   block has are done with.
3. Where all blocks have the same run for a key, as inside a shared passage, a hash of the run and
   its least document id settle it. Blocks send the text of the other runs with a shared key, each
   distinct one once. Their suffixes are sorted by bucket-pointer
   refinement: buckets of equal 8-byte strings are refined by sorting on the buckets of the
   places 8 bytes later, those again on the new buckets 16 bytes later, and so on up to
   ``WIDTH``. Windows in one bucket are equal, and the least document id among them is known.
   A key may come with a different run in every document that has a passage. Of keys with over
   ``COMMON_RUNS`` runs each distinct window is sent instead, as a hash. They are dealt out
   by that hash, and no task gets all runs of such a key.
4. Blocks learn which windows stand in an earlier document, and cut.

Matches within a block, however many copies it holds, are settled there, so a text or
passage that a third of all documents share costs one entry per block and distinct run or
window.

Texts are UTF-8 bytes; null ones are empty. A null id counts as larger than any other; rows
with equal ids do not take from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 50
# Long enough to be rare by chance, and more than half a window, so that two cover it.
GRAM = 32
# Windows of one run, which also bounds runs in repetitive text.
LONGEST_RUN = 32
BLOCK_BYTES = 7 << 20
PLACES_AT_ONCE = 1 << 19
COMMON_RUNS = 10_000
NO_ID = np.iinfo(np.int64).max
ANSWER = np.dtype([("run", "<u8"), ("first", "u1"), ("end", "u1"), ("doc", "<i8")])
RUN = np.dtype([("run", "<u8"), ("doc", "<i8")])
WINDOW = np.dtype([("window", "<u8"), ("least", "<i8"), ("most", "<i8")])
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the parts, element by element."""
    mixed = np.zeros(1, np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * FACTORS[0]
        mixed ^= mixed >> np.uint64(29)
    mixed = mixed * FACTORS[1]
    return mixed ^ (mixed >> np.uint64(32))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every place as one number."""
    return np.lib.stride_tricks.as_strided(
        data, (len(data) - 7, 8), (1, 1)).copy().view("<u8").ravel()


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts behind each other, one byte apart, and where each starts (and one would
    follow)."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer(b"\n".join([*texts, bytes(WIDTH + 8)]), np.uint8), starts


def _grams(data: np.ndarray) -> np.ndarray:
    eights = _eights(data)
    return _mix(eights[:-24], eights[8:-16], eights[16:-8], eights[24:])


def _windows(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """A hash of the ``WIDTH`` bytes at every place from ``start`` to ``stop``."""
    grams, n = _grams(data[start:stop + WIDTH + 8]), stop - start
    return _mix(grams[:n], grams[WIDTH - GRAM:WIDTH - GRAM + n])


def _content(grams: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each run: its first and last window cover it."""
    last, step = first + length - 1, WIDTH - GRAM
    return _mix(grams[first], grams[first + step], grams[last], grams[last + step], length.astype(np.uint64))


def describe_runs(texts: list[bytes], length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, content)`` of runs given by their bytes and numbers of windows."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for i in range(0, len(texts), 20_000):
        data, starts = join_texts(texts[i:i + 20_000])
        grams, first = _grams(data), starts[:-1]
        least = grams[first]
        for step in range(1, WIDTH - GRAM + 1):
            least = np.minimum(least, grams[first + step])
        found.append((least * FACTORS[2], _content(grams, first, length[i:i + 20_000])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(place, length, key, content)`` of every run of windows with one anchor. ``content`` is
    a hash of all its bytes, ``length`` its number of windows."""
    inside = np.ones(len(data), bool)
    for start, end in zip(starts[:-1].tolist(), (starts[1:] - 1).tolist(), strict=True):
        inside[max(start, end - WIDTH + 1):end + 1] = False
    inside[starts[-1]:] = False
    found = []
    for a in range(0, int(starts[-1]), PLACES_AT_ONCE):
        b = min(a + PLACES_AT_ONCE, int(starts[-1]))
        grams = _grams(data[a:b + WIDTH + 8])
        least, width = grams, 1
        while 2 * width <= WIDTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = WIDTH - GRAM + 1 - width
        least = np.minimum(least[:-rest], least[rest:])[:b - a] if rest else least[:b - a]
        own = inside[a:b]
        new = own.copy()
        new[1:] &= ~own[:-1] | (least[1:] != least[:-1])
        first = np.flatnonzero(new)
        stop = np.flatnonzero(own & ~np.append(own[1:] & ~new[1:], False)) + 1
        parts = -(-(stop - first) // LONGEST_RUN)
        if parts.size and parts.max() > 1:
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, stop = np.repeat(first, parts) + number * LONGEST_RUN, np.repeat(stop, parts)
            stop = np.minimum(stop, first + LONGEST_RUN)
        found.append((first + a, stop - first, least[first] * FACTORS[2],
                      _content(grams, first, stop - first)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def window_buckets(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for the ``WIDTH`` bytes at each of ``places``, equal for equal bytes, by
    bucket-pointer refinement."""
    bucket, width = np.unique(_eights(data), return_inverse=True)[1], 8
    while 2 * width <= WIDTH:
        # Sort on the buckets of this and a later place; the result is the next step's.
        pair = bucket[:-width].astype(np.uint64) << np.uint64(32) | bucket[width:].astype(np.uint64)
        bucket, width = np.unique(pair, return_inverse=True)[1], 2 * width
    later = bucket[places + WIDTH - width].astype(np.uint64)
    return np.unique(bucket[places].astype(np.uint64) << np.uint64(32) | later, return_inverse=True)[1]


def _least(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The least document of each row's group, groups being numbered from 0."""
    least = np.full(groups.max(initial=-1) + 1, NO_ID)
    np.minimum.at(least, groups, docs)
    return least[groups]


def _send(records: np.ndarray) -> bytes:
    """Records byte by byte: the high bytes of most numbers are zero, and together compress well."""
    return np.ascontiguousarray(records.view(np.uint8).reshape(-1, records.dtype.itemsize).T).tobytes()


def _receive(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


KEY_BITS = np.uint64(40)
KEY = np.uint64((1 << 32) - 1)
# Says that a block has one run for a key; the bits below check its bytes. Else they count runs.
ONE_RUN = np.uint64(1 << 23)


def _pack(keys: np.ndarray, size: int = 5) -> bytes:
    """The low bytes of sorted keys, byte by byte, which compresses well."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _unpack(data: bytes, size: int = 5) -> np.ndarray:
    keys = np.zeros((len(data) // size, 8), np.uint8)
    keys[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return keys.view("<u8").ravel()


def _spread(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, how often each occurs, and its least and greatest value."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, first, values, values
    return (keys[first], np.diff(np.append(first, len(keys))), np.minimum.reduceat(values, first),
            np.maximum.reduceat(values, first))


class Block:
    """The documents of one block and their runs."""

    def __init__(self, table: pa.Table, doc_id: str, text: str) -> None:
        self.texts = [x or b"" for x in table[text].cast(pa.binary()).to_pylist()]
        self.ids = table[doc_id].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.data, self.starts = join_texts(self.texts)
        self.place, self.length, self.key, self.content = find_runs(self.data, self.starts)
        self.doc = self.ids[np.searchsorted(self.starts, self.place, side="right") - 1] \
            if len(self.ids) else np.zeros(0, np.int64)

    def split_keys(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Each run's bucket and the five bytes that stand for its key there."""
        return ((self.key >> KEY_BITS) % np.uint64(buckets)).astype(np.int64), self.key & KEY

    def windows_of(self, runs: np.ndarray) -> np.ndarray:
        """The distinct windows of the chosen runs, with their least and greatest document."""
        found = [np.zeros(0, WINDOW)]
        for a in range(0, int(self.starts[-1]), PLACES_AT_ONCE):
            own = runs[(self.place[runs] >= a) & (self.place[runs] < a + PLACES_AT_ONCE)]
            if len(own):
                size = self.length[own]
                at = np.repeat(self.place[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
                doc = np.repeat(self.doc[own], size)
                found.append(np.rec.fromarrays(
                    [_windows(self.data, a, int(at.max()) + 1)[at - a], doc, doc], dtype=WINDOW))
        return _merge(np.concatenate(found))

    def places_of(self, said: np.ndarray) -> np.ndarray:
        """The places of windows that an earlier document has, by ``said`` (sorted)."""
        found = [np.zeros(0, np.int64)]
        # Most places are ruled out by a few bits of their hash.
        bits = np.uint64((1 << 22) - 1)
        possible = np.zeros(1 << 22, bool)
        possible[said["window"] & bits] = True
        for a in range(0, int(self.starts[-1]) if len(said) else 0, PLACES_AT_ONCE):
            own = _windows(self.data, a, min(a + PLACES_AT_ONCE, int(self.starts[-1])))
            at = np.flatnonzero(possible[own & bits])
            row = np.minimum(np.searchsorted(said["window"], own[at]), len(said) - 1)
            same = said["window"][row] == own[at]
            at, row = at[same], row[same]
            text = np.searchsorted(self.starts, at + a, side="right") - 1
            gone = (said["least"][row] < self.ids[text]) & (at + a + WIDTH < self.starts[text + 1])
            found.append(at[gone] + a)
        return np.concatenate(found)


def _merge(windows: np.ndarray) -> np.ndarray:
    """One row for each window, sorted, with its least and greatest document."""
    windows = windows[np.argsort(windows["window"], kind="stable")]
    if not len(windows):
        return windows
    first = np.flatnonzero(np.append(True, windows["window"][1:] != windows["window"][:-1]))
    return np.rec.fromarrays([windows["window"][first], np.minimum.reduceat(windows["least"], first),
                              np.maximum.reduceat(windows["most"], first)], dtype=WINDOW)


def _bytes_rows(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [*zip(*rows, strict=True)] or [()] * len(names)
    return pa.table({n: pa.array(c, pa.binary() if n in BINARY else pa.int64())
                     for n, c in zip(names, columns, strict=True)})


BINARY = ("keys", "common", "same", "texts", "lengths", "docs", "runs", "answers", "windows", "gone")

ANSWERS = ("block", "answers", "windows", "gone")


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                as_text: bool = False) -> DataFrame:
    """``docs`` with all columns and ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes). With ``as_text``, ``kept`` is text, and nothing stays of
    characters that a cut goes through."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).head()[0]
    blocks = buckets = 1 + size // BLOCK_BYTES
    common_runs = COMMON_RUNS
    dealt = docs.withColumn("block_", F.pmod(
        F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(blocks)))

    def anchor_keys(group: pa.Table) -> pa.Table:
        block = Block(group, doc_id, text)
        number = group["block_"][0].as_py()
        bucket, low = block.split_keys(buckets)
        content, first = np.unique(block.content, return_index=True)
        both, runs, least, _ = _spread((bucket.astype(np.uint64) << KEY_BITS | low)[first], content)
        check = np.where(runs == 1, least >> np.uint64(41) | ONE_RUN, np.minimum(runs, int(ONE_RUN) - 1).astype(np.uint64))
        bucket, low = (both >> KEY_BITS).astype(np.int64), both & KEY | check << KEY_BITS
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        return _bytes_rows([(int(b[0]), number, _pack(k, 8)) for b, k in zip(
            np.split(bucket, cuts), np.split(low, cuts), strict=True) if len(b)],
            ("bucket", "block", "keys"))

    def shared_keys(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        each = [_unpack(x, 8) for x in group["keys"].to_pylist()]
        every = np.concatenate(each)
        check = every >> KEY_BITS
        key, times, least, most = _spread(every & KEY, check)
        alike = (least == most) & (least >= ONE_RUN)
        runs = np.bincount(np.searchsorted(key, every & KEY), np.where(check < ONE_RUN, check, 1), len(key))
        shared = times > 1
        kinds = (key[shared & ~alike], key[shared & ~alike & (runs > common_runs)], key[shared & alike])
        rows = []
        for block, keys in zip(group["block"].to_pylist(), each, strict=True):
            own = [np.intersect1d(keys & KEY, kind, assume_unique=True) for kind in kinds]
            if len(own[0]) or len(own[2]):
                rows.append((block, bucket, *map(_pack, own)))
        return _bytes_rows(rows, ("block", "bucket", "keys", "common", "same"))

    def run_texts(group: pa.Table, shared: pa.Table) -> pa.Table:
        names = ("bucket", "block", "texts", "lengths", "docs", "runs", "windows")
        if not group.num_rows:
            return _bytes_rows([], names)
        block = Block(group, doc_id, text)
        bucket, low = block.split_keys(buckets)
        both = bucket.astype(np.uint64) << KEY_BITS | low
        known, common, alike = ([np.uint64(b) << KEY_BITS | _unpack(k) for b, k in zip(
            shared["bucket"].to_pylist(), shared[c].to_pylist(), strict=True)] for c in ("keys", "common", "same"))
        often = np.isin(both, np.concatenate([np.zeros(0, np.uint64), *common]))
        # One of each content, with its least document; then those whose key others have.
        content, first, same = np.unique(block.content, return_index=True, return_inverse=True)
        least = np.full(len(content), NO_ID)
        np.minimum.at(least, same, block.doc)
        data, number = block.data.tobytes(), group["block_"][0].as_py()
        settled = np.isin(both[first], np.concatenate([np.zeros(0, np.uint64), *alike]))
        runs, to = np.rec.fromarrays([content[settled], least[settled]], dtype=RUN), bucket[first[settled]]
        order = np.argsort(to, kind="stable")
        rows = [(int(to[part[0]]), number, b"", b"", b"", _send(runs[part]), b"") for part in np.split(
            order, np.flatnonzero(np.diff(to[order])) + 1) if len(part)]
        keys, times = np.unique(both[first], return_counts=True)
        wanted = np.isin(both[first], np.concatenate([keys[times > 1], *known])) & ~often[first]
        first, least = first[wanted], least[wanted]
        order = np.argsort(bucket[first], kind="stable")
        first, least = first[order], least[order]
        for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(bucket[first])) + 1):
            if len(part):
                own = first[part]
                ends = block.place[own] + block.length[own] + WIDTH - 1
                rows.append((int(bucket[own[0]]), number, b"".join([data[a:b] for a, b in zip(
                    block.place[own].tolist(), ends.tolist(), strict=True)]),
                    block.length[own].astype(np.uint8).tobytes(), least[part].tobytes(), b"", b""))
        # Buckets of windows have negative numbers.
        windows = block.windows_of(np.flatnonzero(often))
        to = (windows["window"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        rows += [(-1 - int(to[part[0]]), number, b"", b"", b"", b"", _send(windows[part])) for part in np.split(
            order, np.flatnonzero(np.diff(to[order])) + 1) if len(part)]
        return _bytes_rows(rows, names)

    def common_windows(group: pa.Table) -> pa.Table:
        each = [_receive(x, WINDOW) for x in group["windows"].to_pylist()]
        every = _merge(np.concatenate(each))
        rows = []
        for block, own in zip(group["block"].to_pylist(), each, strict=True):
            said = every[np.searchsorted(every["window"], own["window"])]
            rows.append((block, b"", _send(said[said["least"] < own["most"]]), b""))
        return _bytes_rows(rows, ANSWERS)

    def earlier_runs(group: pa.Table) -> list[tuple]:
        """For each block its runs that an earlier document in another has."""
        each = [_receive(x, RUN) for x in group["runs"].to_pylist()]
        run, _, least, _ = _spread(*(np.concatenate([x[c] for x in each]) for c in ("run", "doc")))
        return [(block, b"", b"", own["run"][least[np.searchsorted(run, own["run"])] < own["doc"]].tobytes())
                for block, own in zip(group["block"].to_pylist(), each, strict=True) if len(own)]

    def earlier_windows(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            return common_windows(group)
        settled, group = earlier_runs(group), group.filter(pa.array(map(bool, group["lengths"].to_pylist())))
        if not group.num_rows:
            return _bytes_rows(settled, ANSWERS)
        texts, docs_of, block_of, length_of = [], [], [], []
        for block, data, lengths, own in zip(*(group[c].to_pylist() for c in (
                "block", "texts", "lengths", "docs")), strict=True):
            length_of.append(np.frombuffer(lengths, np.uint8).astype(np.int64))
            ends = np.cumsum(length_of[-1] + WIDTH - 1).tolist()
            texts += [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            docs_of.append(np.frombuffer(own, np.int64))
            block_of.append(np.full(len(ends), block))
        doc, block = np.concatenate(docs_of), np.concatenate(block_of)
        length = np.concatenate(length_of)
        key, content = describe_runs(texts, length)
        same = np.unique(content, return_inverse=True)[1]
        least = _least(same, doc)
        found = [np.rec.fromarrays([content, np.zeros_like(length), length, least], dtype=ANSWER)]
        blocks = [block]
        better = [least < doc]
        # Runs with one key and different contents may share some of their windows.
        one = np.unique(same, return_index=True)[1]
        keys, times = np.unique(key[one], return_counts=True)
        mixed = np.flatnonzero(np.isin(key, keys[times > 1]))
        if len(mixed):
            data, starts = join_texts([texts[i] for i in mixed.tolist()])
            size = length[mixed]
            run = np.repeat(np.arange(len(mixed)), size)
            window = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
            first = _least(window_buckets(data, starts[run] + window), doc[mixed][run])
            new = np.concatenate(([True], (run[1:] != run[:-1]) | (first[1:] != first[:-1])))
            at = np.flatnonzero(new)
            stop = window[np.append(at[1:], len(run)) - 1] + 1
            found.append(np.rec.fromarrays([content[mixed][run[at]], window[at], stop, first[at]],
                                           dtype=ANSWER))
            blocks.append(block[mixed][run[at]])
            better.append(first[at] < least[mixed][run[at]])
        answers, to, use = map(np.concatenate, (found, blocks, better))
        answers, to = answers[use], to[use]
        order = np.argsort(to, kind="stable")
        return _bytes_rows(settled + [(int(to[part[0]]), _send(answers[part]), b"", b"") for part in np.split(
            order, np.flatnonzero(np.diff(to[order])) + 1) if len(part)], ANSWERS)

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        if group.num_rows:
            block = Block(group, doc_id, text)
            same = np.unique(block.content, return_inverse=True)[1]
            earlier = np.frombuffer(b"".join(answers["gone"].to_pylist()), np.uint64)
            gone = (_least(same, block.doc) < block.doc) | np.isin(block.content, earlier)
            first, end = [block.place[gone]], [(block.place + block.length)[gone]]
            said = np.concatenate([_receive(x, ANSWER) for x in [b"", *answers["answers"].to_pylist()]])
            order = np.argsort(block.content, kind="stable")
            ranked = block.content[order]
            low, high = (np.searchsorted(ranked, said["run"], side=s) for s in ("left", "right"))
            row = np.repeat(np.arange(len(said)), high - low)
            run = order[np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            use = said["doc"][row] < block.doc[run]
            first.append((block.place[run] + said["first"][row])[use])
            end.append((block.place[run] + said["end"][row])[use])
            places = block.places_of(_merge(np.concatenate(
                [_receive(x, WINDOW) for x in [b"", *answers["windows"].to_pylist()]])))
            first.append(places)
            end.append(places + 1)
            first, end = np.concatenate(first), np.concatenate(end) + WIDTH - 1
            order = np.argsort(first, kind="stable")
            first, end = first[order], np.maximum.accumulate(end[order]) if len(end) else end
            new = np.flatnonzero(np.concatenate(([True], first[1:] > end[:-1]))[:len(first)])
            first, end = first[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
        kept, removed, spans = [], [], []
        for i, own in enumerate(block.texts if group.num_rows else ()):
            start = block.starts[i]
            a, b = np.searchsorted(first, [start, block.starts[i + 1]])
            cuts, ends = (first[a:b] - start).tolist(), (end[a:b] - start).tolist()
            kept.append(b"".join([own[x:y] for x, y in zip([0, *ends], [*cuts, len(own)], strict=True)]))
            removed.append(len(own) - len(kept[-1]))
            spans.append(len(cuts))
        result = group.drop_columns("block_") if "block_" in group.column_names else group
        sizes = [len(t) for t in block.texts] if group.num_rows else []
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        for name, values, kind in (("kept", kept, pa.string() if as_text else pa.binary()), ("n_bytes", sizes, pa.int64()),
                                   ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
            result = result.append_column(name, pa.array(values, kind))
        return result

    by_block = dealt.groupBy("block_")
    keys = by_block.applyInArrow(anchor_keys, "bucket bigint, block bigint, keys binary")
    shared = keys.groupBy("bucket").applyInArrow(shared_keys, "block bigint, bucket bigint, keys binary, common binary, same binary")
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        run_texts, "bucket bigint, block bigint, texts binary, lengths binary, docs binary, "
        "runs binary, windows binary")
    answers = runs.groupBy("bucket").applyInArrow(earlier_windows, "block bigint, answers binary, windows binary, gone binary")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"{fields}, kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all columns, the text without its repeated passages; null texts stay null."""
    names = {c: c if c in (doc_id, text) else f"other_{i}" for i, c in enumerate(docs.columns)}
    parts = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    kept = F.when(F.col(text).isNotNull(), F.col("kept"))
    return cut_repeats(parts, doc_id, text, as_text=True).select(*[
        (kept if c == text else F.col(n)).alias(c) for c, n in names.items()])
