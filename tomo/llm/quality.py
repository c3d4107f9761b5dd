"""Quality rules from compression: text that zstandard shrinks far more than
other text of its length repeats itself; text that it hardly shrinks is noise.

How far a text shrinks depends on its length, so the limits do too. One pass over
the corpus takes the compression ratios of whole texts, by length band (powers of
two), and of fixed chunks, as histograms; a band's limits lie ``LOW_SPREADS`` below
and ``HIGH_SPREADS`` above its median, in robust standard deviations. A second pass
judges every text. No step shuffles texts.

A text is rejected if the plain word rules fail, if its own ratio is outside its
band's limits, or if more than half of its chunks are outside the chunks' limits.
Null and empty texts have no words and are rejected. Texts under ``MIN_BYTES`` are
left to the word rules: the format's fixed overhead hides their content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns, text_bytes

LEVEL = 3
CHUNK_BYTES = 1024
MIN_BYTES = 256
LOW_SPREADS = 3.0
HIGH_SPREADS = 6.0
# A spread is at least this share of the median, so that a band full of copies of
# one text does not reject every other text.
LEAST_SPREAD = 0.02
MAX_BAD_CHUNKS = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CHUNK_BAND = 0
SYMBOLS = b"#*$%&|<>"
NOT_A_CHARACTER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, base_failed boolean, ratio double, bad_chunks double, "
            "kept boolean")


def compression_ratios(data: bytes, codec: zstandard.ZstdCompressor) -> list[tuple[int, float]]:
    """``(band, ratio)`` of a whole text and of each of its full chunks."""
    if len(data) < MIN_BYTES:
        return []
    found = [(len(data).bit_length(), len(codec.compress(data)) / len(data))]
    for start in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES):
        chunk = data[start:start + CHUNK_BYTES]
        found.append((CHUNK_BAND, len(codec.compress(chunk)) / CHUNK_BYTES))
    return found


def compression_limits(docs: DataFrame, text: str = "text") -> dict[int, tuple[float, float]]:
    """``{band: (lowest, highest ratio allowed)}`` from the whole corpus. A band is a
    text's length in bits, so there are at most a few dozen."""
    def histogram(batch: pa.RecordBatch) -> dict:
        codec = zstandard.ZstdCompressor(level=LEVEL)
        counts = Counter((band, round(ratio, 3)) for data in batch.column(0).to_pylist()
                         for band, ratio in compression_ratios(data, codec))
        return {"band": [k[0] for k in counts], "ratio": [k[1] for k in counts],
                "n": list(counts.values())}

    counts = map_columns(
        docs.select(text_bytes(text)), histogram, "band int, ratio double, n bigint",
        pa.schema([("band", pa.int32()), ("ratio", pa.float64()), ("n", pa.int64())]))
    quartiles = (counts.groupBy("band", "ratio").agg(F.sum("n").alias("n"))
                 .groupBy("band").agg(F.expr("percentile(ratio, array(0.25, 0.5, 0.75), n)")
                                      .alias("q")))
    limits = {}
    for band, (low, middle, high) in quartiles.collect():
        spread = max((high - low) / 1.349, LEAST_SPREAD * middle)
        limits[band] = (middle - LOW_SPREADS * spread, middle + HIGH_SPREADS * spread)
    return limits


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that occur more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def judge(data: bytes, limits: dict[int, tuple[float, float]],
          codec: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeat > MAX_REPEAT_PERCENT * len(words)
    ratios = compression_ratios(data, codec)
    outside = [not limits[band][0] <= ratio <= limits[band][1] if band in limits else False
               for band, ratio in ratios]
    bad = sum(outside[1:]) / max(1, len(outside) - 1)
    kept = not failed and not any(outside[:1]) and bad <= MAX_BAD_CHUNKS
    return (len(words), len(data.translate(None, NOT_A_CHARACTER)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeat, failed, ratios[0][1] if ratios else None, bad, kept)


def quality_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``MEASURES`` for every row of ``docs``, repeated rows included."""
    limits = compression_limits(docs, text)

    def measure(batch: pa.RecordBatch) -> dict:
        codec = zstandard.ZstdCompressor(level=LEVEL)
        found = [judge(data, limits, codec) for data in batch.column(1).to_pylist()]
        columns = zip(*found, strict=True) if found else [[]] * (len(arrow) - 1)
        return dict(zip(arrow.names, [batch.column(0), *map(list, columns)], strict=True))

    kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    arrow = pa.schema([("doc_id", pa.int64())] + [
        (name, kinds[kind]) for name, kind in map(str.split, MEASURES.split(", "))])
    return map_columns(docs.select(F.col(doc_id).cast("bigint"), text_bytes(text)), measure,
                       f"doc_id bigint, {MEASURES}", arrow)


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    limits = compression_limits(docs, text)
    at = docs.columns.index(text)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            yield batch.filter(pa.array(
                [judge((value or "").encode(), limits, codec)[-1]
                 for value in batch.column(at).to_pylist()], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
