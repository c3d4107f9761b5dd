"""Small helpers for jobs that walk over texts in Arrow batches.

Texts are handled as UTF-8 bytes: ``bytes.split()`` cuts at exactly the ASCII
white space U+0020 and U+0009 to U+000D, and ``bytes.lower()`` changes exactly
A to Z, which is what the word-based operators ask for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IN_FOLD = "pmod(crc32(cast(cast({id} as string) as binary)), {folds}) = {fold}"


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(id_column: str, folds: int, fold: int = 2):
    """True for rows whose CRC-32 of the id (as text) falls into the held-out
    fold; false for a null id."""
    return F.coalesce(F.expr(IN_FOLD.format(id=f"`{id_column}`", folds=folds, fold=fold)),
                      F.lit(False))


def map_columns(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str,
                arrow: pa.Schema) -> DataFrame:
    """Apply ``rows`` to every Arrow batch; it returns the result's columns."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(rows(batch), schema=arrow)
    return df.mapInArrow(apply, schema)
