"""Sums of fixed size over all texts of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldsurvey.llm.text_hash import slices
from fieldsurvey.runtime import ship_library

#: Entries that one task adds up.
ENTRIES = 1 << 14


def corpus_sum(docs: DataFrame, count: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(texts)``, an array of ``size`` numbers, over all texts.

    Tasks add up their own texts first; the blocks of their arrays are then
    added per block, so neither the shuffle nor the driver sees single texts.
    """
    ship_library(docs.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // ENTRIES) * ENTRIES)
        for part in slices(batches, "text"):
            total[:size] += count(part.column(0))
        if total.any():
            blocks = total.astype(np.float32).reshape(-1, ENTRIES)
            yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()), "sums": [b.tobytes() for b in blocks]})

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTRIES)
        for part in parts:
            for sums in part.column("sums"):
                total += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    schema = "block int, sums binary"
    out = np.zeros((-(-size // ENTRIES), ENTRIES))
    for row in docs.select("text").mapInArrow(partial, schema).groupBy("block").applyInArrow(add, schema).collect():
        out[row["block"]] = np.frombuffer(row["sums"])
    return out.ravel()[:size]
