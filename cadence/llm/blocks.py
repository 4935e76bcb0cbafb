"""Documents in blocks of bounded size, and compact columns of sorted numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_of(doc_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def in_blocks(docs: DataFrame, block_chars: int, *others: str) -> tuple[DataFrame, int]:
    """(block, doc_id, text, others...) with about ``block_chars`` characters in a block, and the number of blocks.

    Readers of the result that group by block share one shuffle of the texts.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    return docs.select(block_of(F.col("doc_id"), blocks).alias("block"), "doc_id", "text", *others).repartition(blocks, "block"), blocks


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers as byte planes, without the planes that are zero in all of them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    if count:
        planes = np.frombuffer(data, np.uint8).reshape(-1, count)
        out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel()
