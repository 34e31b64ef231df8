"""Shared pieces: batches of texts, bit arrays built by aggregation, and packed numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_batches(df: DataFrame) -> DataFrame:
    """`df` itself, after setting its session to send rows to Python in batches that suit whole texts.

    Spark's usual 10,000 rows would be tens of megabytes of text, held several times in each task.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def set_aside(df: DataFrame, *needed: str) -> DataFrame:
    """`df` with the columns that a step needs, and all others in one, `_others`, where no new column can clash with them."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in needed]
    return df.select(*needed, F.struct(F.lit(None).cast("int").alias("_none"), *others).alias("_others"))


def put_back(columns: list[str], *needed: str) -> list[Column]:
    """The `columns` of a table that went through `set_aside`, in their order."""
    return [F.col(c) if c in needed else F.col("_others").getField(c).alias(c) for c in columns]


def bit_array(positions: DataFrame, bits: int) -> np.ndarray:
    """Bits set at the longs of the only column of `positions`, as `bits` / 8 bytes.

    Tasks combine their own positions first; the driver gets at most one row for each 64 bits.
    """
    (name,) = positions.columns
    p = F.col(name)
    words = (positions.groupBy(F.shiftright(p, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({name} & 63 as int))")).alias("bits"))
             .toArrow())
    out = np.zeros(max(1, bits // 64), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out.view(np.uint8)


def has_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the bit at each position is set."""
    at = positions.astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on: sorted values then compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: pa.Scalar, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(size, -1).T).view(dtype).reshape(-1)
