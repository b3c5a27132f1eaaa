"""Shards that each cover a compact box of several metadata dimensions, cut along a Hilbert curve."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from pulsekit.operators.quantiles import ranked_values
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells, given as one row of coordinates per dimension.

    The coordinates are first turned, from the highest bit down, into the frame of the sub-cube they
    lie in; Gray-decoding the interleaved bits then gives the position. Neighbours on the curve differ
    by one step in one dimension.
    """
    x = cells.astype(np.int64).copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(dimensions):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    index, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            parity ^= (x[i] >> level) & 1
            index = index << 1 | parity
    return index


def _ordered_number(df: DataFrame, name: str, steps: int) -> Column:
    """A number that sorts as the column does: the value itself, or a text's step among its column's quantiles."""
    kind = df.schema[name].dataType
    if isinstance(kind, NumericType):
        return F.col(name).cast("double")
    if isinstance(kind, (StringType, BinaryType)):
        cuts = ranked_values(df, name, [i / steps for i in range(1, steps)]).first()
        reached = [F.when(F.col(name) >= F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts["lower"]))] if cuts else []
        return sum(reached, F.lit(0)).cast("double")
    return F.col(name).cast("timestamp").cast("double")


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = BITS) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` in it; shard sizes differ by one row at most.

    Each dimension (number, text, date or time) is cut into up to 2^bits steps at its quantiles, so a
    value that fills much of the table takes few steps. Rows are sorted by the Hilbert index of their
    steps and cut into runs of equal length. Files written by shard then have narrow minimum and
    maximum values in all dimensions at once, and a filter on any of them skips most files.

    Nulls take the first step. Equal rows are spread by their place in the input, so no value or
    repeated row makes one task large. All columns are kept; ``shard`` and ``slot`` replace columns of
    these names. An empty table stays empty.
    """
    steps = 2**bits
    numbers = [_ordered_number(df, name, steps) for name in dimensions]
    cuts = df.select([F.percentile_approx(n, [i / steps for i in range(1, steps)], 10_000) for n in numbers]).first()
    bounds = [np.unique(np.array(cut or [], float)) for cut in cuts]

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            values = (numbers.field(i).fill_null(-np.inf).to_numpy(zero_copy_only=False) for i in range(len(bounds)))
            yield pa.array(hilbert_index(np.stack([np.searchsorted(b, v, side="right") for b, v in zip(bounds, values)]), bits))

    row = F.struct(*[name for name in df.columns if name not in ("shard", "slot")]).alias("row")
    indexed = df.select(row, F.monotonically_increasing_id().alias("source"), *[n.alias(f"n{i}") for i, n in enumerate(numbers)])
    curve = F.arrow_udf(place, "long")(F.struct(*[f"n{i}" for i in range(len(numbers))]))
    order = ["curve", "tie", "source"]
    run = indexed.select("row", "source", curve.alias("curve"), F.xxhash64("row").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    # Monotonic ids hold the partition in the upper bits and the row's place in it in the lower 33.
    placed = materialize(run.select("row", F.monotonically_increasing_id().alias("id")))
    part, at = F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(2**33 - 1)
    sizes = placed.groupBy(part).agg(F.count("*").alias("size"))  # one row a partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    total = max(placed.count(), 1)
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part").select("row", (F.col("start") + at).alias("rank"))
    return (
        ranked.withColumn("shard", F.expr(f"cast(((rank + 1) * {shards} - 1) div {total} as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * {total}L) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in curve order, so that readers can skip files by any dimension."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of all documents, compact in language, source and length, with equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    return hilbert_shards(rows, ["lang", "source", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
