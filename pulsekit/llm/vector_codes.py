"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The search for the nearest entry slices the codebook by coordinate. Per dimension the entries are
sorted, and every sorted position carries a 64-bit mask of the entries before it. The distance to any
one entry is a radius that the nearest one can't exceed; in each dimension it leaves a range of
coordinates, hence two masks, and the masks of all dimensions ANDed leave the few entries to measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

SCALE = 4096
LARGEST = 2**27  # squared distances of larger whole numbers could leave 64 bits


class Slices:
    """The entries of one part's codebook, sorted along every dimension; at most 64 of them."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0])) if entries.shape[1] else 0
        self.order = order

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lower one on ties) and the squared distance to it."""
        along = self.sorted[:, self.widest]
        guess = self.order[np.searchsorted((along[:-1] + along[1:]) // 2, points[:, self.widest]), self.widest]
        best = ((points - self.entries[guess]) ** 2).sum(axis=1)
        radius = np.sqrt(best.astype(np.float64)).astype(np.int64) + 1
        candidates = np.full(len(points), 2**64 - 1, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            candidates &= self.before[high, d] & ~self.before[low, d]
        best, found = best + 1, guess.astype(np.int64)
        for number, entry in enumerate(self.entries):
            at = np.flatnonzero(candidates >> np.uint64(number) & np.uint64(1))
            distance = ((points[at] - entry) ** 2).sum(axis=1)
            closer = distance < best[at]
            best[at[closer]], found[at[closer]] = distance[closer], number
        return found, best


def _whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts: one row, part and component per axis."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return values.astype(np.int64).reshape(len(column), parts, len(values) // max(len(column), 1) // parts)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Encode every vector, and return the codes with the codebooks that decode them.

    ``vectors`` has ``vec_id`` and ``embedding``; all other columns are passed on, but for ``code`` and
    ``error``, which are replaced. Components are taken as ``floor(4096 * x)``. The codebooks start as the
    parts of the ``entries`` smallest ids (with repeated ids, the smaller vector first) and are refined in
    ``rounds`` rounds over all vectors: each entry becomes the mean of its parts, rounded down.

    ``code`` is an array with one entry number per part, ``error`` the squared distance to what the code
    stands for. Vectors that are null, empty or hold a null or non-finite component are dropped, and so are
    those of another length than the smallest id has. Fewer vectors than ``entries`` give smaller codebooks;
    no vectors give an empty result. The codebooks are an array by part, entry and position.
    """
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kept = vectors.drop("code", "error").where(finite)
    first = kept.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    width = len(first[0].embedding) if first else parts
    if width % parts or not 0 < entries <= 64:
        raise ValueError("vectors must divide into equal parts, and a codebook holds 1 to 64 entries")
    kept = kept.where(F.size("embedding") == width)
    start = [row.embedding for row in first if len(row.embedding) == width]
    books = _whole_numbers(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _refined(kept, books)
    return _encoded(kept, books), books


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts nearest to them; unused entries stay.

    Each task adds up its own vectors, so only one row per entry and task is shuffled and one per entry collected.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            points = _whole_numbers(batch["embedding"], parts)
            for part in range(parts):
                cells = part * entries + slices[part].nearest(points[:, part])[0]
                np.add.at(sums, cells, points[:, part])
                counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(used, pa.int64()), "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    totals = vectors.select("embedding").mapInArrow(run, "cell long, n long, sums array<long>").groupBy("cell")
    refined = books.reshape(parts * entries, width).copy()
    for row in totals.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect():
        refined[row.cell] = np.array(row.sums) // row.n
    return refined.reshape(books.shape)


def _encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        for batch in batches:
            points = _whole_numbers(batch["embedding"], len(books))
            found = [one.nearest(points[:, part]) for part, one in enumerate(slices)]
            code = pa.array(list(np.stack([f[0] for f in found], axis=1).astype(np.int32)), pa.list_(pa.int32()))
            yield batch.append_column("code", code).append_column("error", pa.array(sum(f[1] for f in found)))

    added = [StructField("code", ArrayType(IntegerType())), StructField("error", LongType())]
    return vectors.mapInArrow(run, StructType([*vectors.schema, *added]))


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """Replace ``code`` by the ``embedding`` it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["code"].flatten().to_numpy().reshape(batch.num_rows, len(books))
            vectors = np.concatenate([book[numbers[:, part]] for part, book in enumerate(books)], axis=1) / SCALE
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(vectors), pa.list_(pa.float64()))], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(run, "vec_id long, embedding array<double>")


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with each one's error, that of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = materialize(codes.drop("embedding"))
    by_label = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digits = F.array_join(F.transform("code", lambda n: F.lpad(F.hex(n), 2, "0")), "")
    numbers = ",".join(map(str, books.reshape(-1).tolist()))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(digits).alias("code"), "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256")
    )
