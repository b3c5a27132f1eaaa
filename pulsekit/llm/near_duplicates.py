"""Near-duplicate documents: MinHash with tensored banding, confirmed on the full word-run sets.

Plain banding needs fresh MinHashes for every table. Here each document gets two small collections
of band hashes, and every pair (one from each collection) is a table key: ``groups`` squared tables
cost only ``2 * groups * rows`` MinHashes. A pair of documents at similarity s shares a table with
probability (1 - (1 - s^rows)^groups)^2, which is 0.9996 at s = 0.8 with the defaults and falls
steeply below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components
from pulsekit.llm.hashing import WHITESPACE, chain, distinct, mix, row_shingles, row_slices, row_words
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

GROUPS = 12
ROWS = 3
BITS = 2048
# A word run that at most so many members of a block have is rare: its holders are compared with each other.
RARE = 32
SKETCH = "doc_id long, n_shingles long, node long, halves array<long>"


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word runs overlap by at least ``percent`` per cent.

    Words are runs of bytes without ASCII white space, with A-Z lower-cased. A document with fewer
    words than ``width`` has its whole word sequence as its only run. Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` marks the row that carries it.

    A document without words or text links with nothing and is kept. Rows that repeat a ``doc_id``
    are linked by their own text; exact repeats share one decision. Rows without ``doc_id`` are
    kept with a null component. An empty table gives an empty result, and other columns are ignored.

    Equal sets are merged first, so exact copies cost one aggregation. Among different sets, each
    table links its members to one pivot. Tables with members that are still apart form blocks by their
    largest component, and the member of a table with the fewest rare runs is its next pivot. What then
    lies outside a block's largest component is compared with those that share a rare run with it. For
    all other pairs the numbers of rare runs bound the similarity from above, which leaves few of them.
    Pairs that are already connected can't change the result and are never formed.
    """
    sketches = materialize(documents.select("doc_id", "text").mapInArrow(_sketcher(width), SKETCH))
    nodes = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("node", "n_shingles")
        .agg(F.min("doc_id").alias("first"), F.any_value("halves").alias("halves"))
    )
    members = materialize(_shared_tables(nodes))
    shared = nodes.join(members.select("node").distinct(), "node", "left_semi")
    texts = materialize(
        documents.select("doc_id", "text")
        .join(shared.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_bitmaps(width), "node long, text string, size long, bits array<long>")
        .dropDuplicates(["node"])
    )

    parts = _merge(None, _confirmed(_first_pivots(members), texts, width, percent))
    left = _open_tables(members, parts)
    inside = materialize(left.select("block", "node", "size").distinct())
    rare = _rare_runs(texts, inside, width)
    counts = rare.groupBy("block", "node").agg(F.count("*").alias("rare"))
    inside = materialize(inside.join(counts, ["block", "node"], "left").na.fill({"rare": 0}))
    parts = _merge(parts, _confirmed(_cleanest_pivots(left, inside), texts, width, percent))
    parts = _merge(parts, _confirmed(_apart(inside, rare, parts, percent), texts, width, percent))

    grouped = materialize(nodes.drop("halves").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")))
    smallest = materialize(grouped.groupBy("part").agg(F.min("first").alias("linked")))
    linked = materialize(grouped.join(smallest, "part").select("node", "n_shingles", "linked"))
    return (
        sketches.drop("halves")
        .join(linked, ["node", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A fingerprint of each set of word runs, which stands for it from then on."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    ids = np.zeros(len(sets), np.uint64)
    if len(full):
        flat, at = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        ids[full] = chain(np.add.reduceat(mix(flat + np.uint64(1)), at), np.bitwise_xor.reduceat(flat, at))
    return ids


def _sketcher(width: int):
    """MinHash one slice of texts at a time: set size, set fingerprint and the two band collections."""
    factors = np.random.default_rng(5).integers(0, 2**63, 2 * GROUPS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                shingles, bounds = row_shingles(*row_words(part["text"], WHITESPACE), width)
                sets = [distinct(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                halves = np.zeros((len(sets), 2 * GROUPS), np.uint64)
                if len(full):
                    flat = np.concatenate(sets)
                    at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for band in range(2 * GROUPS):
                        key = np.full(len(full), band, np.uint64)
                        for factor in factors[band * ROWS : (band + 1) * ROWS]:
                            key = chain(key, np.minimum.reduceat(flat * factor, at))
                        halves[full, band] = key
                flat_halves = pa.array(halves.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * 2 * GROUPS), flat_halves)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(_set_ids(sets).view(np.int64)), lists],
                    ["doc_id", "n_shingles", "node", "halves"],
                )

    return run


def _shared_tables(nodes: DataFrame) -> DataFrame:
    """``key, node, size, members, pivot`` for every table entry that at least two nodes share.

    A band hash that occurs once can't be half of a shared key, so those go before the pairs of
    band hashes are formed; most documents without near copies form none.
    """
    halves = nodes.select("node", F.col("n_shingles").alias("size"), F.posexplode("halves").alias("band", "half"))
    # Counts are stored before they are joined back: the joins then shuffle both sides and can split hot keys.
    shared = materialize(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"))
    band = lambda test: F.collect_list(F.when(test, F.col("half")))
    keys = materialize(
        halves.join(shared, "half")
        .groupBy("node", "size")
        .agg(band(F.col("band") < GROUPS).alias("left"), band(F.col("band") >= GROUPS).alias("right"))
        .select("node", "size", F.explode("left").alias("l"), "right")
        .select("node", "size", "l", F.explode("right").alias("r"))
        .select(F.xxhash64("l", "r").alias("key"), "node", "size")
    )
    tables = materialize(keys.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).where("members > 1"))
    return keys.join(tables, "key")


def _first_pivots(members: DataFrame) -> DataFrame:
    return members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()


def _open_tables(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Entries of tables whose members are not all in one component yet, with the largest component as ``block``.

    Tables of two were settled by their pivot.
    """
    rows = materialize(_with_parts(members.where("members > 2"), parts))
    split = materialize(_largest(rows, "key").where("parts > 1"))
    return materialize(rows.join(split.select("key", F.col("main").alias("block")), "key"))


def _with_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    return rows.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")


def _largest(rows: DataFrame, by: str) -> DataFrame:
    """The component with most rows, and how many there are."""
    sizes = rows.groupBy(by, "part").agg(F.count("*").alias("n"))
    return sizes.groupBy(by).agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"))


def _rare_runs(texts: DataFrame, inside: DataFrame, width: int) -> DataFrame:
    """``block, run, node, holders`` for the word runs that few members of a block have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                shingles, bounds = row_shingles(*row_words(part["text"], WHITESPACE), width)
                sets = [distinct(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                row = pa.array(np.repeat(np.arange(part.num_rows), [len(s) for s in sets]))
                runs = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part["block"].take(row), part["node"].take(row), runs], ["block", "node", "run"])

    held = texts.select("node", "text").join(inside.select("block", "node"), "node").select("block", "node", "text")
    runs = held.mapInArrow(run, "block long, node long, run long")
    rare = materialize(runs.groupBy("block", "run").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE))
    return materialize(runs.join(rare, ["block", "run"]))


def _cleanest_pivots(left: DataFrame, inside: DataFrame) -> DataFrame:
    """Compare the members of each table with the one that has the smallest share of rare runs."""
    rows = materialize(left.join(inside.select("block", "node", "rare"), ["block", "node"]))
    pivots = materialize(rows.groupBy("key").agg(F.min(F.struct(F.col("rare") / F.col("size"), "node", "part")).alias("p")))
    ends = [F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b")]
    return rows.join(pivots, "key").where(F.col("part") != F.col("p.part")).select(*ends).distinct()


def _apart(inside: DataFrame, rare: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """All pairs of a block that are in different components and may be similar enough.

    One side of every such pair lies outside the block's largest component, so members of a large
    group are only met by the few outside it, never by each other.
    """
    rows = materialize(_with_parts(inside, parts))
    main = materialize(_largest(rows, "block").where("parts > 1").select("block", "main"))
    rows = materialize(rows.join(main, "block"))

    holders = rare.where("holders > 1").join(rows, ["block", "node"]).groupBy("block", "run")
    few = holders.agg(F.collect_list(F.struct("node", "size", "part")).alias("all")).select(F.explode("all").alias("x"), "all")
    partner = lambda y: (y.node > F.col("x.node")) & (y.part != F.col("x.part")) & (100 * F.least(y.size, "x.size") >= percent * F.greatest(y.size, "x.size"))
    sharing = few.select(F.col("x.node").alias("a"), F.explode(F.filter("all", partner)).alias("y")).select("a", F.col("y.node").alias("b"))

    # Without a common rare run, each side's rare runs are missing in the other.
    able = rows.where(100 * (F.col("size") - F.col("rare")) >= percent * F.col("size"))
    a, b = (able.select("block", "main", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "rare", "part")]) for side in "ab")
    once = (F.col("part_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    shared = F.least(F.col("size_a") - F.col("rare_a"), F.col("size_b") - F.col("rare_b"))
    enough = 100 * shared >= percent * F.greatest(F.col("size_a") + F.col("rare_b"), F.col("size_b") + F.col("rare_a"))
    others = a.where("part_a <> main").join(b.drop("main"), "block").where((F.col("part_a") != F.col("part_b")) & once & enough)
    return sharing.union(others.select(F.least("node_a", "node_b"), F.greatest("node_a", "node_b"))).distinct()


def _bitmaps(width: int):
    """Add to each text its set size and a bitmap with the place of every run set, ``BITS`` bits long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                shingles, bounds = row_shingles(*row_words(part["text"], WHITESPACE), width)
                sets = [distinct(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes, nodes = [len(s) for s in sets], pa.array(_set_ids(sets).view(np.int64))
                marks = np.zeros((part.num_rows, BITS), bool)
                marks[np.repeat(np.arange(part.num_rows), np.diff(bounds)), shingles % np.uint64(BITS)] = True
                longs = np.packbits(marks, axis=1).reshape(-1).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * (BITS // 64)), pa.array(longs))
                yield pa.RecordBatch.from_arrays([nodes, part["text"], pa.array(sizes, pa.int64()), lists], ["node", "text", "size", "bits"])

    return run


def _possible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs that their bitmaps don't rule out.

    A place that only one of two sets has stands for at least one run that the other lacks. That bounds
    the overlap from above, so no pair that overlaps enough is lost.
    """
    of = lambda side: texts.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}"))

    def shared(own: str, other: str):
        alone = F.zip_with(f"bits_{own}", f"bits_{other}", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.col(f"size_{own}") - F.aggregate(alone, F.lit(0), lambda total, n: total + n)

    most = F.least(shared("a", "b"), shared("b", "a"))
    enough = 100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)
    return pairs.join(of("a"), "a").join(of("b"), "b").where(enough).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text_a"):
                linked = []
                (x, xb), (y, yb) = (row_shingles(*row_words(part[c], WHITESPACE), width) for c in ("text_a", "text_b"))
                for i in range(part.num_rows):
                    p, q = distinct(x[xb[i] : xb[i + 1]]), distinct(y[yb[i] : yb[i + 1]])
                    common = len(np.intersect1d(p, q, assume_unique=True))
                    linked.append(100 * common >= percent * (len(p) + len(q) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked))

    a, b = (texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return _possible(pairs, texts, percent).join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _merge(parts: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after more links: the links are lifted to components, joined up and mapped back."""
    if parts is None:
        return connected_components(links)
    of = lambda side: parts.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}"))
    lifted = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    lifted = materialize(lifted.select("a", "b", F.coalesce("part_a", "a").alias("pa"), F.coalesce("part_b", "b").alias("pb")))
    merged = connected_components(lifted.select(F.col("pa").alias("a"), F.col("pb").alias("b")))
    known = parts.union(lifted.select("a", "pa")).union(lifted.select("b", "pb")).distinct()
    up = merged.select(F.col("node").alias("component"), F.col("component").alias("top"))
    return materialize(known.join(up, "component", "left").select("node", F.coalesce("top", "component").alias("component")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by the overlap of their two-word runs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=2)
