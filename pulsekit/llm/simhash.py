"""Near-duplicate documents by SimHash fingerprints, searched with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most two bits have a half in which they differ in at most
one. So each half is indexed as it is and with every single bit deleted: fingerprints within reach
share at least one of these signatures, and an equality join finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

SEED = 42
REACH = 2
HALF = 32
BLOCK = 1 << 16
# Members of a signature up to which they are compared one by one; those of larger groups meet at their neighbours.
FEW = 16


def similar_documents(documents: DataFrame, width: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits.

    Words are runs of bytes without ASCII white space, with A-Z lower-cased. A bit of the fingerprint
    is set if more than half of the hashes of all ``width``-word runs, repeats included, have it. A
    shorter text counts as one run; a null text or one without words has fingerprint zero, and such
    rows link like any others.

    Returns one row per input row: ``doc_id, fingerprint`` (as a long) and ``component_id``, the
    smallest ``doc_id`` reachable over links. Rows without ``doc_id`` link nothing and have a null
    component; rows that repeat a ``doc_id`` are linked by their own text. Other columns are ignored.
    """
    prints = materialize(documents.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"))
    nodes = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    # A doc_id with several texts stands for several fingerprints, so these are the nodes, not the ids.
    parts = connected_components(_links(nodes.select("fingerprint")))
    reached = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    reached = materialize(reached.select("fingerprint", "node", F.coalesce("component", "fingerprint").alias("part")))
    smallest = materialize(reached.groupBy("part").agg(F.min("node").alias("component_id")))
    of_print = materialize(reached.join(smallest, "part").select("fingerprint", "component_id"))
    linked = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", linked.alias("component_id"))


def _fingerprints(width: int):
    def of(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        if not words:
            return 0
        count = max(len(words) - width + 1, 1)
        runs = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
        ones = np.zeros(64, np.int64)
        while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(runs, BLOCK), repeat(SEED)), np.uint64)):
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [of(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return run


def _signatures(prints: DataFrame) -> DataFrame:
    """``fingerprint, signature``: each half whole and with one bit deleted.

    The lower 32 bits of a signature hold what is left of the half, the upper ones say which half and bit.
    """
    keys = []
    for half in (0, 1):
        bits = F.shiftrightunsigned("fingerprint", HALF * half).bitwiseAND(F.lit(2**HALF - 1))
        for deleted in range(HALF + 1):  # the last one deletes nothing
            keys.append(bits.bitwiseAND(F.lit(2**HALF - 1 & ~(1 << deleted))).bitwiseOR(F.lit(half * 64 + deleted << HALF)))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("signature"))


def _links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``REACH`` bits of each other."""
    signatures = _signatures(prints)
    number = F.shiftright("signature", HALF)
    deleted = F.when(number % 64 < HALF, F.floor(number / 64) * HALF + number % 64).cast("int")
    groups = signatures.groupBy("signature").agg(F.count("*").alias("members"), F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"))
    # Where the deleted bit doesn't vary, the members agree in the whole half and meet under that signature too.
    useful = deleted.isNull() | (F.expr("shiftrightunsigned(varying, deleted)").bitwiseAND(F.lit(1)) == 1)
    shared = materialize(groups.where("members > 1").withColumn("deleted", deleted).where(useful).select("signature", "members"))
    entries = materialize(signatures.join(shared, "signature"))
    crowded = entries.where(F.col("members") > FEW).select("fingerprint").distinct()
    return _compared(entries.where(F.col("members") <= FEW)).union(_met(crowded)).distinct()


def _compared(entries: DataFrame) -> DataFrame:
    """Links within small groups, each pair verified."""
    groups = entries.groupBy("signature").agg(F.collect_list("fingerprint").alias("all"))
    near = lambda x: (x > F.col("a")) & (F.bit_count(x.bitwiseXOR(F.col("a"))) <= REACH)
    return groups.select(F.explode("all").alias("a"), "all").select("a", F.explode(F.filter("all", near)).alias("b"))


def _neighbours(prints: DataFrame) -> DataFrame:
    """``fingerprint, neighbour``: every fingerprint itself and with each single bit changed."""
    changes = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {bit})") for bit in range(2 * HALF)])
    return prints.select("fingerprint", F.explode(changes).alias("change")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("neighbour")
    )


def _met(prints: DataFrame) -> DataFrame:
    """Links between members of large groups, without forming their pairs.

    Fingerprints that differ in at most two bits have a neighbour in common, and all that share one
    differ in at most two bits. So each makes 65 rows, however large its group, and no more than 65 meet.
    """
    groups = _neighbours(prints).groupBy("neighbour").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")


def hex_digits(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents with nearly the same fingerprint over three-word runs."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id")
