"""Passages that repeat across documents: sliding runs of sentences, hashed and joined globally."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.llm.hashing import LOWER, NOT_WORDS, WHITESPACE, row_slices, span_hashes, text_bytes, word_spans
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

SENTENCES = 2
WORDS = 20
# Sentences are also cut after about every eighth word, chosen by the word's hash. Copies are then cut alike
# wherever they stand, also when they begin or end within a sentence or have no end marks (tables, lists, code).
WORDS_A_CUT = 8
RUNS = "key long, doc_id long, text_key long, start int, end int"


def repeated_passages(documents: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """Stretches of text that occurred before, in an earlier document or earlier in the same one.

    From and up to every sentence, or part of one between two cuts, a run of at least ``sentences`` of them
    and ``words`` words is hashed (case and punctuation ignored). Of all equal runs, the one with the smallest ``doc_id`` and position is
    the first; all sentences covered by any other are returned as merged stretches:
    ``doc_id, text_key, start, end`` (byte offsets into the UTF-8 text) and ``first_doc_id``, the
    smallest document that has one of the covered runs first.

    Null, empty and short texts have no runs. Rows without ``doc_id`` count as later than any other.
    Exact repeats of a whole row count as one document; rows that only share ``doc_id`` are told apart
    by ``text_key``. Other columns are ignored, and an empty table gives an empty result.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    source = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    runs = source.mapInArrow(_runner(sentences, words), RUNS)
    # Stored, so that the join below shuffles both sides itself and can split a passage that many documents have.
    firsts = materialize(runs.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = runs.join(firsts, "key").where(place > F.col("first")).select("doc_id", "text_key", "start", "end", "first.doc_id")
    later = later.toDF("doc_id", "text_key", "start", "end", "first_doc_id")

    order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("gap", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("stretch", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .drop("stretch")
    )


def _runner(sentences: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                rows, keys, start, end = _sentence_runs(part["text"], sentences, words)
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view(np.int64)),
                        part["doc_id"].take(take),
                        part["text_key"].take(take),
                        *(pa.array(x, pa.int32()) for x in (start, end)),
                    ],
                    ["key", "doc_id", "text_key", "start", "end"],
                )

    return run


def _sentence_runs(texts: pa.Array, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """Row, hash, start byte and end byte of every run of sentences that is long enough."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, NOT_WORDS)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none.astype(np.uint64), none, none
    hashes = span_hashes(LOWER[data], starts, ends)
    bounds = np.searchsorted(starts, offsets)

    space_next = np.append(WHITESPACE[data[1:]], True)
    stops = np.cumsum((np.isin(data, np.frombuffer(b".!?", np.uint8)) & space_next) | (data == 10))
    begins = np.zeros(len(starts) + 1, bool)
    begins[bounds] = True
    begins = begins[:-1]
    begins[1:] |= np.diff(stops[starts]) > 0
    begins[1:] |= hashes[:-1] % np.uint64(WORDS_A_CUT) == 0

    first = np.flatnonzero(begins)
    after = np.append(first[1:], len(starts))
    row = np.searchsorted(bounds, first, side="right") - 1
    row_last = np.searchsorted(first, bounds[1:])[row] - 1
    # The shortest long enough run from each sentence on, and the shortest up to each sentence: a passage
    # is then covered from its first to its last sentence.
    number = np.arange(len(first))
    last = np.maximum(number + sentences - 1, np.searchsorted(after, first + words))
    begin = np.minimum(number - sentences + 1, np.searchsorted(first, after - words, side="right") - 1)
    new = (begin >= 0) & (last[begin] != number)
    number, last, row, row_last = (np.concatenate(x) for x in ((number, begin[new]), (last, number[new]), (row, row[new]), (row_last, row_last[new])))
    fits = (last <= row_last) & (first[number] >= bounds[row])
    number, last, row = number[fits], last[fits], row[fits]
    order = np.lexsort((last, number))
    number, last, row = number[order], last[order], row[order]
    next_start = np.append(starts, len(data))[after[last]]
    return (
        row,
        span_hashes(hashes, first[number], after[last]),
        starts[first[number]] - offsets[row],
        np.minimum(next_start, offsets[row + 1]) - offsets[row],
    )


def remove_repeated_passages(documents: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """The same rows and columns with every repeated stretch cut out of ``text``.

    The first occurrence of each passage stays. No row is dropped: a text made up of earlier passages
    becomes empty, and null stays null.
    """
    stretches = repeated_passages(documents, sentences, words)
    cuts = stretches.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    keyed = documents.select(F.struct(*documents.columns).alias("row")).withColumn("key", F.xxhash64("row.text"))
    same = keyed["row.doc_id"].eqNullSafe(cuts["doc_id"]) & (keyed["key"] == cuts["text_key"])
    joined = keyed.join(cuts, same, "left").select("row", "cuts")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(_cut("row.text", "cuts"))
    return joined.withColumn("row", F.col("row").withField("text", text)).select("row.*")


def _cut(text: str, cuts: str):
    """Keep the bytes between the cuts."""
    data = F.encode(F.col(text), "UTF-8")
    kept = F.aggregate(
        cuts,
        F.struct(F.lit(1).alias("at"), F.array().cast("array<binary>").alias("parts")),
        lambda done, cut: F.struct(
            (cut["end"] + 1).alias("at"),
            F.concat(done["parts"], F.array(F.substring(data, done["at"], cut["start"] + 1 - done["at"]))).alias("parts"),
        ),
        lambda done: F.concat(done["parts"], F.array(F.substring(data, done["at"], F.octet_length(data)))),
    )
    return F.decode(F.aggregate(kept, F.lit(b""), lambda whole, part: F.concat(whole, part)), "UTF-8")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of the documents that repeats an earlier passage."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).drop("text_key")
