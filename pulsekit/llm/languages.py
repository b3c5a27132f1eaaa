"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.hashing import mix, row_slices
from pulsekit.llm.toxicity import held_out
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

BITS = 6
SYMBOLS = 1 << BITS
UNKNOWN = "und"
REJECTED_SHARE = 0.001


@functools.cache
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 for anything but letters, 1-26 for a-z, the rest hashed to 27-63."""
    points = np.arange(0x110000)
    out = (27 + mix(points.astype(np.uint64)) % np.uint64(SYMBOLS - 27)).astype(np.int32)
    out[97:123] = np.arange(1, 27)
    out[[not chr(point).isalpha() for point in points]] = 0
    return out


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Row and 18-bit hash of every trigram: each letter and each word end with the two symbols before it.

    Symbols before the start of a word read as 0, so words don't depend on their neighbours.
    """
    lowered = [(text or "").lower() + " " for text in texts]
    symbols = _symbols()[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)]
    before = np.append(np.int32(0), symbols[:-1])
    further = np.where(before > 0, np.append(np.int32(0), before[:-1]), 0)
    used = np.flatnonzero((symbols > 0) | (before > 0))
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    return rows[used], ((further << 2 * BITS) | (before << BITS) | symbols)[used]


class SortedTable(NamedTuple):
    """Values by hash, in two parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], default)


class LanguageModel(NamedTuple):
    """Discounted probabilities of the n-grams seen, and the weight each context leaves to shorter ones."""

    seen: tuple[SortedTable, SortedTable, SortedTable]
    left: tuple[SortedTable, SortedTable]
    rest: float

    def cross_entropy(self, trigrams: np.ndarray) -> np.ndarray:
        """Bits that each trigram's last symbol costs after its context."""
        probability = self.seen[0].get(trigrams & (SYMBOLS - 1), 0.0) + self.rest / SYMBOLS
        for order, mask in ((1, SYMBOLS**2 - 1), (2, SYMBOLS**3 - 1)):
            grams = trigrams & mask
            probability = self.seen[order].get(grams, 0.0) + self.left[order - 1].get(grams >> BITS, 1.0) * probability
        return -np.log2(probability)


def _kneser_ney(trigrams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Trigrams keep their counts; shorter n-grams count the different symbols they were seen after."""
    seen, left = [], []
    grams, weight = trigrams, counts.astype(float)
    for order in (2, 1, 0):
        once, twice = (weight == 1).sum(), (weight == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, of = np.unique(grams >> BITS if order else np.zeros_like(grams), return_inverse=True)
        totals, kinds = np.bincount(of, weight), np.bincount(of)
        seen.append(SortedTable(grams, (weight - discount) / totals[of]))
        left.append(SortedTable(contexts, discount * kinds / totals))
        if order:
            grams, weight = np.unique(grams & (SYMBOLS**order - 1), return_counts=True)
            weight = weight.astype(float)
    return LanguageModel(tuple(seen[::-1]), (left[1], left[0]), float(left[2].values[0]))


def fit_languages(documents: DataFrame) -> dict[str, LanguageModel]:
    """One model per non-null ``lang``, from the whole texts of all given documents.

    Tasks count trigrams slice by slice and Spark adds the counts up. What reaches the driver is at most
    2^18 trigrams a language, however large the corpus. Languages without any letter get no model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                names = part["lang"].dictionary_encode()
                rows, grams = _trigrams(part["text"].to_pylist())
                counts = np.bincount(names.indices.to_numpy()[rows].astype(np.int64) * SYMBOLS**3 + grams)
                found = np.flatnonzero(counts)
                lang = names.dictionary.take(pa.array(found // SYMBOLS**3))
                yield pa.RecordBatch.from_arrays([lang, pa.array(found % SYMBOLS**3), pa.array(counts[found])], ["lang", "gram", "n"])

    known = documents.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.orderBy("lang", "gram").toPandas()
    return {lang: _kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy()) for lang, rows in table.groupby("lang")}


def identify_languages(documents: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """``doc_id, lang_pred, score, bits`` for every row, from its whole text.

    ``bits`` is the lowest cross-entropy per letter over all languages, and ``score`` the chosen one's
    share when each language weighs 2 to the power of minus four times its cross-entropy. Ties go to
    the first name. Texts that are null or have no letter are ``und`` with score 0 and null bits.
    """
    names = sorted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                rows, grams = _trigrams(part["text"].to_pylist())
                length = np.bincount(rows, minlength=part.num_rows)
                present = np.flatnonzero(np.bincount(grams, minlength=SYMBOLS**3))
                bits, price = np.full((len(names), part.num_rows), np.inf), np.zeros(SYMBOLS**3)
                for i, name in enumerate(names):
                    price[present] = models[name].cross_entropy(present)
                    bits[i] = np.bincount(rows, price[grams], part.num_rows) / np.maximum(length, 1)
                some = (length > 0) & bool(names)
                best = bits.argmin(axis=0) if names else np.zeros(part.num_rows, int)
                lowest = bits.min(axis=0, initial=np.inf)
                share = 1 / np.maximum(np.exp2(4 * (np.where(some, lowest, 0) - np.where(some, bits, 0))).sum(axis=0), 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([names[b] if s else UNKNOWN for b, s in zip(best, some)], pa.string()),
                        pa.array(np.where(some, share, 0.0)),
                        pa.array(lowest, mask=~some),
                    ],
                    ["doc_id", "lang_pred", "score", "bits"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, bits double")


def with_rejection(identified: DataFrame, known: DataFrame, share: float = REJECTED_SHARE) -> DataFrame:
    """Add ``rejected``: the text is less like its language than all but ``share`` of the texts known to be in it.

    ``known`` is ``identify_languages`` over documents whose language is certain. The limits are broadcast:
    they have one row per model, and every task holds all models anyway.
    """
    limits = known.where("bits is not null").groupBy("lang_pred").agg(F.percentile_approx("bits", 1 - share, 10_000).alias("limit"))
    return identified.join(F.broadcast(limits), "lang_pred", "left").withColumn("rejected", F.coalesce(F.col("bits") > F.col("limit"), F.lit(True))).drop("limit")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by models of the documents outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    models = fit_languages(documents.where(~held_out()))
    # Stored, because the rejection limits need all scores before the first row can be judged.
    identified = materialize(identify_languages(documents, models).withColumn("held_out", held_out()))
    result = with_rejection(identified, identified.where(~F.col("held_out")))
    return result.select("doc_id", "held_out", "lang_pred", "score", "bits", "rejected")
