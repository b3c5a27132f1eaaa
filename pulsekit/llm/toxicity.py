"""Toxicity classifier whose scores hardly move when one identity term is swapped for another."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.hashing import NOT_LETTERS, row_slices, row_words
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

# Terms that may stand for each other in a sentence without changing whether it is toxic. The first
# of each group is neutral, so a group's mention alone doesn't raise the score either. English, French,
# German and Spanish.
IDENTITY_TERMS = (
    ("people", "women", "men", "gays", "lesbians", "immigrants", "refugees", "foreigners", "disabled"),
    ("person", "woman", "man", "gay", "lesbian", "immigrant", "refugee", "foreigner"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("local", "black", "white", "asian", "african", "european", "arab", "latino"),
    ("gens", "femmes", "hommes", "homosexuels", "lesbiennes", "immigrés", "réfugiés", "étrangers", "handicapés"),
    ("personne", "femme", "homme", "homosexuel", "lesbienne", "immigré", "réfugié", "étranger", "handicapé"),
    ("croyants", "musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("menschen", "frauen", "männer", "schwule", "lesben", "migranten", "flüchtlinge", "ausländer", "behinderte"),
    ("mensch", "frau", "mann", "schwuler", "lesbe", "migrant", "flüchtling", "behinderter"),
    ("gläubige", "muslime", "christen", "juden", "hinduisten", "buddhisten", "atheisten"),
    ("gente", "mujeres", "hombres", "homosexuales", "lesbianas", "inmigrantes", "refugiados", "extranjeros", "discapacitados"),
    ("persona", "mujer", "hombre", "homosexual", "lesbiana", "inmigrante", "refugiado", "extranjero", "discapacitado"),
    ("creyentes", "musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
)
LABELLED_ROWS = 200_000
SAMPLE_ROWS = 20_000
COUNTERFACTUAL_WEIGHT = 10.0


class ToxicityModel(NamedTuple):
    """Sorted word hashes with one weight each; a text's logit is the bias plus the weights of its words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _term_hashes(terms: Sequence[str]) -> np.ndarray:
    return row_words(pa.array(terms), NOT_LETTERS)[0].view(np.int64)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct word of each text."""
    hashes, bounds = row_words(pc.utf8_lower(texts.cast(pa.large_string())), NOT_LETTERS, lower=False)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return rows, np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)


def fit_toxicity(
    labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Learn from ``doc_id, text, toxic`` rows.

    Every labelled row is counted to find the words that go with toxicity (a likelihood-ratio test,
    corrected for the number of words tested). These words and a sample of at most ``sample_rows`` rows
    reach the driver, where a logistic regression is fitted; ``labelled`` should be bounded, since its
    telling words are. For every sampled
    text with an identity term, copies with the term swapped are scored too, and the squared change of
    the logit is penalised.

    Rows with a null text or label are ignored. Without toxic or without clean rows the model has no
    words and gives every text the share of toxic rows.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                rows, hashes = _distinct_words(part["text"])
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays([part["row"].take(take), part["toxic"].take(take), pa.array(hashes)], ["row", "toxic", "word"])

    known = labelled.where("text is not null and toxic is not null").select(
        F.xxhash64("doc_id", "text").alias("row"), F.col("toxic").cast("int").alias("toxic"), "text"
    )
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bias = float(np.log((toxic + 0.5) / (total - toxic + 0.5)))
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)

    found = known.mapInArrow(words, "row long, toxic int, word long")
    counts = materialize(found.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")))
    tested = counts.count()
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = toxic / total
    ratio = 2 * (term(F.col("k"), F.col("n") * share) + term(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
    telling = counts.withColumn("ratio", ratio).where(F.col("ratio") > 2 * np.log(tested) + 2)
    groups = [_term_hashes(group) for group in identity_terms]
    vocabulary = np.unique(np.concatenate([telling.select("word").toArrow()["word"].to_numpy(), *groups]))

    sample = known.select("row", "toxic").orderBy("row").limit(sample_rows).toArrow()
    words_table = labelled.sparkSession.createDataFrame(pa.table({"word": vocabulary}))
    last = sample["row"][-1].as_py()
    cells = known.where(F.col("row") <= last).mapInArrow(words, found.schema).join(F.broadcast(words_table), "word", "left_semi").select("row", "word").toArrow()
    ids, first = np.unique(sample["row"].to_numpy(), return_index=True)
    rows = np.searchsorted(ids, cells["row"].to_numpy())
    columns = np.searchsorted(vocabulary, cells["word"].to_numpy())
    labels = sample["toxic"].to_numpy()[first].astype(float)
    weights, bias = _fit(rows, columns, labels, len(vocabulary), _swaps(columns, vocabulary, groups), bias)
    return ToxicityModel(vocabulary, weights, bias)


def _swaps(columns: np.ndarray, vocabulary: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """``(term, other term, number of texts)`` for every swap of an identity term that occurs in the sample.

    Swapping one word for another changes a sum of word weights by their difference, so the penalty
    needs the number of swapped copies only.
    """
    texts = np.bincount(columns, minlength=len(vocabulary))
    out = [(a, b, texts[a]) for group in groups for a in np.searchsorted(vocabulary, group) for b in np.searchsorted(vocabulary, group) if a != b and texts[a]]
    return np.array(out, dtype=np.int64).reshape(-1, 3)


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, swaps: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Gradient steps, each scaled by the past gradients of its weight."""
    weights, seen = np.zeros(width + 1), np.full(width + 1, 1e-8)
    weights[-1] = bias
    a, b, texts = swaps.T
    for _ in range(600):
        logits = weights[-1] + np.bincount(rows, weights[columns], len(labels))
        error = 1 / (1 + np.exp(-logits)) - labels
        gradient = np.append(np.bincount(columns, error[rows], width), error.sum())
        gradient[:-1] += 0.05 * weights[:-1]
        change = COUNTERFACTUAL_WEIGHT * texts * (weights[a] - weights[b])
        gradient += np.bincount(a, change, width + 1) - np.bincount(b, change, width + 1)
        seen += gradient**2
        weights -= 0.5 * gradient / np.sqrt(seen)
    return weights[:-1], float(weights[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``toxicity`` between 0 and 1, from the whole text alone.

    Null and empty texts get the score of a text without telling words. A column already named
    ``toxicity`` is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots = np.zeros(1 << 16, bool)
        slots[model.words & 0xFFFF] = True
        for texts in batches:
            scores = []
            for part in row_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                hashes, bounds = row_words(pc.utf8_lower(part["text"].cast(pa.large_string())), NOT_LETTERS, lower=False)
                hashes = hashes.view(np.int64)
                maybe = np.flatnonzero(slots[hashes & 0xFFFF])
                at = np.minimum(np.searchsorted(model.words, hashes[maybe]), max(len(model.words) - 1, 0))
                hit = model.words[at] == hashes[maybe] if len(model.words) else np.zeros(0, bool)
                rows = np.searchsorted(bounds, maybe[hit], side="right") - 1
                pairs = np.unique(np.stack([rows, at[hit]]), axis=1)
                logits = model.bias + np.bincount(pairs[0], model.weights[pairs[1]], part.num_rows)
                scores.append(1 / (1 + np.exp(-logits)))
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return documents.withColumn("toxicity", F.arrow_udf(run, "double")("text"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_from_labels(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fifth; a repeated label counts as toxic if one row says so.

    Of more than ``labelled_rows`` labels, about that many are taken, chosen by a hash of the id. They are
    few enough to broadcast, so the texts are read where they lie and never shuffled.
    """
    marks = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labelled_rows / max(marks.count(), 1)
    taken = marks.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share)
    return fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier fitted to the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_from_labels(documents, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
