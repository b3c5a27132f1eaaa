"""Benchmark items that leaked into documents, also with edits.

The CGK embedding walks over a word sequence: at step j it notes the current word, and a random bit
of (j, word) decides whether to move on. Two sequences a few edits apart walk in step again soon
after each edit, so their notes agree at most steps: edit distance becomes Hamming distance. Sampling
a few steps of the walk gives a locality-sensitive hash; several walks with several samples each
reach the wanted recall, and every hit is confirmed by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.hashing import NOT_WORDS, mix, row_slices, span_hashes, text_bytes, word_spans
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

# A document is probed at every STRIDE-th word, and an item is indexed from every word at which a window still fits.
STRIDE = 6
# Window sizes in words, from the start of a probe on. An item takes each size that fits STRIDE times, so that a probe
# meets one of its windows wherever the copy stands; small windows find room between scattered edits.
CLASSES = (5, 10, 20)
WALKS = 3
SAMPLES = 4
COORDINATES = 5
# Keys on fewer different words are met all over a language. An item goes without them, unless it has no others
# or is so short that it needs every key.
TELLING_WORDS = 4
# Items with fewer words stand in many texts by chance. They count only where they are a whole sentence or line.
PHRASE_WORDS = 5
FILTER_BITS = 26
FIRST_BITS = 20
SLACK = 8
PIECE_CHARS = 64
PIECES_AT_ONCE = 4096
ITEMS = "item_id long, item string, words int, classes array<int>, keys array<long>, places array<int>"
PASSAGES = "doc_id long, text_key long, passage string, keys array<long>, places array<int>"
LEAKS = "doc_id long, text_key long, item_id long, edits int, item_chars int"


@cache
def _samples() -> dict[tuple[int, int], list[list[tuple[int, np.uint64]]]]:
    """Per walk and window size, the sampled steps with a factor each; a walk moves on at every second step."""
    rng = np.random.default_rng(11)
    factor = lambda: np.uint64(rng.integers(0, 2**63)) * np.uint64(2) + np.uint64(1)
    steps = lambda c: rng.choice(int(1.5 * c) - 1, COORDINATES, replace=False)
    return {(walk, c): [[(int(i), factor()) for i in steps(c)] for _ in range(SAMPLES)] for walk in range(WALKS) for c in CLASSES}


def _window_keys(words: np.ndarray, starts: np.ndarray, classes: list[int]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """``(class, key of every window, the words it rests on)`` for each walk and sample, for windows that begin at ``starts``."""
    samples = _samples()
    padded = np.append(words, np.zeros(2 * CLASSES[-1], np.uint64))
    for walk in range(WALKS):
        symbols = (mix(padded + np.uint64(walk)) >> np.uint64(32)).astype(np.uint32)
        at = starts.copy()
        notes = []
        for step in range(int(1.5 * max(classes))):
            notes.append(symbols[at])
            at += (notes[-1] >> np.uint32(step)) & np.uint32(1)
        for c in classes:
            for sample in samples[walk, c]:
                yield c, sum(notes[step] * factor for step, factor in sample), [notes[step] for step, _ in sample]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    starts, ends = word_spans(data, offsets, NOT_WORDS)
    return data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def leaked_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Benchmark items found in documents with at most ``max_edits`` edits per character of the item.

    Case, punctuation and white space are ignored. Returns ``doc_id, text_key, item_id, edits,
    item_chars``, one row per document and item with the fewest edits; ``text_key`` is ``xxhash64`` of
    the text, which tells rows with the same ``doc_id`` apart.

    Items with fewer than ten words are found where their whole word sequence stands unchanged, those with
    fewer than five only where it makes up a whole sentence or line. Items without words or text are not
    searched. Null and empty documents match nothing; empty tables give an empty result. Repeated rows
    count once, and other columns are ignored.

    An item is recognised by any part of it, so a copy may lack its start or its end. The passage that is
    then checked reaches as far to both sides as the item can with all its edits.

    Item keys reach the tasks as a bit table of fixed size (8 MB). It only saves shuffling windows that
    match no item; with very many items it lets more through, and the join decides.
    """
    texts = benchmark.select("item_id", "text").where("text is not null").distinct()
    # An inserted word takes two characters at least, its own and a space.
    margin = (F.char_length("item") * max_edits / 2).cast("int") + SLACK
    items = materialize(texts.mapInArrow(_item_keys, ITEMS).withColumn("item_key", F.xxhash64("item")).withColumn("margin", margin))
    reach = items.agg(F.max(F.col("words") + F.col("margin"))).first()[0]
    if not reach:
        return documents.sparkSession.createDataFrame([], LEAKS)
    classes = sorted(row["class"] for row in items.select(F.explode("classes").alias("class")).distinct().collect())
    lengths = sorted(row["words"] for row in items.where("size(classes) = 0").select("words").distinct().collect())
    keys = items.select("item_key", F.explode(F.arrays_zip("keys", "places")).alias("k")).select("item_key", "k.keys", "k.places").toDF("item_key", "key", "inside")
    slot = lambda shift: F.shiftrightunsigned("key", shift).bitwiseAND(2**FILTER_BITS - 1).cast("int")
    slots = F.explode(F.array(slot(64 - FILTER_BITS), slot(64 - 2 * FILTER_BITS)))
    table = np.zeros(2**FILTER_BITS, bool)
    table[keys.select(slots.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    packed = documents.sparkSession.sparkContext.broadcast(np.packbits(table))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed.value).view(bool)
        coarse = known.reshape(2**FIRST_BITS, -1).any(axis=1)
        mask = np.uint64(2**FILTER_BITS - 1)
        for batch in batches:
            for part in row_slices(batch, "text"):
                data, starts, ends, words, bounds = _words(part["text"])
                if not len(words):
                    continue
                rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                at, found = [], []
                for begin, key in _probes(words, rows, bounds, _sentence_starts(data, starts, ends, bounds), classes, lengths):
                    hit = np.flatnonzero(coarse[key >> np.uint64(64 - FIRST_BITS)])
                    hit = hit[known[key[hit] >> np.uint64(64 - FILTER_BITS)]]
                    hit = hit[known[(key[hit] >> np.uint64(64 - 2 * FILTER_BITS)) & mask]]
                    at.append(begin[hit])
                    found.append(key[hit])
                at, found = np.concatenate(at), np.concatenate(found)
                if len(at):
                    yield _around(part, data, starts, ends, bounds, rows, at, found, reach)

    source = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    near = materialize(source.mapInArrow(passages, PASSAGES).withColumn("passage_id", F.monotonically_increasing_id()))
    hits = near.select("passage_id", F.explode(F.arrays_zip("keys", "places")).alias("k")).select("passage_id", F.col("k.keys").alias("key"), "k.places")
    start = F.col("places") - F.col("inside")
    pairs = hits.join(keys, "key").groupBy("passage_id", "item_key").agg(F.min(start).alias("first"), F.max(start).alias("last"))
    by_item = items.select("item_key", "item_id", "item", "words", "margin")
    low = F.greatest(F.col("first") - F.col("margin"), F.lit(0))
    span = F.slice(F.split("passage", " "), low + 1, F.col("last") + F.col("words") + F.col("margin") - low)
    return (
        pairs.join(by_item, "item_key")
        .join(near.select("passage_id", "doc_id", "text_key", "passage"), "passage_id")
        .select("doc_id", "text_key", "item_id", "item", F.array_join(span, " ").alias("passage"))
        .mapInArrow(_checker(max_edits), LEAKS)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.min("edits").alias("edits"), F.max("item_chars").alias("item_chars"))
    )


def _sentence_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a sentence, line or text begins at each word; one more entry stands for the end."""
    marks = np.cumsum(np.isin(data, np.frombuffer(b".!?\n", np.uint8)))
    begins = np.ones(len(starts) + 1, bool)
    begins[1:-1] = marks[starts[1:]] > marks[ends[:-1] - 1]
    begins[bounds] = True
    return begins


def _probes(
    words: np.ndarray, rows: np.ndarray, bounds: np.ndarray, sentence: np.ndarray, classes: list[int], lengths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and keys to look up: windows from every ``STRIDE``-th word on, and runs of the given lengths from every word on."""
    number = np.arange(len(words))
    if classes:
        begin = np.flatnonzero((number - bounds[rows]) % STRIDE == 0)
        for _, key, _ in _window_keys(words, begin, classes):
            yield begin, key
    for length in lengths:
        begin = np.flatnonzero(number + length <= bounds[rows + 1])
        if length < PHRASE_WORDS:
            begin = begin[sentence[begin] & sentence[begin + length]]
        yield begin, span_hashes(words, begin, begin + length)


def _around(
    part: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rows: np.ndarray, at: np.ndarray, keys: np.ndarray, reach: int
) -> pa.RecordBatch:
    """The words up to ``reach`` around the hits ``at``, once for all hits in the same stretch of a document."""
    order = np.argsort(at, kind="stable")
    at, keys = at[order], keys[order]
    row = rows[at]
    stretch = (at - bounds[row]) // reach
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(stretch) != 0)))
    cuts = np.append(first, len(at))
    low = np.maximum(at[first] - reach, bounds[row[first]])
    high = np.minimum(at[cuts[1:] - 1] + reach, bounds[row[first] + 1]) - 1
    places = at - np.repeat(low, np.diff(cuts))
    lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values) for values in (pa.array(keys.view(np.int64)), pa.array(places, pa.int32()))]
    take = pa.array(row[first])
    texts = pa.array([_joined(data, starts, ends, a, b) for a, b in zip(low, high)], pa.string())
    return pa.RecordBatch.from_arrays([part["doc_id"].take(take), part["text_key"].take(take), texts, *lists], ["doc_id", "text_key", "passage", "keys", "places"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, last: int) -> str:
    """Words ``first`` to ``last`` with single spaces between them."""
    return " ".join(data[a:b].tobytes().decode() for a, b in zip(starts[first : last + 1], ends[first : last + 1]))


def _item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item with its keys and the words at which they begin: of all its windows, or of the whole if it is short."""
    for batch in batches:
        for part in row_slices(batch, "text"):
            data, starts, ends, words, bounds = _words(part["text"])
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a == b:
                    continue
                fit = [c for c in CLASSES if c + STRIDE - 1 <= b - a]
                keys, places = _item_windows(words[a:b], fit) if fit else (span_hashes(words[a:b], np.array([0]), np.array([b - a])), np.array([0]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part["item_id"][i].as_py()], pa.int64()),
                        pa.array([_joined(data, starts, ends, a, b - 1)]),
                        pa.array([b - a], pa.int32()),
                        pa.array([fit], pa.list_(pa.int32())),
                        pa.array([keys.view(np.int64)]),
                        pa.array([places.astype(np.int32)]),
                    ],
                    ["item_id", "item", "words", "classes", "keys", "places"],
                )


def _item_windows(words: np.ndarray, fit: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of an item that tell it apart, and the words at which they begin."""
    begin = np.arange(len(words) - fit[0] + 1)
    windows = []
    for c, key, noted in _window_keys(words, begin, fit):
        different = 1 + np.count_nonzero(np.diff(np.sort(noted, axis=0), axis=0), axis=0)
        windows.append([x[: len(words) - c + 1] for x in (key, begin, different)])
    keys, places, different = (np.concatenate(x) for x in zip(*windows))
    telling = different >= (min(TELLING_WORDS, different.max()) if len(fit) > 1 else 0)
    return keys[telling], places[telling]


def edits_within(item: str, passage: str) -> int:
    """Fewest character edits that turn ``item`` into some part of ``passage`` (bit-parallel, exact)."""
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | (1 << i)
    top, every = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, score = every, 0, len(item)
    best = score
    for char in passage:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more, less = down | (~(diagonal | up) & every), up & diagonal
        score += bool(more & top) - bool(less & top)
        best = min(best, score)
        more, less = (more << 1) & every, (less << 1) & every
        up, down = less | (~(diagonal | more) & every), more & diagonal
    return best


def may_match(items: list[str], passages: list[str], max_edits: float) -> np.ndarray:
    """Whether each item can lie in its passage with at most ``max_edits`` edits per character.

    If a whole item does, then so does one of its pieces of up to 64 characters. All pieces are compared
    side by side, one bit per character. Characters share 128 codes, which can only let more through.
    """
    pieces, owners = [], []
    for i, item in enumerate(items):
        step = -(-len(item) // -(-len(item) // PIECE_CHARS))
        pieces += [item[at : at + step] for at in range(0, len(item), step)]
        owners += [i] * (len(pieces) - len(owners))
    owners = np.array(owners)
    lengths = np.array([len(piece) for piece in pieces])
    codes = [np.frombuffer(passage.encode("utf-32-le"), np.uint32) % 127 + 1 for passage in passages]
    sizes = np.array([len(code) for code in codes])
    order = np.argsort(sizes[owners], kind="stable")
    possible = np.zeros(len(items), bool)
    for start in range(0, len(order), PIECES_AT_ONCE):
        rows = order[start : start + PIECES_AT_ONCE]
        width = len(rows)
        places = np.zeros((width, 128), np.uint64)
        letters = np.frombuffer("".join([pieces[row] for row in rows]).encode("utf-32-le"), np.uint32) % 127 + 1
        row_of = np.repeat(np.arange(width), lengths[rows])
        bit = np.arange(len(letters)) - np.repeat(np.cumsum(lengths[rows]) - lengths[rows], lengths[rows])
        np.bitwise_or.at(places, (row_of, letters), np.uint64(1) << bit.astype(np.uint64))
        text = np.zeros((sizes[owners[rows[-1]]], width), np.intp)  # code 0 pads shorter passages and equals nothing
        for column, row in enumerate(rows):
            text[: sizes[owners[row]], column] = codes[owners[row]]
        text += np.arange(width) * 128
        score = lengths[rows].copy()
        top = (score - 1).astype(np.uint64)
        best, one = score.copy(), np.uint64(1)
        up, down = np.full(width, ~np.uint64(0)), np.zeros(width, np.uint64)
        places = places.reshape(-1)
        for at in text:
            equal = places[at]
            diagonal = (((equal & up) + up) ^ up) | equal | down
            more, less = down | ~(diagonal | up), up & diagonal
            score += ((more >> top) & one).astype(np.int64)
            score -= ((less >> top) & one).astype(np.int64)
            np.minimum(best, score, out=best)
            more, less = more << one, less << one
            up, down = less | ~(diagonal | more), more & diagonal
        possible[owners[rows[best <= max_edits * lengths[rows]]]] = True
    return possible


def _checker(max_edits: float):
    """Keep the pairs with few enough edits: most others are ruled out together, the rest is counted exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "passage"):
                part = part.filter(pa.array(may_match(part["item"].to_pylist(), part["passage"].to_pylist(), max_edits)))
                items = part["item"].to_pylist()
                edits = np.array([edits_within(item, passage) for item, passage in zip(items, part["passage"].to_pylist())], np.int32)
                chars = np.array([len(item) for item in items], np.int32)
                columns = [*part.select(["doc_id", "text_key", "item_id"]).columns, pa.array(edits), pa.array(chars)]
                found = pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "item_id", "edits", "item_chars"])
                yield found.filter(pa.array(edits <= max_edits * chars))

    return run


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = leaked_items(documents, benchmark, max_edits).select("text_key").distinct()
    keyed = documents.select(F.struct(*documents.columns).alias("row"))
    return keyed.join(leaks, F.xxhash64("row.text") == F.col("text_key"), "left_anti").select("row.*")


def leaked_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return leaked_items(documents, benchmark).drop("text_key")
