"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.hashing import PIECE_BYTES, row_slices
from pulsekit.sources.tables import read_table

# The split pattern of the vocabulary files: each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a worker keeps, and their length: some 30 MB at most. Others are merged again where they occur.
REMEMBERED = 150_000
LONGEST = 40
ID_BITS = 20
MERGED_TOGETHER = 10_000
BARRIER = b"\xff"
NO_MERGE = MERGED_AWAY = -1


def _key(piece: str) -> str:
    """A pre-token under which its ids are kept: words, which follow a space, without it, others with one more."""
    return piece[1:] if piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1 else " " + piece


class RankQueue:
    """Positions waiting for a merge, grouped in a bucket per merge rank.

    A two-level bitmap marks the ranks whose bucket isn't empty, so finding the smallest one is a
    find-first-set on two integers, however many positions wait.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        """``ranks`` has the merge rank of every position, ``NO_MERGE`` where there is none."""
        self.buckets: dict[int, list[int]] = {}
        self.leaves: dict[int, int] = {}
        self.top = 0
        positions = np.flatnonzero(ranks != NO_MERGE)
        positions = positions[np.argsort(ranks[positions], kind="stable")]
        found, starts = np.unique(ranks[positions], return_index=True)
        positions = positions.tolist()
        for rank, (start, end) in zip(found.tolist(), pairwise([*starts.tolist(), len(positions)])):
            self.open(rank, positions[start])
            self.buckets[rank] += positions[start + 1 : end]

    def open(self, rank: int, position: int) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = [position]
        leaf = rank >> 6
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 63)
        self.top |= 1 << leaf

    def pop(self) -> tuple[int, list[int]]:
        """The smallest rank and its positions from left to right; only while ``top`` isn't 0."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        rank = (leaf << 6) + (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & bits - 1
        if not self.leaves[leaf]:
            self.top &= self.top - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for one vocabulary of ``base64(token) rank`` lines."""

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        if any(BARRIER in token for token in self.ranks if len(token) > 1):
            raise ValueError("this vocabulary merges a byte that no UTF-8 text has")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.bytes = np.array([self.ranks[bytes([value])] for value in range(256)])
        # What two neighbouring tokens merge into, by both ids in one number.
        self.merged: dict[int, int] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << ID_BITS | right] = rank
        # The same for two neighbouring bytes.
        self.merged_bytes = np.array([[self.ranks.get(bytes([left, right]), NO_MERGE) for right in range(256)] for left in range(256)])
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token: the pair with the lowest rank merges first, the leftmost on ties.

        All pre-tokens lie in one linked list, kept apart by a byte that merges with nothing, and share
        one queue, so each rank is looked up once for all of them.
        """
        rank_of = self.merged.get
        text = np.frombuffer(BARRIER.join(pieces) + BARRIER * 2, np.uint8)
        ids = self.bytes[text].tolist()
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text)))
        ranks = self.merged_bytes[text[:-1], text[1:]]
        waiting = ranks.tolist()
        queue = RankQueue(ranks)
        buckets, start = queue.buckets, queue.open
        while queue.top:
            rank, bucket = queue.pop()
            for number, at in enumerate(bucket):
                if waiting[at] != rank:
                    continue  # the pair at this position has changed since it was queued
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                waiting[gone] = None
                ids[gone] = MERGED_AWAY
                ids[at] = rank
                smaller = False
                waiting[at] = pair = rank_of(rank << ID_BITS | ids[end])
                if pair is not None:
                    smaller = pair < rank
                    if pair in buckets:
                        buckets[pair].append(at)
                    else:
                        start(pair, at)
                previous = before[at]
                if previous >= 0:
                    waiting[previous] = pair = rank_of(ids[previous] << ID_BITS | rank)
                    if pair is not None:
                        smaller = smaller or pair < rank
                        if pair in buckets:
                            buckets[pair].append(previous)
                        else:
                            start(pair, previous)
                if smaller and number + 1 < len(bucket):  # a smaller rank has come up and goes first
                    rest = bucket[number + 1 :]
                    if rank in buckets:
                        buckets[rank] += rest
                    else:
                        start(rank, rest[0])
                        buckets[rank] += rest[1:]
                    break

        left = np.array(ids[:-1])
        left = left[left != MERGED_AWAY].astype(np.uint32)
        ends = np.flatnonzero(left == self.bytes[BARRIER[0]])
        packed, size = left.tobytes(), left.itemsize
        return [packed[(start + 1) * size : end * size] for start, end in pairwise([-1, *ends.tolist()])]

    def _learn(self, pieces: set[str]) -> None:
        rest = {}
        for piece in pieces:
            key = _key(piece)
            if key not in self.known:
                rank = self.ranks.get(encoded := piece.encode())
                if rank is None:
                    rest[key] = encoded
                else:
                    self.known[key] = array("I", (rank,)).tobytes()
        for some in batched(rest.items(), MERGED_TOGETHER):
            keys, encoded = zip(*some)
            self.known.update(zip(keys, self.merge(encoded)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts.

        No pre-token reaches over a single space between two visible characters, so texts are cut there
        and each distinct word is split and merged once. A text in which a space touches other white
        space is split as a whole. Ids of words are kept, packed, for later texts.
        """
        before = len(self.known)
        rows = [text.split(" ") for text in texts]
        new = set(chain.from_iterable(rows)).difference(self.known)
        odd = {word for word in new if not word or word[0].isspace() or word[-1].isspace()}
        cuts = {word: self.split(" " + word) for word in new - odd}
        heads = []
        for text, row in zip(texts, rows):
            plain = odd.isdisjoint(row[1:]) and not (len(row) > 1 and row[0][-1:].isspace())
            heads.append(self.split(row[0] if plain else text))
            if not plain:
                del row[1:]
        self._learn(set(chain(chain.from_iterable(cuts.values()), chain.from_iterable(heads))))
        ids_of = self.known.__getitem__
        self.known.update((word, b"".join(map(ids_of, map(_key, cut)))) for word, cut in cuts.items() if len(cut) > 1)
        packed = (b"".join([*map(ids_of, map(_key, head)), *map(ids_of, row[1:])]) for head, row in zip(heads, rows))
        out = [array("I", ids).tolist() for ids in packed]
        for key in list(islice(reversed(self.known), len(self.known) - before)):  # the frequent ones came first and stay
            if len(self.known) > REMEMBERED or len(key) > LONGEST:
                del self.known[key]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> ByteBpe:
    """One tokenizer per vocabulary and Python worker, so later tasks find its tables filled."""
    return ByteBpe(vocabulary)


def encode_documents(documents: DataFrame, vocabulary: bytes, digests_only: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (hex digests of the decimal ids joined by
    commas and of the decoded bytes) and, unless ``digests_only``, the ids as ``token_ids``. Null text
    is read as empty and has no tokens; special tokens are neither added nor recognised. One row comes
    out for each row in, repeated or not; other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ("" if digests_only else ", token_ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(vocabulary)
        names = [str(i) for i in range(max(bpe.tokens) + 1)]
        for batch in batches:
            for part in row_slices(batch, "text", PIECE_BYTES):
                counts, of_ids, of_text, lists = [], [], [], []
                for ids in bpe.encode([text or "" for text in part["text"].to_pylist()]):
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                    if not digests_only:
                        lists.append(pa.array(ids, pa.int32()))
                columns = {"doc_id": part["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": of_ids, "decoded_sha256": of_text}
                if not digests_only:
                    offsets = pa.array([0, *map(int, _running(counts))], pa.int32())
                    columns["token_ids"] = pa.ListArray.from_arrays(offsets, pa.concat_arrays(lists))
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _running(counts: list[int]) -> Iterator[int]:
    total = 0
    for count in counts:
        total += count
        yield total


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Turn ``doc_id, token_ids`` back into ``doc_id, text``; null ids give null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(vocabulary)
        for batch in batches:
            texts = [None if ids is None else bpe.decode(ids).decode("utf-8", "replace") for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the multilingual vocabulary."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_vocabulary("byte_bpe_multi_50k.tiktoken"), digests_only=True)
