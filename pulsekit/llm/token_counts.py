"""Token counts of whole texts without merging the words that are single tokens anyway."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.byte_bpe import read_vocabulary
from pulsekit.llm.hashing import row_slices
from pulsekit.sources.tables import read_table

SPACE = "▁"
REMEMBERED = 1_000_000


class TokenCounts(dict):
    """Number of tokens by word (the text after one space), filled from the vocabulary first.

    When the table is built, every vocabulary string that stands for a whole word is encoded alone;
    those that come out as one token are entered with the count 1. The other words are merged by the
    model when first met. Words may be counted apart because no token reaches over the start of a
    word, which is checked against the vocabulary as well.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this vocabulary has tokens that reach over word starts")
        words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and len(piece) > 1 and piece[1] != SPACE]
        for word, ids in zip(words, self.model.encode(words, num_threads=1)):
            if len(ids) == 1:
                self[word] = 1
        self[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))  # a single space at the end

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word))
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = count
        return count

    def of(self, text: str) -> int:
        """Tokens of a whole text, as the model itself counts them."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # several spaces in a row belong to the word after them
            words = [word[1:] for word in re.findall(" +[^ ]*", " " + " ".join(words))]
        return sum(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounts:
    """One table per model and Python worker."""
    return TokenCounts(model)


def token_counts(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row, from its whole text.

    Begin, end and special tokens are not counted; their strings inside a text are ordinary text. Null
    text counts as empty. One row comes out for each row in; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model)
        for batch in batches:
            for part in row_slices(batch, "text"):
                tokens = pa.array([counts.of(text or "") for text in part["text"].to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents.select("doc_id", "text", size).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents for a 4,096-token context."""
    return token_counts(read_table(spark, tables_dir, "documents"), read_vocabulary("piece_bpe_32k.model"))
