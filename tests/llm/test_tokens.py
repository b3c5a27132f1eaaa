import base64
import hashlib
import os
from array import array

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsekit.llm.byte_bpe import PATTERN, decode_documents, encode_documents, read_vocabulary, tokenizer
from pulsekit.llm.token_counts import counter, token_counts
from pulsekit.sources.tables import read_table

RANKS, PIECES = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
ODD_TEXTS = [
    "", " ", "  ", "a ", " a", "a  b", "a\n b", "a \nb", "\n\n\n", "it's WE'RE I'm", "x  y", "　日本語 テスト", "<|endoftext|> <s></s>", "▁ a▁▁b ▁",
    "é" * 50, "🙂🙂 👩‍👩‍👧", "1234567 89", "a\tb\r\nc", "\x00\x01", "ab" * 3000, "=" * 5000, " " * 3000, "word " * 3000, "ﬁ ½ Ⅷ", "é x", "﻿x",
]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_vocabulary(RANKS).splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


text = st.text(st.one_of(st.sampled_from(" \n\tab'sé.1▁"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=400, deadline=None)
@given(st.lists(text, max_size=5))
def test_ids_equal_the_library_and_decode_to_the_text(library, texts):
    bpe = tokenizer(read_vocabulary(RANKS))
    for source, ids in zip(texts, bpe.encode(texts)):
        assert ids == library.encode_ordinary(source)
        assert bpe.decode(ids) == source.encode()


def test_neighbouring_bytes_are_looked_up_together(library, monkeypatch):
    """Single look-ups are for merged tokens only; most words of a corpus are rare, and their bytes are many."""
    looked_up = []

    class Merged(dict):
        def get(self, pair):
            looked_up.append(pair)
            return super().get(pair)

    bpe = tokenizer(read_vocabulary(RANKS))
    monkeypatch.setattr(bpe, "merged", Merged(bpe.merged))
    words = ["qxzjvk" * 5, "thheingble", "ciónmirabo"]
    merged = bpe.merge([word.encode() for word in words])
    assert [array("I", ids).tolist() for ids in merged] == [library.encode_ordinary(word) for word in words]
    gone = sum(len(word.encode()) for word in words) - sum(len(ids) // 4 for ids in merged)
    assert len(looked_up) <= 2 * gone


@settings(max_examples=400, deadline=None)
@given(text)
def test_counts_equal_the_library(pieces, source):
    assert counter(read_vocabulary(PIECES)).of(source) == len(pieces.encode(source))


def test_odd_texts(spark, library, pieces):
    rows = [*enumerate(ODD_TEXTS), (None, "x"), (0, ""), (99, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_tokens", "'x' as n_bytes")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    key = lambda row: str(tuple(row))

    encoded = encode_documents(documents, read_vocabulary(RANKS))
    ids = [(d, library.encode_ordinary(t or ""), t or "") for d, t in rows]
    expected = [(d, len(i), digest(",".join(map(str, i)).encode()), digest(t.encode()), i) for d, i, t in ids]
    assert sorted(map(key, encoded.collect())) == sorted(map(key, expected))
    assert sorted(map(key, decode_documents(encoded, read_vocabulary(RANKS)).collect())) == sorted(key((d, t or "")) for d, t in rows)

    counted = token_counts(documents, read_vocabulary(PIECES), limit=100)
    sizes = [(d, len((t or "").encode()), len(pieces.encode(t or ""))) for d, t in rows]
    assert sorted(map(key, counted.collect())) == sorted(key((*s, s[2] > 100)) for s in sizes)
    assert encode_documents(documents.limit(0), read_vocabulary(RANKS)).count() == token_counts(documents.limit(0), read_vocabulary(PIECES)).count() == 0


def test_whole_documents(spark, sf_tiny, library, pieces):
    documents = read_table(spark, sf_tiny, "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert {r.doc_id: r.token_ids for r in encode_documents(documents, read_vocabulary(RANKS)).collect()} == {d: library.encode_ordinary(t) for d, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts(documents, read_vocabulary(PIECES)).collect()} == {d: len(pieces.encode(t)) for d, t in texts.items()}
