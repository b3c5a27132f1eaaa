import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.llm.sharding import document_shards_job, hilbert_index, hilbert_shards, write_shards
from pulsekit.sources.tables import read_table


@pytest.mark.parametrize("dimensions,bits", [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(2 ** (bits * dimensions)))
    walk = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(walk, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_equal_gapless_and_compact(spark, tmp_path):
    rows = spark.range(4000).select("id", (F.col("id") * 37 % 1009).alias("size"), F.concat(F.lit("host"), F.col("id") * 11 % 97).alias("host"), F.lit("x").alias("shard"))
    got = hilbert_shards(rows, ["size", "host"], 16)
    placed = got.collect()
    assert sorted(r.id for r in placed) == list(range(4000))
    for shard in range(16):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(250))
    spread = np.mean([np.ptp([r["size"] for r in placed if r.shard == shard]) for shard in range(16)])
    assert spread < 0.6 * 1009
    write_shards(got, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().where("count = 250").count() == 16


def test_repeated_rows_nulls_and_small_tables(spark):
    rows = spark.createDataFrame([(1, None, "a")] * 50 + [(None, 2.0, None)] * 3 + [(2, float("nan"), "é")], "doc_id long, size double, lang string")
    placed = hilbert_shards(rows, ["size", "lang"], 7).collect()
    counts = Counter(r.shard for r in placed)
    assert len(placed) == 54 and set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    few = [r.shard for r in hilbert_shards(rows.limit(3), ["size"], 7).collect()]
    assert len(few) == len(set(few)) == 3
    assert hilbert_shards(rows.limit(0), ["size", "lang"], 7).count() == 0


def test_texts_with_a_long_common_start_are_told_apart(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("common_crawl_"), F.col("id") * 37 % 8).alias("source"))
    placed = hilbert_shards(rows, ["source"], 8).collect()
    assert len({(r.source, r.shard) for r in placed}) == 8


def test_shards_of_all_documents(spark, sf_small):
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()}
    rows = document_shards_job(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]), "rows", None)
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(40)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
