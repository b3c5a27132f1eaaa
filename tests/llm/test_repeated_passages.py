import random

from pulsekit.llm.repeated_passages import remove_repeated_passages, repeated_passages

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3000)]


def prose(sentences):
    """Made-up sentences of 8 to 14 random words."""
    return [" ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "." for _ in range(sentences)]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_later_copies_of_a_passage_are_cut_and_nothing_else(spark):
    shared = prose(6)
    own = [prose(10) for _ in range(5)]
    rows = [(i, " ".join(o[:4] + shared + o[4:]), "kept") for i, o in enumerate(own[:4])]
    rows += [(4, " ".join(own[4]), "kept"), (5, " ".join(shared), None), (6, None, None), (7, "", None), (8, "Short. Short. Short.", None)]
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert got[0].text == rows[0][1]
    for i in (1, 2, 3):
        assert got[i].text == " ".join(own[i]) and got[i].start == "kept"
    assert got[5].text == ""
    assert [got[i].text for i in (4, 6, 7, 8)] == [rows[i][1] for i in (4, 6, 7, 8)]


def test_stretches_name_bytes_and_the_first_document(spark):
    passage = " ".join(prose(4)) + " "
    before = "Ünïcödé 日本語 starts this text, which is otherwise its own. "
    rows = [(9, before + passage + " ".join(prose(3)), None), (2, passage + " ".join(prose(3)), None)]
    (only,) = repeated_passages(table(spark, rows)).collect()
    assert (only.doc_id, only.first_doc_id) == (9, 2)
    assert rows[0][1].encode()[only.start : only.end].decode() == passage


def test_a_passage_repeated_within_one_text(spark):
    passage, rest = " ".join(prose(4)), prose(6)
    text = " ".join([passage, *rest[:3], passage, *rest[3:]])
    (got,) = remove_repeated_passages(table(spark, [(1, text, None)])).collect()
    assert got.text == " ".join([passage, *rest])


def test_case_and_punctuation_do_not_hide_a_copy_without_end_marks(spark):
    words = rng.choices(WORDS, k=200)
    rows = [(1, " ".join(words), None), (2, "before it " + ", ".join(w.upper() for w in words), None)]
    found = repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in found} == {2}
    assert sum(r.end - r.start for r in found) > 0.7 * len(rows[1][1])


def test_repeated_rows_shared_ids_and_empty_tables(spark):
    passage = " ".join(prose(5))
    rows = [(1, passage, "a"), (1, passage, "a"), (None, passage, "b"), (1, passage + " " + " ".join(prose(2)), "c")]
    got = [r.text for r in sorted(remove_repeated_passages(table(spark, rows)).collect(), key=lambda r: r.start)]
    assert len(got) == 4 and got[2] == ""
    assert sum(passage in text for text in got) in (1, 2)  # the repeated row counts as one document
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_against_all_word_runs(spark):
    """Passages that begin and end within sentences, held against every run of 20 words seen before."""
    passages = [" ".join(prose(8)).split()[3:][: rng.randint(51, 60)] for _ in range(40)]
    rows = []
    for i in range(120):
        before, after = (" ".join(prose(4)).split() for _ in range(2))
        rows.append((i, " ".join(before[:-5] + passages[i % 40] + after[5:]), None))
    cut = {i: set() for i, _, _ in rows}
    for r in repeated_passages(table(spark, rows)).collect():
        text = rows[r.doc_id][1]
        cut[r.doc_id] |= set(range(len(text[: r.start].split()), len(text[: r.end].split())))
    seen, shares = set(), []
    for i, text, _ in rows:
        words = [w.strip(".").lower() for w in text.split()]
        grams = [tuple(words[at : at + 20]) for at in range(len(words) - 19)]
        repeated = {at + j for at, gram in enumerate(grams) if gram in seen for j in range(20)}
        seen |= set(grams)
        assert cut[i] <= repeated
        if repeated:
            shares.append(len(cut[i]) / len(repeated))
    assert len(shares) == 80 and min(shares) > 0.3 and sum(shares) / len(shares) > 0.75
