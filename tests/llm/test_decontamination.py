import random

from pulsekit.llm.decontamination import edits_within, leaked_items, may_match, without_leaks

rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(2000)]


def sentence(n):
    return " ".join(rng.choices(WORDS, k=n))


def edited(text, share):
    """The text with some words replaced, dropped or doubled."""
    words = text.split()
    for _ in range(max(1, int(share * len(words)))):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice(([rng.choice(WORDS)], [], [words[at]] * 2))
    return " ".join(words)


def fewest_edits(item, passage):
    row = [0] * (len(passage) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(passage, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edits_within_equals_the_full_table():
    for _ in range(300):
        a, b = ("".join(rng.choices("ab c", k=rng.randint(low, 90))) for low in (1, 0))
        assert edits_within(a, b) == fewest_edits(a, b)


def test_only_pairs_with_too_many_edits_are_ruled_out():
    items = ["".join(rng.choices("abcdeé 日", k=rng.randint(1, 200))) for _ in range(400)]
    noise = lambda: "".join(rng.choices("abcdeé 日", k=rng.randint(0, 60)))
    passages = [noise() + "".join(c for c in item if rng.random() > rng.choice((0.02, 0.15, 0.5))) + noise() for item in items]
    possible = may_match(items, passages, 0.2)
    few = [fewest_edits(item, passage) <= 0.2 * len(item) for item, passage in zip(items, passages)]
    assert 0 < sum(few) < len(items) and all(possible[i] for i, near in enumerate(few) if near)
    strangers = ["".join(rng.choices("vwxyz", k=300)) for _ in items]
    assert not may_match(items, strangers, 0.2).any()


def test_leaks_are_found_and_clean_documents_are_left_alone(spark):
    items = [(i, sentence(rng.randint(10, 60)).capitalize()) for i in range(120)]
    rows = []
    for i, text in items:
        changed = text if i % 2 else edited(text, 0.05)
        rows.append((i, f"{sentence(rng.randint(0, 300))} {changed.upper() if i % 3 else changed}! {sentence(40)}", "leak"))
    rows += [(1000 + i, sentence(400), "clean") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (500, None), (501, ""), (502, "too short"), items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents, benchmark).collect()}
    assert found <= {(i, i) for i, _ in items}
    assert {i for i, _ in items if i % 2} <= {i for i, _ in found}
    assert len(found) >= 0.95 * len(items)
    left = without_leaks(documents, benchmark)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {d for d, _, _ in rows} - {d for d, _ in found}


def test_odd_rows_and_empty_tables(spark):
    item = sentence(20)
    documents = spark.createDataFrame([(1, None), (2, ""), (None, item), (3, item), (3, item), (3, "other"), (4, "x" * 500_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = leaked_items(documents, benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.edits) for r in found) == [("3", 7, 0), ("None", 7, 0)]
    assert sorted(str(r.doc_id) + str(r.text)[:5] for r in without_leaks(documents, benchmark).collect()) == ["1None", "2", "3other", "4xxxxx"]
    assert leaked_items(documents.limit(0), benchmark).count() == 0
    assert leaked_items(documents, benchmark.limit(0)).count() == 0
    assert without_leaks(documents, benchmark.limit(0)).count() == documents.count()


def test_copies_without_their_start_or_with_edits_all_over_are_found(spark):
    """Made-up items; every copy differs from its item by less than a fifth."""
    items, rows = [], []
    for i in range(160):
        words = sentence((30, 59, 100, 140)[i % 4]).split()
        copy, n = list(words), len(words)
        if i % 8 < 4:
            copy = copy[n // 8 :]
        else:
            for at in rng.sample(range(n), n // 7):
                copy[at] = rng.choice(WORDS)
        items.append((i, " ".join(words)))
        rows.append((i, f"{sentence(rng.randint(0, 90))} {' '.join(copy)} {sentence(50)}"))
    near = {i for (i, item), (_, text) in zip(items, rows) if edits_within(item, text) <= 0.2 * len(item)}
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents, benchmark).collect()}
    assert found <= {(i, i) for i in near}
    assert len(near) >= 150 and len(found) >= 0.98 * len(near)


def test_short_items_are_found_as_exact_runs_of_words(spark):
    """Made-up questions of one to nine words, each a sentence at another place of its document."""
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 10)]
    rows = [(n, f"{sentence(7 * n + n % 5)}. {text.upper()}? {sentence(n - 1)}") for n, text in items]
    rows.append((20, sentence(50)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for more in ([], [(50, sentence(30))]):
        benchmark = spark.createDataFrame(items + more, "item_id long, text string")
        found = {(r.doc_id, r.item_id, r.edits) for r in leaked_items(documents, benchmark).collect()}
        assert found == {(n, n, 0) for n, _ in items}


def test_very_short_items_count_only_as_whole_sentences(spark):
    texts = ["I said yes to them.", "Yes.", "Is it? Yes! It is.", "first line\nyes\nlast line", "yes", "Who wrote it? Nobody knows", "ask who wrote it today"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Who wrote it?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)}
