import numpy as np

from vitrina.llm.components import components
from vitrina.llm.near_duplicates import near_duplicates
from vitrina.llm.words import Words, windows
from tests.llm.helpers import by_id, docs, prose


def shingles(text, size=3):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, percent):
    """Component of each id by comparing all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def edited(text, step, mark):
    return " ".join(f"{word}{mark}" if i % step == step - 1 else word for i, word in enumerate(text.split()))


def test_groups_equal_all_pairs_comparison(spark):
    base = prose(1, 300)
    rows = [(i, edited(base, 40 + i, f"q{i}")) for i in range(10, 60)]
    rows += [(i, base) for i in range(60, 80)] + [(i, prose(i, 50)) for i in range(100, 130)]
    rows += [(200, "one two"), (201, "ONE two"), (202, "one"), (203, ""), (204, None), (205, " \n ")]
    found = by_id(near_duplicates(docs(spark, rows), shingle=3, percent=85))
    assert {doc_id: row.component_id for doc_id, row in found.items()} == plain_groups(rows, 85)
    assert all(row.kept == (row.component_id == doc_id) for doc_id, row in found.items())
    assert found[200].n_shingles == 1 and found[203].n_shingles == found[204].n_shingles == 0


def test_null_and_repeated_ids_and_no_rows(spark):
    text = prose(3, 40)
    found = near_duplicates(docs(spark, [(5, text), (5, text), (None, text), (9, text)])).collect()
    assert sorted((row.doc_id or 0, row.component_id, row.kept) for row in found) == [(0, None, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a int, b int")
    assert {row.node: row.root for row in components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_word_hashes_follow_words_not_place():
    import pyarrow as pa
    words = Words(pa.array(["The cat", None, "", "a\tTHE\n the cat"]))
    hashes = words.hashes()
    assert words.first.tolist() == [0, 2, 2, 2, 6]
    assert hashes[0] == hashes[3] == hashes[4] and hashes[1] == hashes[5] != hashes[0]
    assert len(windows(hashes[:2], 3)) == 1 and len(np.unique(windows(hashes, 2))) == 5 - 1
