import pytest

import corpus_pipeline
from vitrina.llm.mixing import mix_sources, source_targets
from tests.llm.helpers import DOCS, docs, prose


def plain_targets(sizes, weights):
    """Share out step by step, taking away what exceeds three times a size."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        share = left / sum(weight[source] for source in open_sources)
        full = {source for source in open_sources if weight[source] * share > 3 * sizes[source]}
        for source in full or open_sources:
            targets[source] = 3 * sizes[source] if full else weight[source] * share
            left -= targets[source]
        open_sources -= full or open_sources
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 90, None: 400}, {"a": 5}, {"a": 0, "b": 7}, {"a": 1, "b": 1, "c": 1000, "d": 2}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (5, 2, 1))
    assert {row.source: row.target for row in found.collect()} == pytest.approx(plain_targets(sizes, (5, 2, 1)))


def plain_queue(rows, targets, order):
    """Words taken of each row by serving documents one time after another."""
    sizes, served, queue = {}, {}, []
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for place in order:
        _, text, _, source = rows[place]
        size = len((text or "").split())
        served[source] = served.get(source, 0) + size
        queue += [((served[source] + turn * sizes[source]) / targets[source], size, place) for turn in range(3) if size]
    left, taken = sum(sizes.values()), dict.fromkeys(order, 0)
    for time in sorted({time for time, *_ in queue}):
        done = [(size, place) for at, size, place in queue if at == time]
        if (left := left - sum(size for size, _ in done)) < 0:
            break
        for size, place in done:
            taken[place] += size
    return taken


@pytest.mark.parametrize("rows", [
    [(1, "one two three four five", None, "a")],
    [(1, prose(1, 50), None, "a"), (2, prose(2, 20), None, "b"), (3, prose(3, 10), None, "c")],
    [(i, prose(i, 9), None, "a") for i in range(20)] + [(50, "", None, "b"), (51, None, None, "b")],
    [(1, "", None, "a"), (2, None, None, None)],
    [(i, prose(i, 1 + i * 7 % 30), None, ("a", "b", "c", None)[i * i % 4]) for i in range(300)] + [(301, prose(5, 400), None, "d")],
])
def test_words_taken_equal_a_plain_queue(spark, rows):
    found = mix_sources(docs(spark, rows)).collect()
    hashes = {row.doc_id: row.hash for row in docs(spark, rows).selectExpr("doc_id", "xxhash64(doc_id) hash").collect()}
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(range(len(rows)), key=lambda place: hashes[rows[place][0]])
    taken = plain_queue(rows, plain_targets(sizes, (5, 2, 1)) if sum(sizes.values()) else sizes, order)
    assert {row.doc_id: row.taken for row in found} == {rows[place][0]: words for place, words in taken.items()}


def test_shares_come_near_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 5 + i % 40), None, "big" if i % 3 else (None, "small")[i % 2]) for i in range(3000)] + [(9000, None, None, "big"), (9001, "", None, None)]
    first, again = (sorted(mix_sources(docs(spark, rows).repartition(n)).collect(), key=lambda row: row.doc_id) for n in (3, 5))
    assert first == again and len(first) == len(rows)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in first)
    for target in {row.target for row in first}:
        assert sum(row.taken for row in first if row.target == target) == pytest.approx(target, rel=0.01)
    assert mix_sources(docs(spark, [])).count() == 0


def test_pipeline_on_small_tables(spark, tmp_path):
    copied, leaked = prose(1050, 80), prose(1060, 40)
    # Made-up junk: every word carries symbols.
    rows = [(i, prose(i, 90) if i % 4 else prose(i, 90).replace(" ", "$$$ "), "aa", f"s{i % 3}") for i in range(400)]
    rows += [(500, copied, "aa", "s0"), (501, copied + " end", "aa", "s1"), (502, f"{prose(1061, 60)} {leaked}", "aa", "s0"), (503, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs_.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_ = stage(spark, docs_, str(tmp_path))
        assert docs_.columns == columns
        kept.append({row.doc_id for row in docs_.select("doc_id").collect()})
    assert not any(i in kept[0] for i in range(0, 400, 4)) and sum(i in kept[0] for i in range(400) if i % 4) > 290
    assert 503 not in kept[1] and {500, 501, 502} <= kept[1]
    assert kept[1] - kept[2] == {501} and kept[2] - kept[3] == {502}
    assert corpus_pipeline.run(spark, str(tmp_path)).where("repeats > 0").count() > 0
