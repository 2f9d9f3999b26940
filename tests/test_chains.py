"""Chains of any length against a plain walk over the same pages."""

from vitrina.operators.chains import PageGraph

LINKS = "url string, has_html boolean, n_cards int, next_url string"


def walk(pages, start):
    """Pages in order, how the walk ends, and where a cycle is entered."""
    seen, url = [], start
    while True:
        if url in seen:
            return seen, "cycle", url
        if url not in pages:
            return seen, "missing", None
        has_html, cards, following = pages[url]
        seen.append(url)
        end = "failed" if not has_html else "empty" if not cards else "last" if following is None else None
        if end:
            return seen, end, None
        url = following


def test_chains_equal_a_plain_walk(spark):
    pages = {f"long{i}": (True, 3, f"long{i + 1}") for i in range(70)} | {"long70": (True, 3, None)}
    pages |= {f"tail{i}": (True, 1, f"tail{i + 1}") for i in range(9)} | {"tail9": (True, 1, "ring3")}
    pages |= {f"ring{i}": (True, 2, f"ring{(i + 1) % 5}") for i in range(5)} | {"self": (True, 1, "self"), "side": (True, 1, "ring0")}
    pages |= {"a": (True, 1, "gone"), "b": (True, 1, "down"), "down": (False, 0, None), "c": (True, 1, "bare"), "bare": (True, 0, "long1")}
    jobs = {"long0": 2, "long40": 1, "long70": 1, "tail0": 3, "tail5": 1, "ring1": 1, "side": 2, "self": 1, "a": 1, "b": 1, "c": 4, "nowhere": 1}
    graph = PageGraph(spark.createDataFrame([(url, *page) for url, page in pages.items()], LINKS))

    walks = {start: walk(pages, start) for start in jobs}
    expected = {}
    for start, (seen, end, entry) in walks.items():
        counted = len(seen) - (end in ("failed", "empty"))
        expected[start] = (counted, end, entry, len(seen) - seen.index(entry) if entry else None)
    found = graph.chain_ends(spark.createDataFrame([(start,) for start in jobs], "start string"))
    assert {row.start: tuple(row)[1:] for row in found.collect()} == expected

    reached = {}
    for start, (seen, _, _) in walks.items():
        for depth, url in enumerate(seen, 1):
            least, count = reached.get(url, (depth, 0))
            reached[url] = (min(least, depth), count + jobs[start])
    found = graph.reached(spark.createDataFrame(list(jobs.items()), "start string, jobs long"))
    assert {row.url: (row.depth, row.jobs) for row in found.collect()} == reached


def test_long_chains_and_cycles_keep_few_partitions(spark, monkeypatch):
    from vitrina.operators import chains
    stored = []

    def counted(df, materialize=chains.materialize):
        stored.append(materialize(df))
        return stored[-1]
    monkeypatch.setattr(chains, "materialize", counted)
    pages = [(f"p{i:04}", True, 1, f"p{i + 1:04}") for i in range(700)] + [(f"q{i:04}", True, 1, f"q{(i * 7 + 1) % 300:04}") for i in range(300)]
    graph = PageGraph(spark.createDataFrame(pages, LINKS))
    found = graph.chain_ends(spark.createDataFrame([("p0000",), ("q0000",)], "start string")).collect()
    assert {(row.start, row.chain_pages, row.ends) for row in found} == {("p0000", 700, "missing"), ("q0000", len(walk({u: p for u, *p in pages}, "q0000")[0]), "cycle")}
    assert len(stored) > 15 and max(df.rdd.getNumPartitions() for df in stored) <= 2 * spark.sparkContext.defaultParallelism
