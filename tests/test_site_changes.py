"""Price jumps as records arrive, layout breaks, refetch plans, title links.

Records and counts written out here are made up for the tests."""

import math
import random
import time
from datetime import datetime, timedelta

import numpy as np
import pytest

from vitrina.operators.layouts import layout_breaks
from vitrina.operators.refetching import change_rates, changes_between, divide_fetches
from vitrina.plans import stream_jobs as sj
from vitrina.sources.tables import BOOK_DOCS
from vitrina.streaming.price_jumps import standing_warnings, warn_of_jumps

from .conftest import data_dir
from .oracle import assert_same, duck, rows_of_duck, rows_of_spark

START = datetime(2026, 1, 5, 8)


def test_price_jumps_match_reference_sql_and_resume(spark, tmp_path):
    want = rows_of_duck(duck(data_dir("odd")), sj.STREAM_PRICE_JUMPS_SQL)
    for _ in range(2):
        assert_same(rows_of_spark(sj.stream_price_jumps(spark, data_dir("odd"), str(tmp_path))), want)


def test_late_captures_withdraw_warnings(spark, tmp_path):
    rng = random.Random(5)
    rows = [(f"{i:03}", rng.choice([" Atlas", "Faro"]), rng.choice([1.0, 1.5, 2.0, 4.0]), "c", 1, "g", f"{START + timedelta(hours=rng.randrange(200)):%Y-%m-%d %H:%M:%S}") for i in range(150)]
    rows += [("x", "Faro", float("nan"), "c", 1, "g", "2026-01-06 08:00:00"), ("y", None, 9.0, "c", 1, "g", "2026-01-06 08:00:00"), ("z", "Faro", 9.0, None, 1, "g", "2026-01-06 08:00:00")]
    rng.shuffle(rows)
    source = str(tmp_path / "books")
    for end in (60, 61, 120, 153):
        seen = rows[:end]
        start = {60: 0, 61: 60, 120: 61, 153: 120}[end]
        spark.createDataFrame(rows[start:end], BOOK_DOCS).coalesce(1).write.mode("append").parquet(source)
        warn_of_jumps(spark.readStream.schema(BOOK_DOCS).parquet(source), str(tmp_path / "jumps"))
        want = set()
        for title in (" Atlas", "Faro"):
            book = sorted((row[6], row[0], row[2]) for row in seen if row[1] == title and row[3] and row[2] == row[2])
            want |= {(title.strip(), "c", doc_id, at, old, new) for (_, _, old), (at, doc_id, new) in zip(book, book[1:]) if new >= 2 * old or new <= old / 2}
        found = [tuple(row) for row in standing_warnings(spark, str(tmp_path / "jumps")).collect()]
        assert len(found) == len(want) and set(found) == want


def test_warnings_stand_while_streams_run(spark, tmp_path):
    rows = [(str(i), "Atlas", price, "c", 1, "g", f"2026-01-{5 + i:02} 08:00:00") for i, price in enumerate([1.0, 3.0, 3.0, 1.0])]
    spark.createDataFrame(rows, BOOK_DOCS).write.parquet(str(tmp_path / "books"))
    running = warn_of_jumps(spark.readStream.schema(BOOK_DOCS).parquet(str(tmp_path / "books")), str(tmp_path / "jumps"), once=False)
    try:
        assert standing_warnings(spark, str(tmp_path / "jumps")).count() in (0, 2)
        deadline = time.time() + 90
        while standing_warnings(spark, str(tmp_path / "jumps")).count() < 2 and time.time() < deadline:
            time.sleep(1)
        assert {row.doc_id for row in standing_warnings(spark, str(tmp_path / "jumps")).collect()} == {"1", "3"}
    finally:
        for query in running:
            query.stop()


def test_layout_breaks_are_found_where_they_are(spark):
    rng, rows, breaks = random.Random(8), [], {}
    for site in range(40):
        n, share = rng.randrange(20, 120), rng.uniform(0.9, 1)
        breaks[f"s{site}"] = broken = rng.randrange(6, n - 6) if site % 2 else None
        for i in range(n):
            now = 0.5 * share if broken is not None and i >= broken else share
            rows.append((f"s{site}", i, START + timedelta(hours=i), 20, sum(rng.random() < now for _ in range(20))))
    rows += [("few", i, START + timedelta(hours=i), 20, 20 if i < 9 else 0) for i in range(19)]
    rows += [("dip", i, START + timedelta(hours=i), 20, 0 if i == 40 else 20) for i in range(60)]
    found = {row.host: row for row in layout_breaks(spark.createDataFrame(rows, "host string, page_id long, fetched_at timestamp, cards long, captured long")).collect()}
    assert set(found) == {site for site, broken in breaks.items() if broken is not None}
    for site, row in found.items():
        assert abs(row.page_id - breaks[site]) <= 2 and row.share_before > 0.8 > 0.6 > row.share_after


def test_change_rates_are_recovered(spark):
    rng, rows, rates = random.Random(3), [], {"slow": 0.01, "fast": 0.8, "daily": 0.2}
    for host, rate in rates.items():
        for _ in range(3000):
            days = rng.expovariate(1 / 4) + 0.01
            rows.append((host, days, 10, sum(rng.random() < 1 - math.exp(-rate * days) for _ in range(10))))
    rows += [("still", 2.0, 5, 0), ("always", 2.0, 5, 5), ("once", 2.0, 4, 1)]
    found = {row.host: row for row in change_rates(spark.createDataFrame(rows, "host string, days double, compared long, changed long")).collect()}
    for host, rate in rates.items():
        assert abs(found[host].rate / rate - 1) < 0.05
    assert found["still"].rate == 0 and found["always"].rate is None
    assert math.isclose(found["once"].rate, -math.log(0.75) / 2, rel_tol=1e-9)


def test_no_other_division_keeps_more_pages_fresh(spark):
    rates = [0.001, 0.05, 0.3, 2.0, 40.0, 0.0, None]
    sites = spark.createDataFrame([(f"h{i}", 10 * i + 1, rate) for i, rate in enumerate(rates)], "host string, urls long, rate double")
    plan = {row.host: row for row in divide_fetches(sites).collect()}
    assert math.isclose(sum(row.urls * row.weekly_fetches for row in plan.values()), sum(row.urls for row in plan.values()), rel_tol=1e-9)
    assert plan["h5"].weekly_fetches == 0 and plan["h6"].weekly_fetches == 1

    def fresh(row, more=0.0):
        f = row.weekly_fetches / 7 + more / row.urls
        return row.urls * f / row.rate * (1 - math.exp(-row.rate / f)) if f > 0 else 0.0
    known = [row for row in plan.values() if row.rate]
    for giver in known:
        for taker in known:
            if giver is not taker and giver.weekly_fetches > 0.01:
                assert fresh(giver, -1e-3) + fresh(taker, 1e-3) <= fresh(giver) + fresh(taker) + 1e-9
    only = spark.createDataFrame([("a", 3, None), ("b", 2, 0.0)], "host string, urls long, rate double")
    assert {row.host: row.weekly_fetches for row in divide_fetches(only).collect()} == {"a": 1.0, "b": 0.0}
    x = np.array([1e-6, 0.003, 0.5, 3.0, 20.0])
    assert np.allclose(changes_between(-np.expm1(-x[1:]) - x[1:] * np.exp(-x[1:])), x[1:], rtol=1e-6)


def test_price_jumps_keep_no_state_per_book(spark, tmp_path):
    rows = [(f"{i}-{j}", f"Atlas {i}", 1.0 + 2 * j, "c", 1, "g", f"2026-01-0{5 + j} 08:00:00") for i in range(500) for j in range(2)]
    spark.createDataFrame(rows, BOOK_DOCS).write.parquet(str(tmp_path / "books"))
    running = warn_of_jumps(spark.readStream.schema(BOOK_DOCS).parquet(str(tmp_path / "books")), str(tmp_path / "jumps"))
    assert not any(progress.stateOperators for query in running for progress in query.recentProgress)
    assert standing_warnings(spark, str(tmp_path / "jumps")).count() == 500
