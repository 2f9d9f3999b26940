import math

import pytest


def test_latest_value_before_spans_tasks(spark):
    import random

    from vitrina.operators.sequences import in_ranges, latest_before
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"k{i % 50:02}", i // 2, i, float(i) if rng.random() < 0.001 or i % 3 == 0 else None) for i in range(20_000)]
    rows += [(None, 1, 1, 5.0), (None, 2, 2, None)]
    df = spark.createDataFrame(rows, "k STRING, t INT, id INT, v DOUBLE").repartition(7)
    last, want = {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[k, i] = last.get(k)
        last[k] = last.get(k) if v is None else v
    assert {(r.k, r.id): r.before for r in latest_before(df, ["k"], ["t", "id"], df.v, "before").collect()} == want
    assert in_ranges(df.where("k = 'hot'"), ["k", "t", "id"]).select("_part").distinct().count() > 4


def test_exact_percentiles_split_a_hot_group(spark):
    import random

    from vitrina.operators.quantiles import exact_percentiles
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 5000)) / 100) for _ in range(20000)]
    rows += [("cold", v) for v in (1.0, 2.0, 2.0, 10.0)] + [(None, 3.0), (None, 5.0)] + [("one", 4.2)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    got = {r.k: (r.n, r.q1, r.median, r.q3)
           for r in exact_percentiles(df, ["k"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}

    def interpolate(values, p):
        values = sorted(values)
        pos = p * (len(values) - 1)
        lo = int(pos)
        frac = pos - lo
        hi = min(lo + 1, len(values) - 1)
        return values[lo] if frac == 0 else (1 - frac) * values[lo] + frac * values[hi]

    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, values in groups.items():
        n, q1, med, q3 = got[k]
        assert n == len(values)
        for have, p in ((q1, 0.25), (med, 0.5), (q3, 0.75)):
            assert math.isclose(have, interpolate(values, p), rel_tol=1e-12), (k, p)
