"""The latest-correction rule of the vote fact, on made-up rows."""

import datetime
import random

from urna.plans.results import FACT_KEY, reduce_to_fact

KEY_SCHEMA = ", ".join(
    f"{c} {'int' if c in ('eleccion_id', 'distrito_id', 'seccion_id', 'cargo_id') else 'bigint' if c == 'mesa_id' else 'string'}"
    for c in FACT_KEY
)
SCHEMA = KEY_SCHEMA + ", recibido_en timestamp, votos_cantidad bigint, seccionprovincial_id int, key_ok boolean, type_ok boolean"


def _rows(rnd, n, votes, times):
    out = []
    for _ in range(n):
        key = (0, rnd.randint(1, 2), 1, "000001", rnd.randint(1, 4), 1, rnd.choice(["000001", "12D"]),
               rnd.choice([None, "7"]), "POSITIVO")
        out.append((*key, rnd.choice(times), rnd.choice(votes), rnd.choice([0, 3, 5]), rnd.random() > 0.05, True))
    return out


def _brute(rows):
    best = {}
    for r in rows:
        if not (r[-2] and r[-1]):
            continue
        k, w = r[:9], (r[9], r[10], r[11])
        if k not in best or w > best[k]:
            best[k] = w
    return sorted(((*k, w[2], w[1], w[0]) for k, w in best.items()), key=repr)


def _got(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    f = reduce_to_fact(df, keep_received=True)
    return sorted(
        (tuple(r[c] for c in FACT_KEY) + (r["seccionprovincial_id"], r["votos_cantidad"], r["recibido_en"]) for r in f.collect()),
        key=repr,
    )


def test_latest_correction_wins_and_ties_go_to_the_larger_count(spark):
    rnd = random.Random(11)
    t0 = datetime.datetime(2023, 8, 13, 21, 0)
    times = [t0, t0 + datetime.timedelta(hours=3), t0 + datetime.timedelta(days=40, microseconds=1)]
    rows = _rows(rnd, 400, [0, 5, 5, 9, -3], times)
    assert _got(spark, rows) == _brute(rows)


WIDE_TIMES = [datetime.datetime(1, 1, 2), datetime.datetime(2023, 1, 1), datetime.datetime(9999, 12, 30)]


def test_widest_times_with_large_counts(spark):
    rows = _rows(random.Random(12), 200, [-(2**62), 0, 2**62], WIDE_TIMES)
    assert _got(spark, rows) == _brute(rows)


def test_widest_times_with_the_largest_counts(spark):
    rows = _rows(random.Random(13), 200, [-(2**63) + 1, 0, 2**63 - 1], WIDE_TIMES)
    assert _got(spark, rows) == _brute(rows)
