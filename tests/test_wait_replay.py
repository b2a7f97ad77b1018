"""The replayed stability wait against an explicit poll-by-poll loop on random folders."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from changefeed.operators.wait_replay import replay_wait

T0 = dt.datetime(2026, 1, 1)


def _poll_loop(markers, objects, step=30, need=2, horizon=400):
    """Poll each marker's folder until stable, superseded by a newer marker, or past the horizon."""
    out = {}
    by_folder = {}
    for mk in markers:
        by_folder.setdefault(mk["prefix"], []).append(mk)
    for prefix, mks in by_folder.items():
        mks.sort(key=lambda x: x["arrival_seq"])
        for i, mk in enumerate(mks):
            nxt = mks[i + 1]["s"] if i + 1 < len(mks) else None
            last, streak = None, 0
            for k in range(1, horizon):
                t = mk["s"] + dt.timedelta(seconds=step * k)
                if nxt is not None and t >= nxt:
                    break
                seen = [o for o in objects if o["name"].startswith(prefix) and o["created_at"] <= t
                        and not o["name"].endswith(("/", "_SUCCESS", "_metadata", "_common_metadata"))]
                listing = (len(seen), sum(o["size"] for o in seen))
                streak = streak + 1 if (listing[0] > 0 and listing == last) else 0
                last = listing
                if streak >= need:
                    out[(prefix, mk["generation"])] = (k, t, listing[0], listing[1])
                    break
    return out


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_replay_matches_poll_loop(spark, seed):
    rng = random.Random(seed)
    markers, objects = [], []
    seq = 0
    for f in range(40):
        prefix = f"stream/dt=2026-01-01/hour={f:02d}/"
        base = T0 + dt.timedelta(hours=f)
        for i in range(rng.randint(0, 4)):
            objects.append({"name": f"{prefix}part-{i}", "size": rng.randint(0, 50),
                            "created_at": base + dt.timedelta(seconds=rng.randint(-300, 600))})
        if rng.random() < 0.3:
            objects.append({"name": f"{prefix}sub/part-x", "size": 5,
                            "created_at": base + dt.timedelta(seconds=rng.randint(0, 900))})
        for g in range(rng.randint(1, 2)):
            seq += 1
            markers.append({"prefix": prefix, "generation": f"g{g}", "arrival_seq": seq,
                            "s": base + dt.timedelta(seconds=rng.randint(0, 400) + 500 * g)})
        objects.append({"name": f"{prefix}_SUCCESS", "size": 0, "created_at": base})
    want = _poll_loop(markers, objects)
    mdf = spark.createDataFrame(
        [("b", m["prefix"], m["generation"], m["arrival_seq"], m["s"]) for m in markers],
        "bucket string, prefix string, generation string, arrival_seq long, publish_time timestamp")
    odf = spark.createDataFrame([("b", o["name"], o["size"], o["created_at"]) for o in objects],
                                "bucket string, name string, size long, created_at timestamp")
    got = {(r.prefix, r.generation): (r.ready_poll, r.ready_at, r.ready_count, r.ready_total_size)
           for r in replay_wait(mdf, odf).collect()}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, diff
    assert len(want) > 10
