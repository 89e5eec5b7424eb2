"""The continuous lead router against a model that handles one event at a time."""

import datetime as dt
import os
import random
import uuid

import pandas as pd
import pytest

from ledgerflow.session import shared_dir, ship_package
from ledgerflow.streaming import router

DAY = router.DAY_US
DAY_0 = (dt.date(2026, 6, 1) - dt.date(1970, 1, 1)).days


def _events(seed: int) -> list[tuple]:
    """Three days of one department: members 1 to 4 log in and out, get flags, and leads arrive."""
    rng = random.Random(seed)
    out = []
    for seq, t in enumerate(sorted(rng.sample(range(DAY_0 * DAY, (DAY_0 + 3) * DAY), 90))):
        kind = rng.choices(["lead", "presence", "flag"], [6, 3, 2])[0]
        staff = None if kind == "lead" else rng.randint(1, 4)
        out.append((1, kind, staff, t // DAY if kind == "flag" else None, seq, t,
                    rng.random() < 0.5 if kind == "presence" else None))
    return out


MEMBERS = [(1, "member", 1, None, 1, None, True), (1, "member", 2, None, 2, 50, False),
           (1, "member", 3, None, 3, 40, True), (1, "member", 4, None, 4, None, False)]


def _one_at_a_time(events: list[tuple]) -> dict[int, tuple[int, int]]:
    queue = [1, 4, 3, 2]  # never assigned first, then the longest ago
    online, flags, waiting, out = {1: True, 2: False, 3: True, 4: False}, {}, [], {}
    midnights = [(1, "midnight", None, None, -1, (DAY_0 + d) * DAY, None) for d in (1, 2)]
    for _, kind, staff, day, seq, t, flag in sorted(events + midnights, key=lambda e: e[5]):
        if kind == "flag":
            flags[staff, day] = flags.get((staff, day), 0) + 1
        elif kind == "presence":
            online[staff] = flag
        elif kind == "lead":
            waiting.append(seq)
        while waiting:
            agent = next((s for s in queue if online[s] and flags.get((s, t // DAY), 0) < 3), None)
            if agent is None:
                break
            queue.remove(agent)
            queue.append(agent)
            out[waiting.pop(0)] = (agent, t)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_and_a_repeated_batch_give_what_one_at_a_time_gives(spark, seed):
    ship_package(spark)
    events = _events(seed)
    folder = shared_dir(spark, "router-test", uuid.uuid4().hex)
    batches = [MEMBERS + events[:35], events[35:36], events[36:]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, router.EVENT)
        for _ in range(2 if number == 1 else 1):
            router.route_batch(spark, folder, batch, number)
    rows = spark.read.parquet(os.path.join(folder, "routed")).collect()
    at = {r.lead_id: (r.assigned_to, (r.assigned_at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
          for r in rows}
    assert len(at) == len(rows)
    assert at == _one_at_a_time(events)


def test_a_span_lists_only_the_agents_whose_turn_comes():
    columns = [f.split()[0] for f in router.EVENT.split(", ")]
    rows = pd.DataFrame([(1, "member", s, None, s, s, True) for s in range(1, 41)], columns=columns).assign(until=100)
    duty = router.Duty(rows)
    next(duty.spans())
    assert [duty.take(2), duty.take(1), duty.take(39)] == [[1, 2], [3], [*range(4, 41), 1, 2]]
    assert len(duty.take(100)) == 40
