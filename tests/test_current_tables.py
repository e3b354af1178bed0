"""Tables kept current over many batches, against plain sums over all lines so far.  All sales are made up."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from custlife.streaming import current_tables as current

SCHEMA = "custKey long, date date, gross decimal(18,2)"


def _lines(seed, months, n=40):
    """Made-up sales in the given months, some without a customer or an amount."""
    pick = random.Random(seed)
    return [
        (pick.choice([None, *range(12)]), dt.date(2019 + m // 12, m % 12 + 1, pick.randrange(1, 29)), pick.choice([None, Decimal(pick.randrange(-500, 900)) / 100]))
        for m in pick.choices(months, k=n)
    ]


def _expected_flags(lines):
    seen = defaultdict(set)
    for customer, date, _ in lines:
        seen[customer].add(date.replace(day=1))
    number = {month: j for j, month in enumerate(sorted(set().union(*seen.values())), 1)}
    spans = {c: sorted(number[m] for m in months) for c, months in seen.items()}
    idle = {c: len(number) - j[-1] for c, j in spans.items()}
    return {(c, j[0], j[-1], len(j), idle[c], int(idle[c] > 8)) for c, j in spans.items()}


def _panel(spark, root, batch):
    rows = current.read_months(spark, root, "panel", current.current_slots(spark, root, batch)).collect()
    assert len({(r.custKey, r.ymo, r.week) for r in rows}) == len(rows)
    return {(r.custKey, r.ymo, r.week): (r.gross, r.num_sku) for r in rows}


def _expected_panel(lines):
    found = defaultdict(list)
    for customer, date, gross in lines:
        found[customer, date.replace(day=1), (date.timetuple().tm_yday - 1) // 7 + 1].append(gross)
    return {k: (sum(x for x in g if x is not None) if any(x is not None for x in g) else None, len(g)) for k, g in found.items()}


def test_months_and_flags_after_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "FOLD_EVERY", 2)
    root, so_far = str(tmp_path), []
    # Late sales, months between and before known ones, and a batch without any line.
    for batch, months in enumerate([(5, 6), (6, 20), (), (0, 5), (11, 12, 21), (20,)]):
        lines = _lines(batch, months) if months else []
        frame = spark.createDataFrame(lines, SCHEMA)
        for _ in range(2 if batch in (1, 3) else 1):  # a batch that is run again changes nothing
            current.merge_months(frame, root, batch)
            current.add_activity(frame, root, batch)
        so_far += lines
        assert _panel(spark, root, batch) == _expected_panel(so_far)
        flags = current.churn_flags(current.read_activity(spark, root, batch))
        assert {tuple(r) for r in flags.collect()} == _expected_flags(so_far)
    monthly = current.read_months(spark, root, "monthly", current.current_slots(spark, root, batch)).collect()
    assert sum(r.num_sku for r in monthly) == len(so_far)


def test_a_batch_reads_one_snapshot_of_each_of_its_months(spark, tmp_path):
    root = str(tmp_path)
    for batch in range(4):
        current.merge_months(spark.createDataFrame(_lines(batch, (3,)), SCHEMA), root, batch, monthly=False)
    assert sorted(x for x in os.listdir(tmp_path / "panel" / "ymo=2019-04-01") if x.startswith("slot=")) == ["slot=0", "slot=1"]
    size = len(_expected_panel([x for batch in range(4) for x in _lines(batch, (3,))]))
    assert current.read_months(spark, root, "panel", current.current_slots(spark, root, 3)).count() == size


def test_a_batch_writes_only_its_own_customers(spark, tmp_path):
    first, second = [(c, dt.date(2020, 1, 5), None) for c in range(50)], [(7, dt.date(2020, 3, 5), None)]
    for batch, lines in enumerate((first, second)):
        current.add_activity(spark.createDataFrame(lines, SCHEMA), str(tmp_path), batch)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "activity" / "batch_id=1")).collect()] == [(7, 2020, 4)]


def test_no_batch_yet(spark, tmp_path):
    assert current.churn_flags(current.read_activity(spark, str(tmp_path), -1)).count() == 0
    assert current.read_months(spark, str(tmp_path), "panel", current.current_slots(spark, str(tmp_path), -1)).count() == 0
