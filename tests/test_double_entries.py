"""Streamed warnings of double time entries against a loop. All entries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np

from carestar.sources.feeds import TIMESHEET, feed_schema
from carestar.streaming.double_entries import double_entry_warnings, earlier_overlaps, start_double_entry_warnings, warn_of_double_entries


def made_up_exports(rng: random.Random, exports: int, entries: int):
    """Exports with entries of three people over a few months, copies and invalid times among them."""
    columns = feed_schema(TIMESHEET).names
    found = []
    for e in range(exports):
        rows = []
        for i in range(entries):
            start = dt.datetime(2024, 1, 30, 22) + dt.timedelta(days=rng.choice([0, 1, 2, 35]), minutes=30 * rng.randrange(12))
            end = start + dt.timedelta(minutes=rng.choice([-30, 0, 30, 60, 90, 3000]))
            row = dict.fromkeys(columns)
            row.update(record_no=1000 * e + i, export_id=e, email=rng.choice(["a@staff.test", " B@staff.test", "b@staff.test", "c@staff.test"]),
                       description=rng.choice([None, "", "call"]), start_date=start.strftime("%m/%d/%Y"), end_date=end.strftime("%m/%d/%Y"),
                       start_time=start.strftime("%I:%M:%S %p"), end_time=rng.choice([end.strftime("%I:%M:%S %p")] * 9 + ["soon"]))
            if rng.random() < 0.2 and (rows or found):
                row = {**rng.choice(rows or found[-1]), "record_no": row["record_no"], "export_id": e}
            rows.append(row)
        found.append(rows)
    return found


def expected(exports) -> set[tuple]:
    when = lambda row, side: dt.datetime.strptime(f"{row[f'{side}_date']} {row[f'{side}_time']}", "%m/%d/%Y %I:%M:%S %p")
    seen, copies, found = [], set(), set()
    for row in (row for rows in exports for row in rows):
        content = tuple(v for c, v in row.items() if c not in ("record_no", "export_id"))
        if content in copies or row["end_time"] == "soon" or when(row, "start") >= when(row, "end"):
            continue
        copies.add(content)
        staff, start, end = row["email"].strip().lower(), when(row, "start"), when(row, "end")
        over = [n for who, s, e, n in seen if who == staff and s < end and start < e]
        if over:
            found.add((row["record_no"], row["export_id"], staff, len(over), over[0]))
        seen.append((staff, start, end, row["record_no"]))
    return found


def test_warnings_equal_a_loop_also_after_a_stop(spark, scratch_dir):
    exports = made_up_exports(random.Random(7), 4, 40)
    landing, checkpoint, history, output = (os.path.join(scratch_dir, n) for n in ("landing", "checkpoint", "history", "output"))
    land = lambda rows: spark.createDataFrame([tuple(r.values()) for r in rows], feed_schema(TIMESHEET)).coalesce(1).write.mode(
        "append").parquet(landing)

    def warnings() -> list[tuple]:
        start_double_entry_warnings(spark, landing, checkpoint, history, output).awaitTermination()
        return sorted(tuple(r) for r in double_entry_warnings(spark, output).collect())

    for rows in exports[:2]:
        land(rows)
    assert warnings() == sorted(expected(exports[:2]))
    for rows in exports[2:]:
        land(rows)
    complete = sorted(expected(exports))
    assert warnings() == complete and len(complete) > 40
    assert warnings() == complete

    # A batch that is repeated after a crash replaces its own warnings.
    again = spark.createDataFrame([tuple(r.values()) for r in exports[3]], feed_schema(TIMESHEET))
    warn_of_double_entries(again, 3, history, output)
    assert warnings() == complete


def test_no_exports_and_no_valid_entries(spark, scratch_dir):
    history, output = os.path.join(scratch_dir, "history"), os.path.join(scratch_dir, "output")
    assert double_entry_warnings(spark, output).collect() == []
    for batch_id in range(2):
        warn_of_double_entries(spark.createDataFrame([], feed_schema(TIMESHEET)), batch_id, history, output)
    assert double_entry_warnings(spark, output).collect() == []


def test_a_repeated_batch_of_several_exports_replaces_its_own_warnings(spark, scratch_dir):
    exports = made_up_exports(random.Random(8), 3, 30)
    history, output = os.path.join(scratch_dir, "history"), os.path.join(scratch_dir, "output")
    batch = lambda found: spark.createDataFrame([tuple(r.values()) for rows in found for r in rows], feed_schema(TIMESHEET))
    for batch_id, found in ((0, exports[:1]), (1, exports[1:]), (1, exports[1:])):
        warn_of_double_entries(batch(found), batch_id, history, output)
    assert sorted(tuple(r) for r in double_entry_warnings(spark, output).collect()) == sorted(expected(exports))


def test_many_entries_at_once_are_counted_without_comparing_every_pair():
    # 200,000 made-up entries that all overlap: 20 billion pairs.
    start = np.random.default_rng(9).integers(0, 1000, 200_000)
    count, first = earlier_overlaps(start, start + 1000)
    assert (count == np.arange(200_000)).all() and (first == 0).all()
