"""Erasing persons: a run stopped after any table ends as an uninterrupted one."""

from __future__ import annotations

import pytest

from martlet.operators.erasure import TABLES, erase_persons
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import read_stored, write_table

# Made-up persons for the test: 7 and 8 ask to be erased; customer 11 has two rows, one row has no customer id.
ROWS = {
    "customers": [(10, 7, 1, "x", "SP"), (11, 8, 1, "x", "SP"), (11, 8, 1, "x", "SP"), (12, 9, 1, "x", "SP"), (None, 7, 1, "x", None)],
    "shop_orders": [(1, 10, "delivered", *[None] * 5), (1, 10, "delivered", *[None] * 5), (2, 12, "shipped", *[None] * 5),
                    (None, 11, "lost", *[None] * 5), (3, None, "created", *[None] * 5)],
    "reviews": [(1, 1, 5, None, "made-up praise", None, None), (2, 1, 4, None, None, None, None), (3, 2, 1, "kept", "kept", None, None)],
}


def _stored(spark, folder):
    return {t: sorted(map(tuple, read_stored(spark, folder, t).collect()), key=str) for t in TABLES}


@pytest.mark.parametrize("stop", range(4))
def test_stopped_run_ends_as_a_whole_one(spark, tmp_path, stop):
    folder, job = str(tmp_path / "tables"), str(tmp_path / "request")
    for name, rows in ROWS.items():
        write_table(spark.createDataFrame(rows, RAW_SCHEMAS[name]), folder, name)
    persons = spark.createDataFrame([(7,), (8,), (8,)], "customer_unique_id long")
    erase_persons(spark, folder, persons, job, TABLES[:stop])
    for _ in range(2):
        report = sorted(map(tuple, erase_persons(spark, folder, persons, job).collect()))
        assert report == [("customers", 5, 4, 0), ("reviews", 3, 0, 1), ("shop_orders", 5, 0, 3)]
        found = _stored(spark, folder)
        assert found["customers"] == [(12, 9, 1, "x", "SP")]
        assert sorted((r[0] or 0, r[1]) for r in found["shop_orders"]) == [(0, None), (1, None), (1, None), (2, 12), (3, None)]
        assert [r[3:5] for r in found["reviews"]] == [(None, None), (None, None), ("kept", "kept")]


def test_everyone_may_be_erased(spark, tmp_path):
    for name, rows in ROWS.items():
        write_table(spark.createDataFrame(rows, RAW_SCHEMAS[name]), str(tmp_path), name)
    erase_persons(spark, str(tmp_path), spark.createDataFrame([(7,), (8,), (9,)], "customer_unique_id long"), str(tmp_path / "request"))
    assert read_stored(spark, str(tmp_path), "customers").count() == 0
