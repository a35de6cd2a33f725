"""Holes in the news history, and bars delivered twice at the same moment. All rows are made up."""
import datetime as dt

from riskloom.operators.coverage import coverage_gaps
from riskloom.sources.bars import scan_bars
from riskloom.sources.tables import SCHEMAS

DAY = lambda i: dt.date(2024, 3, i)


def _calls(spark, rows):
    calls = [(i, q, since, dt.datetime(2024, 3, made, 23, 30), status) for i, q, since, made, status in rows]
    return spark.createDataFrame(calls, "response_id bigint, query_id bigint, from_date string, requested_at timestamp, status string")


def test_runs_of_uncovered_days(spark):
    queries = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True), (4, "off", False), (5, "d", True)],
                                    "query_id bigint, query_text string, active boolean")
    calls = _calls(spark, [
        (1, 1, "2024-03-01", 4, "ok"), (1, 1, "2024-03-01", 4, "ok"), (2, 1, "2024-03-02", 3, "ok"),
        (3, 1, "2024-03-05", 6, "ok"), (4, 1, "2024-03-09", 10, "ok"), (5, 1, "2024-03-06", 7, "error"),
        (6, 1, "2024-03-08", 9, None), (7, 1, "2024-03-01", 6, "error"), (8, 1, "2024-03-01", 12, "OK"),
        (9, 2, "2024-02-30", 5, "ok"), (10, 2, "2024-03-31", 6, "ok"), (11, 3, "2024-03-01", 12, "ok"),
        (12, 4, "2024-02-01", 29, "ok")])
    found = {(r.query_text, r.first_day): (r.last_day, r.days, r.failed_calls) for r in coverage_gaps(calls, queries).collect()}
    assert found == {
        ("a", DAY(7)): (DAY(8), 2, 3), ("a", DAY(11)): (DAY(12), 2, 1),
        ("b", DAY(1)): (DAY(4), 4, 0), ("b", DAY(7)): (DAY(12), 6, 0), ("d", DAY(1)): (DAY(12), 12, 0)}
    assert coverage_gaps(calls.where("status = 'error'"), queries).count() == 0


def test_ties_between_deliveries_go_by_column(spark):
    at = dt.datetime(2024, 3, 2)
    raw = spark.createDataFrame([
        ("S", "2024-03-01", "9", None, "3", "5", "n/a", 1, at), ("S", "2024-03-01", "10", "4", None, "4", None, 1, at),
        ("S", "2024-03-01", "99", "99", "99", "99", "99", 0, at)], SCHEMAS["bars_raw"])
    row, = scan_bars(raw).collect()
    assert (row.open, row.high, row.low, row.close, row.volume, row.batch_id) == (10, 4, 3, 5, None, 1)
