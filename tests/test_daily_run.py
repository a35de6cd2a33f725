"""The daily run: scores the as-of day, records it once, reruns replace."""
import datetime as dt

import numpy as np
from riskloom.operators.dataset import SIGNALS
from riskloom.operators.history import current_records
from riskloom.operators.model import BoostingParams
from riskloom.plans.history import HistoryStore

FAST = BoostingParams(rounds=10, max_depth=3, min_rows_per_leaf=5)


def test_upserts_lie_over_the_log(spark, scratch):
    def rows(*found):
        return spark.createDataFrame([(s, dt.date(2025, 1, day), run, c, None, None, None, "m", dt.datetime(2025, 1, day, hour))
                                      for s, day, run, c, hour in found],
                                     "symbol string, as_of_date date, run_id bigint, predicted_class int, p_low double, "
                                     "p_medium double, p_high double, model_version string, run_ts timestamp")

    def classes():
        return sorted((r.symbol, r.as_of_date.day, r.predicted_class) for r in store.read().collect())

    store = HistoryStore(rows(("A", 1, 1, 0, 9), ("A", 1, 2, 1, 10), ("A", 2, 3, 0, 9), ("B", 2, 3, 0, 9)), f"{scratch}/upserts")
    assert classes() == [("A", 1, 0), ("A", 1, 1), ("A", 2, 0), ("B", 2, 0)]
    store.upsert(rows(("A", 2, 4, 1, 1), ("A", 2, 5, 2, 2)))
    store.upsert(rows(("C", 3, 6, 1, 1)))
    assert classes() == [("A", 1, 0), ("A", 1, 1), ("A", 2, 2), ("B", 2, 0), ("C", 3, 1)]
    store.upsert(rows(("B", 2, 7, 1, 1)), replace_days=True)
    store.upsert(rows(("D", 2, 8, 0, 1)))
    assert classes() == [("A", 1, 0), ("A", 1, 1), ("B", 2, 1), ("C", 3, 1), ("D", 2, 0)]
