"""Series extended piece by piece equal the batch job over the accepted bars."""
import numpy as np

from riskloom.operators.clean import complete_bars
from riskloom.operators.dataset import MODEL_FEATURES, lag_features
from riskloom.operators.indicators import market_features
from riskloom.sources.tables import read_table
from riskloom.streaming import market


def test_pieces_equal_the_whole(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.01", "bars_raw").persist()
    state, found = spark.createDataFrame([], market._STATE), None
    for i, piece in enumerate(("< 2016", "between 2016 and 2019", "> 2019")):
        rows, state = market.extend_series(raw.where(f"year(landed_at) {piece}"), state)
        state.write.parquet(f"{scratch}/{i}")
        rows.where("emitted").write.mode("append").parquet(f"{scratch}/rows")
        state = spark.read.schema(market._STATE).parquet(f"{scratch}/{i}")
        assert state.count() == state.select("symbol").distinct().count()
    found = spark.read.parquet(f"{scratch}/rows").toPandas().set_index(["symbol", "date"]).sort_index()
    whole = market_features(complete_bars(market.accepted_bars(raw)))
    lagged = lag_features(whole).toPandas().set_index(["symbol", "date"]).sort_index()
    whole = whole.toPandas().set_index(["symbol", "date"]).sort_index()
    assert whole.index.equals(found.index) and len(whole) > 5000
    assert np.allclose(whole, found[whole.columns], rtol=1e-9, atol=1e-9)
    for c in MODEL_FEATURES:
        assert np.allclose(lagged[c], found[f"prev_{c}"], rtol=1e-9, atol=1e-9, equal_nan=True)
