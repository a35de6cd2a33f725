"""CSV and JSON landed files reach the same typed tables as Parquet.

The files written here are made up for the tests, with junk cells and a malformed line on purpose.
"""
import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException, PythonException
from riskloom.sources.bars import scan_bars
from riskloom.sources.files import bars_from_csv, read_processed, responses_from_json, write_table
from riskloom.sources.news import scan_news


def test_bars_csv_round_trip(spark, scratch):
    path = f"{scratch}/bars"
    import os

    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as f:
        f.write("Date,Open,High,Low,Close,Volume\n2020-01-02,1,2,0.5,1.5,100\n2020-01-03,x,2,1,NaN,1e2\n"
                "31/12/2018,1,1,1,1,1\n")
    typed = scan_bars(bars_from_csv(spark, path, symbol="ABC")).orderBy("date").collect()
    assert [(r.symbol, r.date, r.close) for r in typed] == [("ABC", dt.date(2020, 1, 2), 1.5),
                                                           ("ABC", dt.date(2020, 1, 3), None)]
    assert typed[1].volume == 100.0 and typed[1].open is None
    write_table(scan_bars(bars_from_csv(spark, path, symbol="ABC")), f"{scratch}/out", fmt="csv")
    back = read_processed(spark, f"{scratch}/out", fmt="csv")
    assert back.count() == 2


def test_news_json(spark, scratch):
    path = f"{scratch}/news.json"
    good = {"response_id": 1, "query_id": 5, "query_text": "bank shares", "requested_at": "2024-03-06T09:00:00Z",
            "from_date": "2024-02-28", "status": "ok", "code": None, "message": None, "total_results": 1,
            "articles": [{"source": {"id": None, "name": "Wire"}, "author": None, "title": "Banks rally",
                          "description": None, "url": "u", "publishedAt": "2024-03-05T10:00:00Z", "content": None}]}
    with open(path, "w") as f:
        f.write(json.dumps(good) + "\n{not json\n")
    rows = scan_news(responses_from_json(spark, path)).collect()
    assert [(r.headline, r.date) for r in rows] == [("Banks rally", dt.date(2024, 3, 5))]


def test_missing_columns_and_files_are_named(spark, scratch):
    spark.createDataFrame([("2020-01-01", "1")], "day string, close string").write.csv(f"{scratch}/short", header=True)
    with pytest.raises(PythonException, match="symbol.*open.*high.*low.*volume"):
        bars_from_csv(spark, f"{scratch}/short").collect()
    with pytest.raises(AnalysisException, match="nowhere"):
        bars_from_csv(spark, f"{scratch}/nowhere")
