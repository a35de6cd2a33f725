"""Table profile and the strict text parsers."""
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.parsing import decimal_or_null, trade_date
from riskloom.operators.market import table_profile

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def test_table_profile_counts(spark):
    df = spark.createDataFrame([(1, "a", [1]), (2, "", None), (None, None, [])],
                               "id bigint, txt string, arr array<int>")
    rows = {r.column_name: r for r in table_profile(df, "t").collect()}
    assert rows["id"].data_type == "bigint" and rows["arr"].data_type == "array<int>"
    assert {r.rows for r in rows.values()} == {3}
    assert (rows["id"].non_null, rows["txt"].non_null, rows["arr"].non_null) == (2, 2, 2)


cells = st.one_of(
    st.floats(allow_nan=True, allow_infinity=False).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.sampled_from(["", "NaN", "null", "n/a", "-", "#VALUE!", "1,0", "1e5", "-.5", "+7.", "1e", "e3", " 1"]),
    st.text(alphabet="0123456789.eE+-, ", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(cells, min_size=1, max_size=20))
def test_decimal_parser_agrees_with_a_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(decimal_or_null("c")).collect()]
    for v, g in zip(values, got):
        if DECIMAL.fullmatch(v):
            assert g is not None and abs(g - float(v)) <= 1e-9 * max(1.0, abs(float(v)))
        else:
            assert g is None


def test_trade_date_rule(spark):
    vals = ["2020-02-29", "2019-02-29", "2020-01-02 00:00:00", "2020-01-02T09:30", "02/01/2020", "", "n/a",
            "2020-1-2", "2020-01-02x"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(trade_date("c")).collect()]
    assert got == [dt.date(2020, 2, 29), None, dt.date(2020, 1, 2), dt.date(2020, 1, 2), None, None, None,
                   None, None]
