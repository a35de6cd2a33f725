"""Reference SQL (DuckDB dialect) stating what the queries of
:mod:`riskloom.queries` return, over views named after the landed tables.

These are independent formulations used as test oracles: plain window
functions, ``quantile_cont`` and list folds instead of the engine's blocked
exponential means and struct-based deduplication.
"""

from __future__ import annotations

# Text shapes accepted by the parsers (same rules as riskloom.functions.parsing).
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRADE_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END"


def _ewm(span: int, frame: int) -> str:
    b = 1.0 - 2.0 / (span + 1.0)
    lst = f"list(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {frame} PRECEDING AND CURRENT ROW)"
    return (f"list_reduce({lst}, lambda acc, x: acc * {b!r} + x) * {1.0 - b!r} "
            f"/ (1 - pow({b!r}, len({lst})))")


_FF = "OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

TYPED_BARS_CTE = f"""
dated AS (
  SELECT *, CASE WHEN regexp_full_match(trade_date, '{_TRADE_DATE}')
                 THEN TRY_CAST(substr(trade_date, 1, 10) AS DATE) END AS date
  FROM bars_raw),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, batch_id DESC) AS place
  FROM dated WHERE date IS NOT NULL),
typed AS (
  SELECT symbol, date, max({_num('open')}) AS open, max({_num('high')}) AS high, max({_num('low')}) AS low,
         max({_num('close')}) AS close, max({_num('volume')}) AS volume, batch_id, landed_at
  FROM ranked WHERE place = 1 GROUP BY symbol, date, batch_id, landed_at),
filled AS (
  SELECT symbol, date,
         last_value(open IGNORE NULLS) {_FF} AS open, last_value(high IGNORE NULLS) {_FF} AS high,
         last_value(low IGNORE NULLS) {_FF} AS low, last_value(close IGNORE NULLS) {_FF} AS close,
         last_value(volume IGNORE NULLS) {_FF} AS volume, batch_id, landed_at
  FROM typed),
complete AS (
  SELECT * FROM filled
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)"""

_W = "PARTITION BY symbol ORDER BY date"

INDICATORS_CTE = TYPED_BARS_CTE + f""",
ret AS (
  SELECT *, close / NULLIF(lag(close) OVER ({_W}), 0) - 1 AS returns,
            lag(close) OVER ({_W}) AS pc
  FROM complete),
ind AS (
  SELECT *,
    CASE WHEN count(returns) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21
         THEN sqrt(sum(returns * returns) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)) END AS rv_21,
    {_ewm(12, 240)} AS ema12,
    {_ewm(26, 520)} AS ema26,
    CASE WHEN count(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN (volume - avg(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
              / NULLIF(stddev_samp(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) END AS volume_z,
    greatest(high - low, abs(high - pc), abs(low - pc)) AS tr
  FROM ret),
ind2 AS (
  SELECT *, ema12 - ema26 AS ema_signal,
    CASE WHEN count(tr) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
         THEN avg(tr) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS atr
  FROM ind),
ind3 AS (SELECT *, atr / NULLIF(close, 0) AS atr_norm FROM ind2)"""

FEATURES_CTE = INDICATORS_CTE + f""",
ffeat AS (
  SELECT symbol, date, open, high, low, close, volume,
    last_value(returns IGNORE NULLS) {_FF} AS returns, last_value(rv_21 IGNORE NULLS) {_FF} AS rv_21,
    last_value(ema12 IGNORE NULLS) {_FF} AS ema12, last_value(ema26 IGNORE NULLS) {_FF} AS ema26,
    last_value(ema_signal IGNORE NULLS) {_FF} AS ema_signal, last_value(volume_z IGNORE NULLS) {_FF} AS volume_z,
    last_value(atr IGNORE NULLS) {_FF} AS atr, last_value(atr_norm IGNORE NULLS) {_FF} AS atr_norm
  FROM ind3),
feat AS (
  SELECT * FROM ffeat
  WHERE returns IS NOT NULL AND rv_21 IS NOT NULL AND ema12 IS NOT NULL AND ema26 IS NOT NULL
    AND ema_signal IS NOT NULL AND volume_z IS NOT NULL AND atr IS NOT NULL AND atr_norm IS NOT NULL)"""

LABELS_CTE = FEATURES_CTE + """,
thr AS (
  SELECT symbol, count(*) AS n_rows, quantile_cont(rv_21, 0.33) AS q33, quantile_cont(rv_21, 0.66) AS q66
  FROM feat GROUP BY symbol),
lab AS (
  SELECT f.*, t.q33, t.q66,
         CAST(CASE WHEN f.rv_21 < t.q33 THEN 0 WHEN f.rv_21 < t.q66 THEN 1 ELSE 2 END AS INTEGER) AS risk_label
  FROM feat f JOIN thr t USING (symbol))"""

TRAINING_CTE = LABELS_CTE + f""",
lagged AS (
  SELECT symbol, date, lag(ema_signal) OVER ({_W}) AS ema_signal, lag(volume_z) OVER ({_W}) AS volume_z,
         lag(atr_norm) OVER ({_W}) AS atr_norm, risk_label
  FROM lab),
training AS (
  SELECT * FROM lagged WHERE ema_signal IS NOT NULL AND volume_z IS NOT NULL AND atr_norm IS NOT NULL)"""

HEADLINES_CTE = """
resp AS (SELECT DISTINCT ON (response_id) * FROM news_responses ORDER BY response_id),
arts AS (
  SELECT response_id, query_id, query_text AS sector_tag, requested_at,
         unnest(range(1, len(articles) + 1)) AS position, unnest(articles) AS a
  FROM resp WHERE status = 'ok'),
arts2 AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, query_id, sector_tag, requested_at,
         CASE WHEN regexp_matches(a.publishedAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(a.publishedAt, 1, 10) AS DATE) END AS date,
         a.title AS headline, a.source.name AS source
  FROM arts),
headlines AS (SELECT * FROM arts2 WHERE date IS NOT NULL)"""

_NOT_BLANK = r"regexp_matches(headline, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]')"

DEDUP_CTE = HEADLINES_CTE + f""",
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY headline ORDER BY requested_at, response_id, position) AS rn
    FROM headlines WHERE headline IS NOT NULL) WHERE rn = 1),
kept AS (SELECT * FROM dedup WHERE {_NOT_BLANK}),
toks AS (SELECT *, regexp_extract_all(lower(headline), '\\p{{L}}+') AS t FROM kept),
pl AS (SELECT coalesce(list(term), []) AS pos_terms FROM polarity_terms WHERE polarity = 'positive'),
nl AS (SELECT coalesce(list(term), []) AS neg_terms FROM polarity_terms WHERE polarity = 'negative'),
scored AS (
  SELECT toks.*,
    CAST(len(list_filter(t, lambda x: list_contains(pos_terms, x))) AS INTEGER) AS n_positive,
    CAST(len(list_filter(t, lambda x: list_contains(neg_terms, x))) AS INTEGER) AS n_negative
  FROM toks, pl, nl),
scored2 AS (
  SELECT * EXCLUDE (m, t), (exp(n_positive - m) - exp(n_negative - m)) / (exp(n_negative - m) + exp(0.5 - m) + exp(n_positive - m))
            AS sentiment_score
  FROM (SELECT *, greatest(n_negative, 0.5, n_positive) AS m FROM scored)),
daily AS (
  SELECT date, avg(sentiment_score) AS sent_mean, coalesce(stddev_samp(sentiment_score), 0) AS sent_volatility,
         count(*) AS headline_count
  FROM scored2 GROUP BY date)"""

CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, as_of_date ORDER BY run_ts DESC, run_id DESC) AS rn,
           count(*) OVER (PARTITION BY symbol, as_of_date) AS records
    FROM risk_history) WHERE rn = 1)"""

ALIGNED_CTE = LABELS_CTE + "," + CURRENT_CTE + """,
aligned AS (
  SELECT l.symbol, l.date, l.risk_label, l.rv_21, c.predicted_class, c.p_low, c.p_medium, c.p_high, c.model_version
  FROM lab l JOIN cur c ON c.symbol = l.symbol AND c.as_of_date = l.date)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}"


SCAN_BARS_SQL = _with(TYPED_BARS_CTE, "SELECT * FROM typed")
COERCE_BAR_VALUES_SQL = f"""
SELECT symbol, trade_date, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('close')} AS close, {_num('volume')} AS volume, batch_id, landed_at
FROM bars_raw"""
FORWARD_FILL_BARS_SQL = _with(TYPED_BARS_CTE, "SELECT * FROM filled")
DROP_INCOMPLETE_ROWS_SQL = _with(TYPED_BARS_CTE, "SELECT * FROM complete")
BARS_TO_FEATURES_SQL = _with(FEATURES_CTE, "SELECT * FROM feat")
DAILY_RETURNS_SQL = _with(INDICATORS_CTE, "SELECT symbol, date, close, returns FROM ret")
REALIZED_VOL_SQL = _with(INDICATORS_CTE, "SELECT symbol, date, returns, rv_21 FROM ind")
EMA_INDICATORS_SQL = _with(INDICATORS_CTE, "SELECT symbol, date, close, ema12, ema26, ema_signal FROM ind2")
VOLUME_Z_SQL = _with(INDICATORS_CTE, "SELECT symbol, date, volume, volume_z FROM ind")
TRUE_RANGE_ATR_SQL = _with(INDICATORS_CTE, "SELECT symbol, date, tr, atr, atr_norm FROM ind3")
EXTENDED_INDICATORS_SQL = _with(INDICATORS_CTE, f""",
ext AS (
  SELECT symbol, date,
    CASE WHEN count(returns) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(returns) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20d,
    close / NULLIF(lag(close, 10) OVER ({_W}), 0) - 1 AS momentum_10d,
    CASE WHEN count(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN volume / NULLIF(avg(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) END AS volume_anomaly,
    CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN 4 * stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
              / NULLIF(avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) END AS bb_width,
    close / NULLIF({_ewm(50, 1000)}, 0) - 1 AS trend_ema_50
  FROM ret)
SELECT * FROM ext""".replace("SELECT * FROM ext", "SELECT * FROM ext", 1)).replace("\n,\next AS", ",\next AS")

PRICE_RISK_SERIES_SQL = _with(FEATURES_CTE, "SELECT symbol, date, close, rv_21, atr_norm FROM feat")
EMA_CROSSOVERS_SQL = _with(FEATURES_CTE, f"""
SELECT symbol, date, ema_signal, prev_signal, CASE WHEN sign(ema_signal) > sign(prev_signal) THEN 'up' ELSE 'down' END AS direction
FROM (SELECT symbol, date, ema_signal, lag(ema_signal) OVER ({_W}) AS prev_signal FROM feat)
WHERE prev_signal IS NOT NULL AND sign(ema_signal) <> sign(prev_signal)""")
VOLUME_SHOCKS_SQL = _with(FEATURES_CTE, """
SELECT symbol, date, volume, volume_z, CASE WHEN volume_z > 2 THEN 'high' ELSE 'low' END AS side
FROM feat WHERE abs(volume_z) > 2""")
BARS_PREVIEW_SQL = _with(FEATURES_CTE, """
SELECT symbol, date, close, rv_21, ema_signal, volume_z, atr_norm FROM feat ORDER BY symbol, date LIMIT 5""")
FILTER_DATE_WINDOW_SQL = _with(FEATURES_CTE, """
SELECT symbol, date, close, returns, rv_21, ema_signal, volume_z, atr_norm FROM feat
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'""")
SELECT_BARS_SQL = _with(TYPED_BARS_CTE, """
SELECT symbol, date, open, high, low, close, volume FROM typed WHERE symbol IN ('^ZXC50')""")
SNAPSHOT_BARS_ONCE_SQL = SCAN_BARS_SQL
MISSING_TRADING_DAYS_SQL = _with(TYPED_BARS_CTE, """,
cal AS (SELECT DISTINCT date FROM typed),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM typed GROUP BY symbol)
SELECT s.symbol, c.date FROM span s JOIN cal c ON c.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.symbol = s.symbol AND t.date = c.date)""").replace("\n,\ncal", ",\ncal")
BARS_QUALITY_REPORT_SQL = _with(TYPED_BARS_CTE, f""",
d2 AS (SELECT * FROM dated),
per_symbol AS (
  SELECT symbol, count(*) AS landed_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bars_raw b WHERE b.symbol = d2.symbol)) AS duplicate_rows,
    count(*) FILTER (WHERE date IS NULL) AS rejected_dates,
    sum((CASE WHEN ({_num('open')}) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ({_num('high')}) IS NULL THEN 1 ELSE 0 END)
      + (CASE WHEN ({_num('low')}) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ({_num('close')}) IS NULL THEN 1 ELSE 0 END)
      + (CASE WHEN ({_num('volume')}) IS NULL THEN 1 ELSE 0 END)) AS null_cells,
    count(*) FILTER (WHERE date IS NOT NULL AND CAST(timezone('UTC', landed_at) AS DATE) - date > 7) AS late_rows
  FROM d2 GROUP BY symbol),
per_day AS (
  SELECT symbol, count(*) AS symbol_days, count(*) FILTER (WHERE v >= 2) AS restated_days,
         min(date) AS first_date, max(date) AS last_date
  FROM (SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS v FROM d2
        WHERE date IS NOT NULL GROUP BY symbol, date) GROUP BY symbol)
SELECT p.symbol, p.landed_rows, p.duplicate_rows, p.rejected_dates, coalesce(d.symbol_days, 0) AS symbol_days,
       coalesce(d.restated_days, 0) AS restated_days, p.null_cells, p.late_rows, d.first_date, d.last_date
FROM per_symbol p LEFT JOIN per_day d USING (symbol)""").replace("\n,\nd2 AS", ",\nd2 AS")
INDEX_BETA_SQL = _with(INDICATORS_CTE, """,
r AS (SELECT symbol, date, returns FROM ret WHERE returns IS NOT NULL),
b AS (SELECT date, returns AS rb FROM r WHERE symbol = '^ZXC50'),
j AS (SELECT r.symbol, r.returns, b.rb FROM r LEFT JOIN b USING (date) WHERE r.symbol <> '^ZXC50'),
g AS (SELECT symbol, count(rb) AS common_days,
             covar_samp(CASE WHEN rb IS NOT NULL THEN returns END, rb) AS cv, var_samp(rb) AS vb,
             var_samp(CASE WHEN rb IS NOT NULL THEN returns END) AS vx,
             corr(CASE WHEN rb IS NOT NULL THEN returns END, rb) AS cr
      FROM j GROUP BY symbol)
SELECT symbol, common_days, CASE WHEN common_days >= 60 AND vb > 0 THEN cv / vb END AS beta,
       CASE WHEN common_days >= 60 AND vb > 0 AND vx > 0 THEN cr END AS correlation FROM g""").replace("\n,\nr AS", ",\nr AS")
MAX_DRAWDOWN_SQL = _with(TYPED_BARS_CTE, f""",
pk AS (SELECT symbol, date, close, max(close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM complete),
dd AS (SELECT *, CASE WHEN peak <> 0 THEN 1 - close / peak END AS dd FROM pk),
m AS (SELECT symbol, max(dd) AS mdd FROM dd GROUP BY symbol),
tr AS (SELECT d.symbol, min(d.date) AS trough_date FROM dd d JOIN m USING (symbol) WHERE d.dd = m.mdd GROUP BY d.symbol),
tp AS (SELECT d.symbol, d.peak AS tpeak FROM dd d JOIN tr ON d.symbol = tr.symbol AND d.date = tr.trough_date)
SELECT m.symbol, m.mdd AS max_drawdown,
       (SELECT min(d.date) FROM dd d WHERE d.symbol = m.symbol AND d.date <= tr.trough_date AND d.close = tp.tpeak) AS peak_date,
       tr.trough_date
FROM m LEFT JOIN tr USING (symbol) LEFT JOIN tp USING (symbol)""").replace("\n,\npk AS", ",\npk AS")
HISTORICAL_VAR_SQL = _with(INDICATORS_CTE, """,
r AS (SELECT symbol, returns FROM ret WHERE returns IS NOT NULL),
q AS (SELECT symbol, count(*) AS n_returns, quantile_cont(returns, 0.05) AS q05, quantile_cont(returns, 0.01) AS q01
      FROM r GROUP BY symbol)
SELECT q.symbol, q.n_returns, -q.q05 AS var_95, -q.q01 AS var_99,
       -(SELECT avg(returns) FROM r WHERE r.symbol = q.symbol AND r.returns <= q.q05) AS es_95
FROM q""").replace("\n,\nr AS", ",\nr AS")

RISK_THRESHOLDS_SQL = _with(LABELS_CTE, "SELECT symbol, n_rows, q33, q66 FROM thr")
RISK_LABELS_SQL = _with(LABELS_CTE, """
SELECT symbol, date, rv_21, q33, q66, risk_label,
       CASE risk_label WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS risk_name FROM lab""")
BUILD_TRAINING_SET_SQL = _with(TRAINING_CTE, "SELECT * FROM training")
LAG_FEATURES_SQL = _with(FEATURES_CTE, f"""
SELECT symbol, date, close, rv_21, lag(ema_signal) OVER ({_W}) AS ema_signal, lag(volume_z) OVER ({_W}) AS volume_z,
       lag(atr_norm) OVER ({_W}) AS atr_norm FROM feat""")
LABEL_DISTRIBUTION_SQL = _with(LABELS_CTE, """,
cls AS (SELECT unnest([0, 1, 2]) AS risk_label),
tot AS (SELECT symbol, count(*) AS n FROM lab GROUP BY symbol)
SELECT t.symbol, CAST(c.risk_label AS INTEGER) AS risk_label,
       (SELECT count(*) FROM lab l WHERE l.symbol = t.symbol AND l.risk_label = c.risk_label) AS rows,
       (SELECT count(*) FROM lab l WHERE l.symbol = t.symbol AND l.risk_label = c.risk_label) / t.n AS share
FROM tot t, cls c""").replace("\n,\ncls AS", ",\ncls AS")
WALK_FORWARD_FOLDS_SQL = _with(TRAINING_CTE, """,
ds AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM training)),
f AS (SELECT unnest([1, 2, 3, 4, 5]) AS fold),
g AS (SELECT ds.*, f.fold, ds.n - (6 - f.fold) * (ds.n // 6) AS vs, ds.n - (5 - f.fold) * (ds.n // 6) AS ve
      FROM ds, f WHERE ds.n // 6 > 0)
SELECT CAST(fold AS INTEGER) AS fold, date, CASE WHEN i < vs THEN 'train' ELSE 'validation' END AS role
FROM g WHERE i < ve""").replace("\n,\nds AS", ",\nds AS")
CLASS_WEIGHTS_SQL = _with(TRAINING_CTE, """,
ds AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM training)),
f AS (SELECT unnest([1, 2, 3, 4, 5]) AS fold),
tr AS (SELECT f.fold, ds.date FROM ds, f WHERE ds.n // 6 > 0 AND ds.i < ds.n - (6 - f.fold) * (ds.n // 6)
       UNION ALL SELECT 0 AS fold, date FROM ds),
c AS (SELECT tr.fold, t.risk_label, count(*) AS rows FROM training t JOIN tr USING (date) GROUP BY tr.fold, t.risk_label)
SELECT CAST(fold AS INTEGER) AS fold, CAST(risk_label AS INTEGER) AS risk_label, rows,
       sum(rows) OVER (PARTITION BY fold) / (count(*) OVER (PARTITION BY fold) * rows) AS weight FROM c""").replace("\n,\nds AS", ",\nds AS")
SCALE_FEATURES_SQL = _with(TRAINING_CTE, """,
s AS (SELECT avg(ema_signal) AS m1, stddev_pop(ema_signal) AS s1, avg(volume_z) AS m2, stddev_pop(volume_z) AS s2,
             avg(atr_norm) AS m3, stddev_pop(atr_norm) AS s3 FROM training)
SELECT symbol, date, (ema_signal - m1) / NULLIF(s1, 0) AS ema_signal, (volume_z - m2) / NULLIF(s2, 0) AS volume_z,
       (atr_norm - m3) / NULLIF(s3, 0) AS atr_norm, risk_label FROM training, s""").replace("\n,\ns AS", ",\ns AS")
REGIME_TRANSITIONS_SQL = _with(LABELS_CTE, f""",
p AS (SELECT risk_label AS f, lead(risk_label) OVER ({_W}) AS t FROM lab),
grid AS (SELECT a.x AS from_label, b.x AS to_label FROM (SELECT unnest([0,1,2]) AS x) a, (SELECT unnest([0,1,2]) AS x) b),
c AS (SELECT g.from_label, g.to_label, (SELECT count(*) FROM p WHERE p.f = g.from_label AND p.t = g.to_label) AS transitions
      FROM grid g)
SELECT CAST(from_label AS INTEGER) AS from_label, CAST(to_label AS INTEGER) AS to_label, transitions,
       transitions / NULLIF(sum(transitions) OVER (PARTITION BY from_label), 0) AS probability FROM c""").replace("\n,\np AS", ",\np AS")
REGIME_SPELLS_SQL = _with(LABELS_CTE, f""",
fl AS (SELECT symbol, date, risk_label, CASE WHEN lag(risk_label) OVER ({_W}) = risk_label THEN 0 ELSE 1 END AS nw FROM lab),
sp AS (SELECT *, sum(nw) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM fl)
SELECT symbol, min(date) AS spell_start, max(date) AS spell_end, CAST(any_value(risk_label) AS INTEGER) AS risk_label,
       count(*) AS days FROM sp GROUP BY symbol, sid""").replace("\n,\nfl AS", ",\nfl AS")
SECTOR_RISK_BREADTH_SQL = _with(LABELS_CTE, """
SELECT l.date, i.sector, count(*) AS symbols, count(*) FILTER (WHERE l.risk_label = 2) AS high_symbols,
       count(*) FILTER (WHERE l.risk_label = 2) / count(*) AS high_share
FROM lab l LEFT JOIN instruments i USING (symbol) GROUP BY l.date, i.sector""")
MERGE_FEATURES_SQL = None  # set below, after the signal CTE

SIGNALS_CTE = HEADLINES_CTE.replace("headlines AS (SELECT * FROM arts2 WHERE date IS NOT NULL)",
                                    "headlines AS (SELECT * FROM arts2 WHERE date IS NOT NULL)") + f""",
sdedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY headline ORDER BY requested_at, response_id, position) AS rn
    FROM headlines WHERE headline IS NOT NULL) WHERE rn = 1),
skept AS (SELECT * FROM sdedup WHERE {_NOT_BLANK}),
stoks AS (SELECT *, regexp_extract_all(lower(headline), '\\p{{L}}+') AS t FROM skept),
spl AS (SELECT coalesce(list(term), []) AS pos_terms FROM polarity_terms WHERE polarity = 'positive'),
snl AS (SELECT coalesce(list(term), []) AS neg_terms FROM polarity_terms WHERE polarity = 'negative'),
sscored AS (
  SELECT stoks.*,
    len(list_filter(t, lambda x: list_contains(pos_terms, x))) AS np,
    len(list_filter(t, lambda x: list_contains(neg_terms, x))) AS nn
  FROM stoks, spl, snl),
sscored2 AS (
  SELECT s.* EXCLUDE (m, t), q.category,
    (exp(np - m) - exp(nn - m)) / (exp(nn - m) + exp(0.5 - m) + exp(np - m)) AS sentiment_score
  FROM (SELECT *, greatest(nn, 0.5, np) AS m FROM sscored) s LEFT JOIN search_queries q USING (query_id)),
sweighted AS (
  SELECT *, CASE WHEN category = 'geopolitical' THEN 1.5 * sentiment_score ELSE sentiment_score END AS weighted_score
  FROM sscored2),
sdaily AS (
  SELECT date, avg(weighted_score) AS sent_mean, coalesce(stddev_samp(weighted_score), 0) AS sent_volatility,
         count(*) AS headline_count FROM sweighted GROUP BY date),
signals AS (
  SELECT date, sent_mean, sent_volatility, headline_count,
    sent_mean * ln(1 + headline_count) AS news_impact,
    sent_volatility * sqrt(headline_count) AS news_uncertainty,
    greatest(-sent_mean, 0) * ln(1 + headline_count) AS negative_shock,
    list_reduce(list(sent_mean) OVER (ORDER BY date ROWS BETWEEN 70 PRECEDING AND CURRENT ROW), lambda acc, x: acc * 0.5 + x)
      * 0.5 / (1 - pow(0.5, len(list(sent_mean) OVER (ORDER BY date ROWS BETWEEN 70 PRECEDING AND CURRENT ROW))))
      AS sent_momentum,
    headline_count / avg(headline_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS headline_intensity
  FROM sdaily)"""

MERGE_FEATURES_SQL = _with(FEATURES_CTE + "," + SIGNALS_CTE, """
SELECT f.symbol, f.date, f.rv_21, f.ema_signal, f.volume_z, f.atr_norm,
       coalesce(s.news_impact, 0.0) AS news_impact, coalesce(s.news_uncertainty, 0.0) AS news_uncertainty,
       coalesce(s.negative_shock, 0.0) AS negative_shock, coalesce(s.sent_momentum, 0.0) AS sent_momentum,
       coalesce(s.headline_intensity, 0.0) AS headline_intensity
FROM feat f LEFT JOIN signals s USING (date)""")

SCAN_NEWS_SQL = _with(HEADLINES_CTE, "SELECT * FROM headlines")
FILTER_BLANK_HEADLINES_SQL = _with(HEADLINES_CTE, f"SELECT * FROM headlines WHERE headline IS NOT NULL AND {_NOT_BLANK}")
FILTER_RECENT_NEWS_SQL = _with(HEADLINES_CTE, """
SELECT h.* FROM headlines h JOIN search_queries q ON q.query_id = h.query_id AND q.language = 'en'
WHERE h.date BETWEEN (SELECT max(date) FROM headlines) - 7 AND (SELECT max(date) FROM headlines)""")
DEDUP_HEADLINES_SQL = _with(DEDUP_CTE, "SELECT * FROM dedup")
TAG_BY_QUERY_SQL = _with(DEDUP_CTE, r""",
hw AS (SELECT DISTINCT headline, regexp_extract_all(lower(headline), '[\p{L}\p{Nd}]+') AS w FROM kept),
qw AS (SELECT query_id, query_text, category, list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+')) AS w
       FROM search_queries WHERE active)
SELECT hw.headline, qw.query_id, qw.query_text, qw.category FROM hw, qw
WHERE len(qw.w) > 0 AND len(list_filter(qw.w, lambda x: list_contains(hw.w, x))) = len(qw.w)""").replace("\n,\nhw AS", ",\nhw AS")
SORT_HEADLINES_SQL = _with(DEDUP_CTE, """
SELECT row_number() OVER (ORDER BY date DESC, requested_at, response_id, position) AS ordinal,
       response_id, position, date, headline, sector_tag, source FROM dedup""")
LATEST_PER_QUERY_SQL = _with(HEADLINES_CTE.replace(
    "a.title AS headline, a.source.name AS source",
    "a.title AS headline, a.source.name AS source, a.publishedAt AS pub"), r""",
timed AS (
  SELECT *, CASE WHEN regexp_full_match(pub, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN TRY_CAST(pub AS TIMESTAMPTZ) END AS published_at FROM headlines),
rk AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY published_at DESC, response_id, position) AS rank
       FROM timed WHERE published_at IS NOT NULL)
SELECT query_id, CAST(rank AS INTEGER) AS rank, response_id, position, published_at, headline FROM rk WHERE rank <= 50""").replace("\n,\ntimed AS", ",\ntimed AS")
INGEST_COUNTS_SQL = _with(HEADLINES_CTE, """,
calls AS (SELECT query_id, any_value(query_text) AS query_text, count(*) AS responses,
                 count(*) FILTER (WHERE status IS DISTINCT FROM 'ok') AS failed_responses FROM resp GROUP BY query_id),
ac AS (SELECT query_id, count(*) FILTER (WHERE date IS NOT NULL) AS articles, count(*) FILTER (WHERE date IS NULL) AS rejected_articles,
              count(DISTINCT headline) FILTER (WHERE date IS NOT NULL) AS distinct_headlines FROM arts2 GROUP BY query_id),
per_q AS (SELECT c.query_id, c.query_text, c.responses, c.failed_responses, coalesce(a.articles, 0) AS articles,
                 coalesce(a.rejected_articles, 0) AS rejected_articles, coalesce(a.distinct_headlines, 0) AS distinct_headlines
          FROM calls c LEFT JOIN ac a USING (query_id))
SELECT * FROM per_q
UNION ALL
SELECT NULL, NULL, sum(responses), sum(failed_responses), sum(articles), sum(rejected_articles),
       (SELECT count(DISTINCT headline) FROM headlines) FROM per_q""").replace("\n,\ncalls AS", ",\ncalls AS")
SOURCE_ACTIVITY_SQL = _with(HEADLINES_CTE, f""",
k AS (SELECT * FROM headlines WHERE headline IS NOT NULL AND {_NOT_BLANK}),
g AS (SELECT date, source, count(*) AS articles, count(DISTINCT headline) AS distinct_headlines FROM k GROUP BY date, source)
SELECT date, source, articles, distinct_headlines, articles / sum(articles) OVER (PARTITION BY date) AS share,
       CAST(rank() OVER (PARTITION BY date ORDER BY articles DESC) AS INTEGER) AS rank FROM g""").replace("\n,\nk AS", ",\nk AS")
SCORE_HEADLINES_SQL = _with(DEDUP_CTE, """
SELECT response_id, position, query_id, date, headline, n_positive, n_negative, sentiment_score FROM scored2""")
GEO_WEIGHTED_SCORES_SQL = _with(DEDUP_CTE, """
SELECT s.response_id, s.position, s.date, q.category, s.sentiment_score,
       CASE WHEN q.category = 'geopolitical' THEN 1.5 * s.sentiment_score ELSE s.sentiment_score END AS weighted_score
FROM scored2 s LEFT JOIN search_queries q USING (query_id)""")
DAILY_SENTIMENT_SQL = _with(DEDUP_CTE, "SELECT * FROM daily")
NEWS_TO_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_SQL
DAILY_SENTIMENT_SIGNALS_SQL = _with(SIGNALS_CTE, "SELECT * FROM signals")
SENTIMENT_MOMENTUM_SQL = _with(DEDUP_CTE, """
SELECT date, sent_mean,
  list_reduce(list(sent_mean) OVER (ORDER BY date ROWS BETWEEN 70 PRECEDING AND CURRENT ROW), lambda acc, x: acc * 0.5 + x)
    * 0.5 / (1 - pow(0.5, len(list(sent_mean) OVER (ORDER BY date ROWS BETWEEN 70 PRECEDING AND CURRENT ROW)))) AS sent_momentum
FROM daily""")
HEADLINE_INTENSITY_SQL = _with(DEDUP_CTE, """
SELECT date, headline_count,
       headline_count / avg(headline_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS headline_intensity
FROM daily""")
SIGNAL_RANGES_SQL = _with(SIGNALS_CTE, """
SELECT 'news_impact' AS signal, min(news_impact) AS min_value, max(news_impact) AS max_value, avg(news_impact) AS mean_value FROM signals
UNION ALL SELECT 'news_uncertainty', min(news_uncertainty), max(news_uncertainty), avg(news_uncertainty) FROM signals
UNION ALL SELECT 'negative_shock', min(negative_shock), max(negative_shock), avg(negative_shock) FROM signals
UNION ALL SELECT 'sent_momentum', min(sent_momentum), max(sent_momentum), avg(sent_momentum) FROM signals
UNION ALL SELECT 'headline_intensity', min(headline_intensity), max(headline_intensity), avg(headline_intensity) FROM signals""")

RISK_HISTORY_CURRENT_SQL = _with(CURRENT_CTE, """
SELECT symbol, as_of_date, run_id, predicted_class, p_low, p_medium, p_high, model_version, run_ts, records FROM cur""")
UPSERT_RISK_HISTORY_SQL = _with(CURRENT_CTE, """,
last_day AS (SELECT max(as_of_date) AS d FROM cur),
batch AS (SELECT symbol, as_of_date, run_id, CAST((predicted_class + 1) % 3 AS INTEGER) AS predicted_class,
                 p_low, p_medium, p_high, model_version, run_ts + INTERVAL 1 DAY AS run_ts
          FROM cur WHERE as_of_date = (SELECT d FROM last_day))
SELECT symbol, as_of_date, run_id, predicted_class, p_low, p_medium, p_high, model_version, run_ts FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = c.symbol AND b.as_of_date = c.as_of_date)
UNION ALL SELECT * FROM batch""").replace("\n,\nlast_day AS", ",\nlast_day AS")
ALIGN_PREDICTIONS_SQL = _with(ALIGNED_CTE, "SELECT * FROM aligned")
PREDICTION_ACCURACY_SQL = _with(ALIGNED_CTE, """
SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE predicted_class = risk_label) AS correct,
       count(*) FILTER (WHERE predicted_class = risk_label) / count(*) AS accuracy
FROM aligned GROUP BY ROLLUP (model_version)""")
PREDICTION_LOG_LOSS_SQL = _with(ALIGNED_CTE, """,
x AS (SELECT model_version, p_low IS NOT NULL AND p_medium IS NOT NULL AND p_high IS NOT NULL AS ok,
             -ln(greatest(CASE risk_label WHEN 0 THEN p_low WHEN 1 THEN p_medium ELSE p_high END, 1e-15)) AS loss
      FROM aligned)
SELECT model_version, count(*) FILTER (WHERE ok) AS rows, count(*) FILTER (WHERE NOT ok) AS skipped_rows,
       avg(loss) FILTER (WHERE ok) AS log_loss FROM x GROUP BY ROLLUP (model_version)""").replace("\n,\nx AS", ",\nx AS")
CONFUSION_MATRIX_SQL = _with(ALIGNED_CTE, """,
grid AS (SELECT a.x AS actual, b.x AS predicted FROM (SELECT unnest([0,1,2]) AS x) a, (SELECT unnest([0,1,2]) AS x) b)
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       (SELECT count(*) FROM aligned WHERE risk_label = g.actual AND predicted_class = g.predicted) AS rows
FROM grid g""").replace("\n,\ngrid AS", ",\ngrid AS")
CLASSIFICATION_REPORT_SQL = _with(ALIGNED_CTE, """,
cls AS (SELECT unnest([0, 1, 2]) AS c),
pc AS (SELECT c, (SELECT count(*) FROM aligned WHERE predicted_class = c AND risk_label = c) AS tp,
              (SELECT count(*) FROM aligned WHERE predicted_class = c) AS npred,
              (SELECT count(*) FROM aligned WHERE risk_label = c) AS support FROM cls),
pr AS (SELECT c, coalesce(tp / NULLIF(npred, 0), 0) AS p, coalesce(tp / NULLIF(support, 0), 0) AS r, support FROM pc),
pf AS (SELECT c, p, r, coalesce(2 * p * r / NULLIF(p + r, 0), 0) AS f1, support FROM pr),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE predicted_class = risk_label) AS k FROM aligned)
SELECT CAST(c AS VARCHAR) AS label, p AS precision, r AS recall, f1, support FROM pf
UNION ALL SELECT 'accuracy', coalesce(k / NULLIF(n, 0), 0), coalesce(k / NULLIF(n, 0), 0), coalesce(k / NULLIF(n, 0), 0), n FROM tot
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT n FROM tot) FROM pf
UNION ALL SELECT 'weighted avg', coalesce(sum(p * support) / NULLIF((SELECT n FROM tot), 0), 0),
                 coalesce(sum(r * support) / NULLIF((SELECT n FROM tot), 0), 0),
                 coalesce(sum(f1 * support) / NULLIF((SELECT n FROM tot), 0), 0), (SELECT n FROM tot) FROM pf""").replace("\n,\ncls AS", ",\ncls AS")
_BACKTEST_CTE = ALIGNED_CTE + """,
syms AS (SELECT DISTINCT symbol FROM aligned),
ws AS (
  SELECT w.window_id, w.name, s.symbol,
         (SELECT count(*) FROM aligned a WHERE a.symbol = s.symbol AND a.date BETWEEN w.start_date AND w.end_date) AS rows,
         (SELECT min(date) FROM aligned a WHERE a.symbol = s.symbol AND a.date BETWEEN w.start_date AND w.end_date
            AND a.predicted_class = 2) AS first_signal_date,
         (SELECT min(date) FROM aligned a WHERE a.symbol = s.symbol AND a.date BETWEEN w.start_date AND w.end_date
            AND a.risk_label = 2) AS actual_start_date
  FROM crisis_windows w, syms s),
report AS (
  SELECT window_id, name, symbol, rows, first_signal_date, actual_start_date,
         CASE WHEN rows = 0 THEN 'no_data' WHEN first_signal_date IS NULL THEN 'no_signal'
              WHEN actual_start_date IS NULL THEN 'no_high_regime' ELSE 'ok' END AS status
  FROM ws)"""
CRISIS_BACKTEST_REPORT_SQL = _with(_BACKTEST_CTE, """
SELECT window_id, name, symbol, rows, first_signal_date, actual_start_date, status,
       CASE WHEN status = 'ok' THEN CAST(actual_start_date - first_signal_date AS INTEGER) END AS lead_days FROM report""")
CRISIS_LEAD_SUMMARY_SQL = _with(_BACKTEST_CTE, """
SELECT window_id, any_value(name) AS name, count(*) AS symbols, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'no_signal') AS no_signal,
       count(*) FILTER (WHERE status = 'no_high_regime') AS no_high_regime,
       count(*) FILTER (WHERE status = 'no_data') AS no_data,
       avg(actual_start_date - first_signal_date) FILTER (WHERE status = 'ok') AS mean_lead_days,
       quantile_cont(actual_start_date - first_signal_date, 0.5) FILTER (WHERE status = 'ok') AS median_lead_days
FROM report GROUP BY window_id""")
LATEST_VERDICT_SQL = _with(CURRENT_CTE, """
SELECT symbol, as_of_date, predicted_class,
       CASE predicted_class WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS risk_name, p_high
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY as_of_date DESC) AS r FROM cur) WHERE r = 1""")
RISK_REGIME_SERIES_SQL = _with(FEATURES_CTE + "," + CURRENT_CTE, """
SELECT f.symbol, f.date, f.close, c.p_high FROM feat f JOIN cur c ON c.symbol = f.symbol AND c.as_of_date = f.date""")
DAILY_PREDICTION_MIX_SQL = _with(CURRENT_CTE, """
SELECT as_of_date, count(*) AS symbols, count(*) FILTER (WHERE predicted_class = 0) AS n_low,
       count(*) FILTER (WHERE predicted_class = 1) AS n_medium, count(*) FILTER (WHERE predicted_class = 2) AS n_high,
       count(*) FILTER (WHERE predicted_class = 2) / count(*) AS high_share, avg(p_high) AS mean_p_high
FROM cur GROUP BY as_of_date""")

MODEL_DRIFT_BY_MONTH_SQL = _with(ALIGNED_CTE, """
SELECT model_version, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       avg(CASE WHEN predicted_class = risk_label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(CASE risk_label WHEN 0 THEN p_low WHEN 1 THEN p_medium ELSE p_high END, 1e-15)))
         FILTER (WHERE p_low IS NOT NULL AND p_medium IS NOT NULL AND p_high IS NOT NULL) AS log_loss
FROM aligned GROUP BY model_version, date_trunc('month', date)""")

SYMBOL_FEATURE_DRIFT_SQL = _with(TRAINING_CTE, """,
whole AS (SELECT symbol, avg(ema_signal) AS m1, stddev_pop(ema_signal) AS s1, avg(volume_z) AS m2,
                 stddev_pop(volume_z) AS s2, avg(atr_norm) AS m3, stddev_pop(atr_norm) AS s3
          FROM training GROUP BY symbol),
monthly AS (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
                   avg(ema_signal) AS ema_signal_mean, avg(volume_z) AS volume_z_mean, avg(atr_norm) AS atr_norm_mean
            FROM training GROUP BY symbol, date_trunc('month', date))
SELECT m.symbol, m.month, m.rows, m.ema_signal_mean, m.volume_z_mean, m.atr_norm_mean,
       (m.ema_signal_mean - w.m1) / NULLIF(w.s1, 0) AS ema_signal_shift,
       (m.volume_z_mean - w.m2) / NULLIF(w.s2, 0) AS volume_z_shift,
       (m.atr_norm_mean - w.m3) / NULLIF(w.s3, 0) AS atr_norm_shift
FROM monthly m JOIN whole w USING (symbol)""").replace("\n,\nwhole AS", ",\nwhole AS")

PROBABILITY_CALIBRATION_SQL = _with(ALIGNED_CTE, """,
cases AS (SELECT unnest([0, 1, 2]) AS risk_class, unnest([p_low, p_medium, p_high]) AS p, risk_label FROM aligned)
SELECT risk_class, CAST(len(list_filter(range(1, 10), lambda b: p >= CAST(b AS DOUBLE) / 10)) AS INTEGER) AS band,
       count(*) AS cases, avg(p) AS mean_probability,
       avg(CASE WHEN risk_label = risk_class THEN 1 ELSE 0 END) AS observed_share
FROM cases WHERE p BETWEEN 0 AND 1 GROUP BY 1, 2""").replace("\n,\ncases AS", ",\ncases AS")

RISK_OFF_BACKTEST_SQL = _with(TYPED_BARS_CTE + "," + CURRENT_CTE, """,
moves AS (SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS m FROM complete WHERE close > 0),
used AS (SELECT m.symbol, m.date, m.m, CASE WHEN c.predicted_class = 2 THEN 1.0 ELSE m.m END AS g, c.predicted_class
         FROM moves m ASOF JOIN cur c ON m.symbol = c.symbol AND m.date > c.as_of_date WHERE m.m IS NOT NULL),
paths AS (SELECT *, product(m) OVER w AS hold, product(g) OVER w AS guarded FROM used WINDOW w AS (PARTITION BY symbol ORDER BY date)),
falls AS (SELECT *, 1 - hold / greatest(1, max(hold) OVER w) AS hf, 1 - guarded / greatest(1, max(guarded) OVER w) AS gf
          FROM paths WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, count(*) AS days, count(*) FILTER (WHERE predicted_class = 2) AS days_out, arg_max(hold, date) - 1 AS hold_return,
       arg_max(guarded, date) - 1 AS guarded_return, max(hf) AS hold_drawdown, max(gf) AS guarded_drawdown
FROM falls GROUP BY symbol""").replace("\n,\nmoves AS", ",\nmoves AS")

REFRESH_FEATURES_SQL = _with(FEATURES_CTE, ",\nearly AS (WITH " + TYPED_BARS_CTE.replace(
    "FROM bars_raw)", "FROM bars_raw WHERE landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')") + """ SELECT * FROM typed),
kept AS (SELECT symbol, count(*) AS n FROM feat GROUP BY symbol)
SELECT t.symbol, count(*) FILTER (WHERE e.date IS NULL) AS new_bars, count(*) FILTER (WHERE e.date IS NOT NULL) AS changed_bars,
       min(t.date) AS first_changed_date, coalesce(max(k.n), 0) AS feature_rows
FROM typed t LEFT JOIN early e ON e.symbol = t.symbol AND e.date = t.date LEFT JOIN kept k ON k.symbol = t.symbol
WHERE e.date IS NULL OR (t.open, t.high, t.low, t.close, t.volume) IS DISTINCT FROM (e.open, e.high, e.low, e.close, e.volume)
GROUP BY t.symbol""").replace("\n,\nearly AS", ",\nearly AS")

_BROKEN = """coalesce(least(open, high, low, close) <= 0, false) OR coalesce(volume < 0, false) OR coalesce(high < low, false)
  OR coalesce(open < low, false) OR coalesce(open > high, false) OR coalesce(close < low, false) OR coalesce(close > high, false)"""
IMPLAUSIBLE_BAR_IMPACT_SQL = _with(LABELS_CTE, ",\nclean AS (WITH " + LABELS_CTE.replace(
    "FROM typed)", f"FROM typed WHERE NOT ({_BROKEN}))") + f""" SELECT * FROM lab),
days AS (SELECT l.symbol, count(*) AS n, count(*) FILTER (WHERE l.risk_label <> c.risk_label) AS moved
         FROM lab l JOIN clean c ON c.symbol = l.symbol AND c.date = l.date GROUP BY l.symbol)
SELECT t.symbol, count(*) AS bars, count(*) FILTER (WHERE {_BROKEN}) AS implausible_bars,
       coalesce(max(d.n), 0) AS labelled_days, coalesce(max(d.moved), 0) AS relabelled_days
FROM typed t LEFT JOIN days d ON d.symbol = t.symbol GROUP BY t.symbol""").replace("\n,\nclean AS", ",\nclean AS")

VALIDATE_NEWS_SIGNALS_SQL = _with(INDICATORS_CTE, ",\ngeo AS (WITH " + SIGNALS_CTE + " SELECT * FROM signals),\nplain AS (WITH " + SIGNALS_CTE.replace(
    "1.5 * sentiment_score", "sentiment_score") + """ SELECT * FROM signals),
moves AS (SELECT date, abs(lead(returns) OVER (ORDER BY date)) AS move FROM ret WHERE symbol = '^ZXC50'),
both_ways AS (SELECT 'geo' AS weighting, * FROM geo UNION ALL SELECT 'plain', * FROM plain),
pairs AS (
  SELECT weighting, move, unnest(['news_impact', 'news_uncertainty', 'negative_shock', 'sent_momentum', 'headline_intensity']) AS signal,
         unnest([news_impact, news_uncertainty, negative_shock, sent_momentum, headline_intensity]) AS x
  FROM both_ways JOIN moves USING (date) WHERE move IS NOT NULL),
names AS (SELECT unnest(['geo', 'plain']) AS weighting),
signal_names AS (SELECT unnest(['news_impact', 'news_uncertainty', 'negative_shock', 'sent_momentum', 'headline_intensity']) AS signal)
SELECT n.weighting, s.signal, count(x) AS n_pairs,
       CASE WHEN count(x) >= 30 AND min(x) < max(x) AND min(move) < max(move) THEN corr(x, move) END AS correlation
FROM names n CROSS JOIN signal_names s LEFT JOIN pairs p ON p.weighting = n.weighting AND p.signal = s.signal GROUP BY ALL""").replace("\n,\ngeo AS", ",\ngeo AS")

SENTIMENT_PRICE_DIVERGENCE_SQL = _with(INDICATORS_CTE + "," + DEDUP_CTE, """
SELECT date, returns, sent_mean, headline_count, CASE WHEN returns > 0 THEN 'price_up' ELSE 'price_down' END AS direction
FROM ret JOIN daily USING (date)
WHERE symbol = '^ZXC50' AND ((returns > 0.01 AND sent_mean < -0.1) OR (returns < -0.01 AND sent_mean > 0.1))""")

# Day by day: every active query's days in the span that no ok call covers, joined into runs.
NEWS_COVERAGE_GAPS_SQL = """
WITH dated AS (
  SELECT DISTINCT response_id, query_id, status = 'ok' AS ok, CAST(requested_at AS DATE) AS last,
         CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(from_date AS DATE) END AS since
  FROM news_responses JOIN search_queries USING (query_id) WHERE active),
calls AS (SELECT *, CASE WHEN since <= last THEN since ELSE last END AS first FROM dated),
covered AS (
  SELECT DISTINCT query_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM calls WHERE ok),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM covered),
missing AS (
  SELECT query_id, query_text, day, day - CAST(row_number() OVER (PARTITION BY query_id ORDER BY day) AS INTEGER) AS run
  FROM search_queries CROSS JOIN span ANTI JOIN covered USING (query_id, day) WHERE active),
runs AS (
  SELECT query_id, query_text, min(day) AS first_day, max(day) AS last_day, count(*) AS days
  FROM missing GROUP BY query_id, query_text, run)
SELECT runs.*, (SELECT count(*) FROM calls WHERE calls.query_id = runs.query_id AND ok IS NOT TRUE
                AND first <= last_day AND last >= first_day) AS failed_calls
FROM runs"""

REFERENCE_SQL: dict[str, str] = {
    "news_coverage_gaps": NEWS_COVERAGE_GAPS_SQL,
    "probability_calibration": PROBABILITY_CALIBRATION_SQL,
    "risk_off_backtest": RISK_OFF_BACKTEST_SQL,
    "refresh_features": REFRESH_FEATURES_SQL,
    "implausible_bar_impact": IMPLAUSIBLE_BAR_IMPACT_SQL,
    "validate_news_signals": VALIDATE_NEWS_SIGNALS_SQL,
    "sentiment_price_divergence": SENTIMENT_PRICE_DIVERGENCE_SQL,
    "scan_bars": SCAN_BARS_SQL,
    "coerce_bar_values": COERCE_BAR_VALUES_SQL,
    "forward_fill_bars": FORWARD_FILL_BARS_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "realized_vol": REALIZED_VOL_SQL,
    "ema_indicators": EMA_INDICATORS_SQL,
    "volume_z": VOLUME_Z_SQL,
    "true_range_atr": TRUE_RANGE_ATR_SQL,
    "extended_indicators": EXTENDED_INDICATORS_SQL,
    "price_risk_series": PRICE_RISK_SERIES_SQL,
    "ema_crossovers": EMA_CROSSOVERS_SQL,
    "volume_shocks": VOLUME_SHOCKS_SQL,
    "bars_preview": BARS_PREVIEW_SQL,
    "filter_date_window": FILTER_DATE_WINDOW_SQL,
    "select_bars": SELECT_BARS_SQL,
    "snapshot_bars_once": SNAPSHOT_BARS_ONCE_SQL,
    "missing_trading_days": MISSING_TRADING_DAYS_SQL,
    "bars_quality_report": BARS_QUALITY_REPORT_SQL,
    "index_beta": INDEX_BETA_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "historical_var": HISTORICAL_VAR_SQL,
    "risk_thresholds": RISK_THRESHOLDS_SQL,
    "risk_labels": RISK_LABELS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "merge_features": MERGE_FEATURES_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "walk_forward_folds": WALK_FORWARD_FOLDS_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "regime_transitions": REGIME_TRANSITIONS_SQL,
    "regime_spells": REGIME_SPELLS_SQL,
    "sector_risk_breadth": SECTOR_RISK_BREADTH_SQL,
    "scan_news": SCAN_NEWS_SQL,
    "filter_blank_headlines": FILTER_BLANK_HEADLINES_SQL,
    "filter_recent_news": FILTER_RECENT_NEWS_SQL,
    "dedup_headlines": DEDUP_HEADLINES_SQL,
    "tag_by_query": TAG_BY_QUERY_SQL,
    "sort_headlines": SORT_HEADLINES_SQL,
    "latest_per_query": LATEST_PER_QUERY_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "source_activity": SOURCE_ACTIVITY_SQL,
    "score_headlines": SCORE_HEADLINES_SQL,
    "geo_weighted_scores": GEO_WEIGHTED_SCORES_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "news_to_daily_sentiment": NEWS_TO_DAILY_SENTIMENT_SQL,
    "daily_sentiment_signals": DAILY_SENTIMENT_SIGNALS_SQL,
    "sentiment_momentum": SENTIMENT_MOMENTUM_SQL,
    "headline_intensity": HEADLINE_INTENSITY_SQL,
    "signal_ranges": SIGNAL_RANGES_SQL,
    "risk_history_current": RISK_HISTORY_CURRENT_SQL,
    "upsert_risk_history": UPSERT_RISK_HISTORY_SQL,
    "align_predictions": ALIGN_PREDICTIONS_SQL,
    "prediction_accuracy": PREDICTION_ACCURACY_SQL,
    "prediction_log_loss": PREDICTION_LOG_LOSS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "crisis_backtest_report": CRISIS_BACKTEST_REPORT_SQL,
    "crisis_lead_summary": CRISIS_LEAD_SUMMARY_SQL,
    "latest_verdict": LATEST_VERDICT_SQL,
    "risk_regime_series": RISK_REGIME_SERIES_SQL,
    "daily_prediction_mix": DAILY_PREDICTION_MIX_SQL,
    "model_drift_by_month": MODEL_DRIFT_BY_MONTH_SQL,
    "symbol_feature_drift": SYMBOL_FEATURE_DRIFT_SQL,
}
