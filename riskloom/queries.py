"""Ready-to-run queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the source tables
(``bars_raw.parquet``, ``news_responses.parquet`` ...) and returns a
DataFrame. They chain the operators exactly as a daily job would; where a
query stores something (a feature table, a model, a history copy, a stream's
checkpoint) it writes below the session's work folder (see
:mod:`riskloom.session`). Fixed choices a caller would normally pass (a date
range, an as-of date) are derived from the data so that every query covers
whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import explain as explain_ops
from riskloom.operators import history as hist
from riskloom.operators import market as mkt
from riskloom.operators import (backtest, coverage, known_bars, metrics, news, plausibility, regimes, sentiment,
                                sentiment_market, stories, validation)
from riskloom.operators.clean import complete_bars, drop_incomplete, forward_fill
from riskloom.operators.dataset import (MODEL_FEATURES, class_weights, lag_features, merge_signals,
                                        scale_features, training_set, walk_forward_folds)
from riskloom.operators.indicators import (EXTENDED_FEATURES, extended_indicators, market_features, with_emas,
                                           with_realized_vol, with_returns, with_true_range_atr, with_volume_z)
from riskloom.operators.labels import (approx_thresholds, label_distribution, regime_spells, regime_transitions,
                                       risk_labels, risk_thresholds)
from riskloom.operators.model import BoostingParams, predict
from riskloom.plans import news as news_job
from riskloom.plans.daily import daily_risk_run
from riskloom.plans.history import HistoryStore
from riskloom.plans.refresh import refresh_features
from riskloom.session import new_location, stable_location
from riskloom.sources.bars import coerce_bar_values, scan_bars, select_bars, snapshot_once
from riskloom.sources.news import scan_news
from riskloom.sources.tables import read_table
from riskloom.sources.versions import replace_table

# ------------------------------------------------------------------ inputs


def _raw(spark, d):
    return read_table(spark, d, "bars_raw")


def _typed(spark, d):
    return scan_bars(_raw(spark, d))


def _complete(spark, d):
    return complete_bars(_typed(spark, d))


def _features(spark, d):
    return market_features(_complete(spark, d))


def _labels(spark, d):
    return risk_labels(_features(spark, d))


def training_rows(spark, d):
    return training_set(_features(spark, d))


def _headlines(spark, d):
    return scan_news(read_table(spark, d, "news_responses"))


def _terms(spark, d):
    return read_table(spark, d, "polarity_terms")


def _queries(spark, d):
    return read_table(spark, d, "search_queries")


def _scored(spark, d):
    return news_job.scored_headlines(_headlines(spark, d), _terms(spark, d))


def _daily(spark, d):
    return news_job.daily_from_headlines(_headlines(spark, d), _terms(spark, d))


def _signals(spark, d):
    return news_job.signals_from_headlines(_headlines(spark, d), _terms(spark, d), _queries(spark, d))


def _current(spark, d):
    return hist.current_records(read_table(spark, d, "risk_history"))


def _aligned(spark, d):
    return hist.align_predictions(_current(spark, d), _labels(spark, d))


# ------------------------------------------------------------ market data


def scan_bars_query(spark: SparkSession, d: str) -> DataFrame:
    """Typed daily bars (latest delivery per symbol and day); unparseable dates
    are written to a quarantine table and the typed bars to a table."""
    raw = _raw(spark, d)
    loc = new_location(spark, "typed-bars")
    from riskloom.sources.bars import rejected_bars

    rejected_bars(raw).write.mode("overwrite").parquet(f"{loc}/rejects")
    scan_bars(raw).write.mode("overwrite").parquet(f"{loc}/bars")
    return spark.read.parquet(f"{loc}/bars")


def coerce_bar_values_query(spark, d):
    """Every landed row with its five text cells typed as doubles."""
    return coerce_bar_values(_raw(spark, d))


def forward_fill_bars(spark, d):
    """Typed bars with gaps filled from the symbol's last known value."""
    return forward_fill(_typed(spark, d))


def drop_incomplete_rows(spark, d):
    """Filled bars without any missing price or volume."""
    return drop_incomplete(forward_fill(_typed(spark, d)))


def refresh_features_query(spark, d, since="2025-07-01"):
    """Bring a feature table of all bars landed before ``since`` up to date with the rest;
    one row per symbol that changed."""
    raw, early = _raw(spark, d), F.col("landed_at") < F.lit(since).cast("timestamp")
    store = new_location(spark, "feature-store")
    refresh_features(spark, raw.where(early), store)
    return refresh_features(spark, raw.where(early.isNull() | ~early), store)


def daily_returns(spark, d):
    return with_returns(_complete(spark, d)).select("symbol", "date", "close", "returns")


def realized_vol(spark, d):
    return with_realized_vol(with_returns(_complete(spark, d))).select("symbol", "date", "returns", "rv_21")


def ema_indicators(spark, d):
    return with_emas(_complete(spark, d)).select("symbol", "date", "close", "ema12", "ema26", "ema_signal")


def volume_z(spark, d):
    return with_volume_z(_complete(spark, d)).select("symbol", "date", "volume", "volume_z")


def true_range_atr(spark, d):
    return with_true_range_atr(_complete(spark, d)).select("symbol", "date", "tr", "atr", "atr_norm")


def extended_indicators_query(spark, d):
    return extended_indicators(_complete(spark, d)).select("symbol", "date", *EXTENDED_FEATURES)


def price_risk_series(spark, d):
    return mkt.price_risk_series(_features(spark, d))


def ema_crossovers(spark, d):
    return mkt.ema_crossovers(_features(spark, d))


def volume_shocks(spark, d):
    return mkt.volume_shocks(_features(spark, d))


def bars_preview(spark, d):
    return mkt.preview(_features(spark, d))


def filter_date_window(spark, d):
    """Feature rows of the calendar year 2020 (computed over the full history first)."""
    f = _features(spark, d)
    return mkt.filter_date_window(f, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).select(
        "symbol", "date", "close", "returns", "rv_21", "ema_signal", "volume_z", "atr_norm")


def select_bars_query(spark, d):
    """Benchmark bars over the whole history (both bounds open)."""
    return select_bars(_typed(spark, d))


def snapshot_bars_once(spark, d):
    """Stores the typed bars once at a per-folder location, then serves the stored rows."""
    target = stable_location(spark, "bars-snapshot", d)
    return snapshot_once(spark, lambda: _typed(spark, d), target)


def bars_quality_report(spark, d):
    return mkt.bars_quality_report(_raw(spark, d))


def missing_trading_days(spark, d):
    return mkt.missing_trading_days(_typed(spark, d))


def table_profile(spark, d):
    """Column profile of the four landed tables that change with each delivery."""
    parts = [mkt.table_profile(read_table(spark, d, t), t)
             for t in ("bars_raw", "news_responses", "instruments", "risk_history")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_beta(spark, d):
    return mkt.index_beta(with_returns(_complete(spark, d)))


def max_drawdown(spark, d):
    return mkt.max_drawdown(_complete(spark, d))


def historical_var(spark, d):
    return mkt.historical_var(with_returns(_complete(spark, d)))


# ----------------------------------------------------------------- labels


def risk_thresholds_query(spark, d):
    return risk_thresholds(_features(spark, d))


def approx_risk_thresholds(spark, d):
    return approx_thresholds(_features(spark, d))


def risk_labels_query(spark, d):
    return _labels(spark, d).select("symbol", "date", "rv_21", "q33", "q66", "risk_label", "risk_name")


def lag_features_query(spark, d):
    f = _features(spark, d).select("symbol", "date", "close", "rv_21", *MODEL_FEATURES)
    return lag_features(f)


def volatility_regimes(spark, d):
    """A three-state switching model of each symbol's returns, compared with its risk labels.
    Each day's state probabilities are written beside it."""
    found = replace_table(regimes.fit_regimes(_complete(spark, d)), stable_location(spark, "regime-fits", d))
    replace_table(found.select("symbol", "date", "p_low", "p_medium", "p_high"), stable_location(spark, "regimes", d))
    return regimes.regime_summary(found, _labels(spark, d))


def label_distribution_query(spark, d):
    return label_distribution(_labels(spark, d))


def regime_transitions_query(spark, d):
    return regime_transitions(_labels(spark, d))


def regime_spells_query(spark, d):
    return regime_spells(_labels(spark, d))


def sector_risk_breadth(spark, d):
    return mkt.sector_risk_breadth(_labels(spark, d), read_table(spark, d, "instruments"))


def walk_forward_folds_query(spark, d):
    return walk_forward_folds(training_rows(spark, d).select("date"))


def scale_features_query(spark, d):
    """Pooled z-scores fitted on all rows."""
    return scale_features(training_rows(spark, d))


def symbol_feature_drift(spark, d):
    """Monthly feature means per symbol and their shift from the symbol's history."""
    from riskloom.operators.dataset import monthly_feature_drift

    return monthly_feature_drift(training_rows(spark, d))


def merge_features_query(spark, d):
    f = _features(spark, d).select("symbol", "date", "rv_21", *MODEL_FEATURES)
    return merge_signals(f, _signals(spark, d))


# ------------------------------------------------------------------ model


# Bumped whenever the stored model's meaning changes, so an old store is not reused.
MODEL_FORMAT = 3


def model_store_location(spark, d, names=MODEL_FEATURES):
    return stable_location(spark, "risk-model", f"{MODEL_FORMAT}|{d}|{','.join(names)}")


def _report(spark, scored):
    """The classification report; the confusion matrix is written beside it."""
    scored = scored.select("risk_label", F.col("prediction").alias("predicted_class")).persist()
    metrics.confusion_matrix(scored).write.mode("overwrite").parquet(new_location(spark, "confusion"))
    return metrics.classification_report(scored)


def daily_risk_run_query(spark, d):
    """The daily run for the latest trading day, with news signals and a back-test."""
    features = _features(spark, d)
    signals = _signals(spark, d)
    as_of = training_rows(spark, d).agg(F.max("date")).first()[0]
    store = HistoryStore(read_table(spark, d, "risk_history"), new_location(spark, "risk-history"))
    out = new_location(spark, "daily-run")
    names = [*MODEL_FEATURES, *sentiment.SIGNALS]
    run = daily_risk_run(spark, features, signals, as_of, model_store_location(spark, d, names), store, out,
                         use_sentiment=True, backtest=True,
                         crisis_windows=read_table(spark, d, "crisis_windows"))
    return run.records


def implausible_bar_impact(spark, d):
    """Risk labels that hang on impossible bars; these are written aside with their reasons."""
    typed = scan_bars_query(spark, d)
    rejects = plausibility.with_reasons(typed).where(F.size("reasons") > 0)
    replace_table(rejects, stable_location(spark, "implausible-bars", d))
    return plausibility.implausible_bar_impact(typed)


# ------------------------------------------------------------------- news


def scan_news_query(spark, d):
    """Headline rows; failed calls and undated articles are written aside."""
    from riskloom.sources.news import failed_calls, undated_articles

    responses = read_table(spark, d, "news_responses")
    loc = new_location(spark, "headlines")
    failed_calls(responses).write.mode("overwrite").parquet(f"{loc}/failed_calls")
    undated_articles(responses).write.mode("overwrite").parquet(f"{loc}/rejects")
    scan_news(responses).write.mode("overwrite").parquet(f"{loc}/headlines")
    return spark.read.parquet(f"{loc}/headlines")


def filter_blank_headlines(spark, d):
    return news.filter_blank_headlines(_headlines(spark, d))


def filter_recent_news(spark, d):
    """Headlines of the last days up to the newest headline date."""
    h = _headlines(spark, d)
    as_of = h.agg(F.max("date")).first()[0]
    return news.filter_recent_news(h, _queries(spark, d), as_of)


def dedup_headlines(spark, d):
    return news.dedup_headlines(_headlines(spark, d))


def group_news_stories(spark, d):
    """Stories printed under several headlines. Daily sentiment that counts each once is
    written beside them."""
    found = replace_table(stories.news_stories(_headlines(spark, d)), stable_location(spark, "stories", d))
    daily = sentiment.daily_sentiment(sentiment.score_headlines(found, _terms(spark, d)))
    replace_table(daily, stable_location(spark, "story-sentiment", d))
    return found


def tag_by_query(spark, d):
    return news.tag_by_query(news.dedup_headlines(_headlines(spark, d)), _queries(spark, d))


def sort_headlines(spark, d):
    return news.sort_headlines(news.dedup_headlines(_headlines(spark, d)))


def latest_per_query(spark, d):
    return news.latest_per_query(read_table(spark, d, "news_responses"))


def ingest_counts(spark, d):
    return news.ingest_counts(read_table(spark, d, "news_responses"))


def news_coverage_gaps(spark, d):
    """Stretches of days that no successful call of a search query covered, to be fetched again."""
    return coverage.coverage_gaps(read_table(spark, d, "news_responses"), _queries(spark, d))


def source_activity(spark, d):
    return news.source_activity(_headlines(spark, d))


def approx_distinct_headlines(spark, d):
    return news.approx_distinct_headlines(_headlines(spark, d))


def score_headlines(spark, d):
    return _scored(spark, d).select("response_id", "position", "query_id", "date", "headline", "n_positive",
                                    "n_negative", "sentiment_score")


def score_headlines_supplied_model(spark, d):
    """Headlines scored through the batched model path, here with a small term-count model."""
    terms = _terms(spark, d).collect()
    pos = [r.term for r in terms if r.polarity == "positive"]
    neg = [r.term for r in terms if r.polarity == "negative"]
    deduped = news.dedup_headlines(_headlines(spark, d))
    scored = sentiment.score_with_model(deduped, sentiment.keyword_logits_model(pos, neg),
                                        ("negative", "neutral", "positive"))
    return scored.select("response_id", "position", "query_id", "date", "headline", "sentiment_score")


def geo_weighted_scores(spark, d):
    return sentiment.geo_weighted_scores(_scored(spark, d), _queries(spark, d)).select(
        "response_id", "position", "date", "category", "sentiment_score", "weighted_score")


def daily_sentiment(spark, d):
    return _daily(spark, d)


def news_to_daily_sentiment(spark, d):
    """The news job: replaces the folder's daily sentiment table and reads it back."""
    return news_job.news_to_daily_sentiment(spark, d, stable_location(spark, "daily-sentiment", d)).table


def daily_sentiment_signals(spark, d):
    return news_job.daily_signals(spark, d, stable_location(spark, "signals", d))


def sentiment_momentum(spark, d):
    return sentiment.sentiment_momentum(_daily(spark, d)).select("date", "sent_mean", "sent_momentum")


def headline_intensity(spark, d):
    return sentiment.headline_intensity(_daily(spark, d)).select("date", "headline_count", "headline_intensity")


def signal_ranges(spark, d):
    return sentiment.signal_ranges(_signals(spark, d))


def accumulate_daily_sentiment(spark, d):
    """One daily run per distinct headline date, in date order, merged into the folder's store."""
    from pyspark.sql import Window

    h = _headlines(spark, d)
    # one row per calendar day with news: a calendar-sized table
    runs = h.select(F.col("date").alias("as_of")).distinct().select(
        F.row_number().over(Window.orderBy("as_of")).alias("seq"), "as_of")
    store = stable_location(spark, "sentiment-store", d)
    return news_job.accumulate_daily_sentiment(spark, h, _terms(spark, d), _queries(spark, d), store, runs)


def sentiment_return_lead_lag(spark, d):
    return sentiment_market.lead_lag_correlation(_daily(spark, d), _benchmark_returns(spark, d))


def _benchmark_returns(spark, d):
    return with_returns(_complete(spark, d)).filter(F.col("symbol") == mkt.BENCHMARK)


def validate_news_signals(spark, d):
    """Correlation of each news signal with the size of the next day's benchmark move, with
    and without the extra weight of geopolitical news."""
    weightings = {"geo": _signals(spark, d), "plain": sentiment.sentiment_signals(_daily(spark, d))}
    return sentiment_market.signal_validity(_benchmark_returns(spark, d), weightings)


def sentiment_price_divergence(spark, d):
    return sentiment_market.price_divergence(_benchmark_returns(spark, d), _daily(spark, d))


# ---------------------------------------------------------------- history


def risk_history_current(spark, d):
    return _current(spark, d)


def upsert_risk_history(spark, d):
    """Merge a rerun of the latest recorded day (classes shifted, a day later) into
    the history, then read its current records."""
    history = read_table(spark, d, "risk_history")
    store = HistoryStore(history, new_location(spark, "risk-history"))
    cur = hist.current_records(history)
    last = cur.agg(F.max("as_of_date")).first()[0]
    batch = cur.filter(F.col("as_of_date") == F.lit(last)).select(
        "symbol", "as_of_date", "run_id", ((F.col("predicted_class") + 1) % 3).cast("int").alias("predicted_class"),
        "p_low", "p_medium", "p_high", "model_version", (F.col("run_ts") + F.expr("INTERVAL 1 DAY")).alias("run_ts"))
    store.upsert(batch)
    return hist.current_records(store.read(), with_count=False)


def align_predictions(spark, d):
    return _aligned(spark, d)


def prediction_accuracy(spark, d):
    return metrics.accuracy_by_version(_aligned(spark, d))


def prediction_log_loss(spark, d):
    return metrics.log_loss_by_version(_aligned(spark, d))


def confusion_matrix(spark, d):
    return metrics.confusion_matrix(_aligned(spark, d))


def classification_report(spark, d):
    return metrics.classification_report(_aligned(spark, d))


def probability_calibration(spark, d):
    return metrics.probability_calibration(_aligned(spark, d))


def risk_off_backtest(spark, d):
    """Return and drawdown of leaving a symbol after each recorded High prediction."""
    return backtest.risk_off_backtest(_complete(spark, d), _current(spark, d))


def crisis_backtest_report(spark, d):
    return metrics.crisis_backtest(_aligned(spark, d), read_table(spark, d, "crisis_windows"))


def crisis_lead_summary(spark, d):
    return metrics.crisis_lead_summary(crisis_backtest_report(spark, d))


def model_drift_by_month(spark, d):
    """Monthly accuracy and log loss of the recorded predictions per model version."""
    return metrics.monthly_drift(_aligned(spark, d))


def latest_verdict(spark, d):
    return hist.latest_verdict(_current(spark, d))


def risk_regime_series(spark, d):
    return hist.risk_regime_series(_features(spark, d), _current(spark, d))


def daily_prediction_mix(spark, d):
    return hist.daily_prediction_mix(_current(spark, d))
