"""Market analytics jobs over the decoded quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import hourly as H
from tickstream.operators import market as M
from tickstream.operators import sketches as S
from tickstream.operators.decode import decoded_quotes, symbol_mentions
from tickstream.plans.tables import live_quotes, messages, poll_responses, symbol_sectors
from tickstream.schemas import SYMBOL_SCHEMA, VOLUME_SCHEMA


def quotes(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    """Normalised quotes from distinct messages of the landed topic."""
    return decoded_quotes(messages(spark, folder), dedupe)


def quoted_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows as ``quotes`` with the symbol as their only quote field."""
    return decoded_quotes(messages(spark, folder), schema=SYMBOL_SCHEMA)


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_quote_per_symbol(quotes(spark, folder, dedupe=False))


def symbol_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_name_changes(quotes(spark, folder))


def quote_ohlc_minute(spark: SparkSession, folder: str) -> DataFrame:
    return M.quote_ohlc_minute(quotes(spark, folder))


def symbol_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_activity_hourly(symbol_mentions(messages(spark, folder)))


def top_movers_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_movers_per_hour(quotes(spark, folder))


def top_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_active_symbols(symbol_mentions(messages(spark, folder)))


def price_jump_flags(spark: SparkSession, folder: str, threshold_pct: float = 20.0) -> DataFrame:
    return M.price_jump_flags(quotes(spark, folder), threshold_pct)


def quote_return_series(spark: SparkSession, folder: str) -> DataFrame:
    return M.quote_return_series(quotes(spark, folder))


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.rolling_price_stats(quotes(spark, folder))


def symbol_volatility_daily(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_volatility_daily(quotes(spark, folder))


def hourly_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_price_grid(quotes(spark, folder, dedupe=False))


def cross_feed_price_disagreement(spark: SparkSession, folder: str, threshold_pct: float = 0.5) -> DataFrame:
    return M.cross_feed_price_disagreement(quotes(spark, folder), threshold_pct)


def live_quotes_drift(spark: SparkSession, folder: str) -> DataFrame:
    return M.live_quotes_drift(quotes(spark, folder, dedupe=False), live_quotes(spark, folder))


def symbol_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_first_last_seen(quotes(spark, folder), live_quotes(spark, folder))


def actives_membership_changes(spark: SparkSession, folder: str, feed_key: str = "stock_market/actives") -> DataFrame:
    # Filter on the key before decoding so only that feed's payloads are parsed.
    msgs = messages(spark, folder).where(F.col("key") == F.lit(bytearray(feed_key.encode("utf-8"))))
    return M.actives_membership_changes(decoded_quotes(msgs), feed_key)


def distinct_symbols_approx(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_symbols_approx(quoted_symbols(spark, folder))


def symbol_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return S.symbol_heavy_hitters(quoted_symbols(spark, folder))


def change_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return S.change_quantiles_approx(quotes(spark, folder))


def symbol_comovement_components(spark: SparkSession, folder: str) -> DataFrame:
    from tickstream.operators.comovement import symbol_comovement_components as components

    return components(quotes(spark, folder, dedupe=False))


def price_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out next-hour direction predictions per symbol and hour."""
    from tickstream.operators.comovement import hourly_returns
    from tickstream.operators.direction import price_direction_model as fit

    predictions, _ = fit(hourly_returns(quotes(spark, folder, dedupe=False)))
    return predictions


def price_direction_model_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the direction model next to always predicting the majority side."""
    from tickstream.operators.comovement import hourly_returns
    from tickstream.operators.direction import price_direction_model as fit

    _, evaluation = fit(hourly_returns(quotes(spark, folder, dedupe=False)))
    return evaluation


def sector_performance_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """How each sector moves, hour by hour, for the dashboard's market overview."""
    return H.sector_performance_hourly(quotes(spark, folder, dedupe=False), symbol_sectors(spark, folder))


def symbol_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume per symbol and hour, from the feeds that send a volume."""
    return H.symbol_volume_profile(decoded_quotes(messages(spark, folder), schema=VOLUME_SCHEMA))


def price_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly closing prices from the topic, with hours it missed filled from polled responses."""
    return H.price_history_backfill(quotes(spark, folder, dedupe=False), H.polled_quotes(poll_responses(spark, folder)))


def crossover_backtest(spark: SparkSession, folder: str, fast: int = 6, slow: int = 24) -> DataFrame:
    """A moving-average crossover on hourly prices against holding the symbol."""
    return H.crossover_backtest(quotes(spark, folder, dedupe=False), fast, slow)
