"""Hourly demand forecasting based on weekly and daily seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import LAYERS

HOURS_PER_WEEK = 7 * 24

# Days without requests are zero-filled only within this window. Older gaps may be artefacts of a bad timestamp.
_LOOKBACK_DAYS = 21


def forecast_week(hourly_df: DataFrame, first_hour: int) -> DataFrame:
    """Return a ``forecast`` per layer and ``hour`` for the week starting at ``first_hour``, using only earlier hours.

    ``hourly_df`` has ``n_requests`` per ``layer`` and ``hour`` (hours since the Unix epoch). The forecast is the
    weekday's typical volume, times the layer's share, times the hour of day's share. The volume is a median over
    days with requests and recent zero-filled days, and the daily profile is smoothed and pooled across layers,
    so both are robust to outliers such as bulk downloads.
    """
    history_df = hourly_df.filter(f"hour < {first_hour}")
    observed_df = history_df.selectExpr("floor(hour / 24) AS day", "n_requests")
    last_day = (first_hour - 1) // 24
    zero_fill_df = observed_df.agg(
        F.expr(f"greatest(min(day), {last_day - _LOOKBACK_DAYS + 1}) AS first_day")
    ).selectExpr(f"explode(sequence(first_day, {last_day})) AS day", "0L AS n_requests")
    weekday_volumes_df = (
        observed_df.union(zero_fill_df)
        .groupBy("day")
        .agg(F.expr("sum(n_requests) AS n_requests"))
        .groupBy(F.expr("pmod(day, 7) AS weekday"))
        .agg(F.expr("median(n_requests) AS volume"))
    )
    smoothed_profile_df = (
        history_df.selectExpr("*", "explode(array(-1, 0, 0, 1)) AS shift")
        .groupBy("layer", F.expr("pmod(hour + shift, 24) AS time_of_day"))
        .agg(F.expr("sum(n_requests) AS weight"))
    )
    horizon_df = (
        hourly_df.sparkSession.range(
            first_hour, first_hour + HOURS_PER_WEEK, numPartitions=1
        )
        .selectExpr("id AS hour", f"explode(array{LAYERS}) AS layer")
        .selectExpr(
            "*", "pmod(floor(hour / 24), 7) AS weekday", "pmod(hour, 24) AS time_of_day"
        )
    )

    def share_sql(column: str) -> str:
        return f"sum(weight) OVER (PARTITION BY weekday, {column}) / sum(weight) OVER (PARTITION BY weekday)"

    return (
        horizon_df.join(F.broadcast(weekday_volumes_df), "weekday", "left")
        .join(F.broadcast(smoothed_profile_df), ["layer", "time_of_day"], "left")
        .selectExpr(
            "layer",
            "hour",
            f"coalesce(volume * {share_sql('layer')} * {share_sql('time_of_day')}, 0) AS forecast",
        )
    )
