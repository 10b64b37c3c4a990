"""Learned models over the trips: demand forecast, trip duration and station profiles.

All three are fitted with distributed DataFrame aggregations (and MLlib's
k-means for clustering); nothing is collected to the driver except model
summaries of fixed size.

Hourly demand forecast
    A seasonal profile per station: the mean number of trips of each
    (weekday, hour) over the last ``weeks`` weeks of history, counting hours
    without trips as zero.  The forecast for an hour of the next week is the
    profile value of its weekday and hour.

Trip duration
    An additive model on log minutes: a global mean plus shrunken effects of
    the station pair, the start hour, the bike type and the rider plan, fitted
    one after another on the residual of the previous ones (one backfitting
    pass).  Each effect of a level seen ``n`` times is shrunk by
    ``n / (n + prior)`` toward zero, so rare pairs fall back on the other
    effects.  Durations outside 1 minute to 1 day are treated as recording
    errors and left out of fitting.

Station profiles
    Each start station's 24-hour share of trips is clustered with k-means
    (k = 3).  The cluster whose centre has the most weight in the commute
    hours (07-09, 16-18 UTC) is named ``commuter``, the one with the most
    midday weight (10-15) of the rest ``leisure``, the remaining ``mixed``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import utc_date, utc_hour

COMMUTE_HOURS = [7, 8, 9, 16, 17, 18]
MIDDAY_HOURS = [10, 11, 12, 13, 14, 15]


# Hourly demand -------------------------------------------------------------------


def hourly_station_counts(trips: DataFrame) -> DataFrame:
    """(station, date, hour, n) for every station hour with trips."""
    return (
        trips.where(F.col("start_time").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy(
            F.col("start_station_name").alias("station"),
            utc_date("start_time").alias("d"),
            utc_hour("start_time").alias("hour"),
        )
        .agg(F.count("trip_id").alias("n"))
    )


def fit_demand_profile(trips: DataFrame, history_end: _dt.date, half_life: float = 4.0) -> DataFrame:
    """(station, weekday, hour, expected) from all trips before ``history_end``.

    A week counts half as much as one ``half_life`` weeks later, so the profile
    follows the season and stations that were idle lately keep a small forecast.
    """
    past = trips.where(F.col("start_time") < F.timestamp_seconds(F.unix_date(F.lit(history_end)) * 86400))
    age = F.floor((F.datediff(F.lit(history_end), "d") - 1) / 7)
    weighted = hourly_station_counts(past).withColumn("age", age).withColumn("w", F.pow(F.lit(0.5), F.col("age") / half_life))
    oldest = weighted.agg(F.max("age")).first()[0] or 0
    total = sum(0.5 ** (week / half_life) for week in range(oldest + 1))
    return weighted.groupBy("station", F.dayofweek("d").alias("weekday"), "hour").agg(
        (F.sum(F.col("n") * F.col("w")) / F.lit(total)).alias("expected")
    )


def forecast_demand(trips: DataFrame, history_end: _dt.date, half_life: float = 4.0, days: int = 7) -> DataFrame:
    """(start_station_name, forecast_hour, expected_trips) for ``days`` days from ``history_end``.

    Every station active in the history window gets every forecast hour
    (generated per station with ``explode``); hours its profile never saw are
    forecast as zero.
    """
    profile = fit_demand_profile(trips, history_end, half_life)
    midnight = _dt.datetime(history_end.year, history_end.month, history_end.day, tzinfo=_dt.timezone.utc)
    start = int(midnight.timestamp())
    grid = (
        profile.select("station")
        .distinct()
        .select("station", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))).alias("i"))
        .withColumn("forecast_hour", F.timestamp_seconds(F.lit(start) + F.col("i") * F.lit(3600)))
        .withColumns({"weekday": F.dayofweek(utc_date("forecast_hour")), "hour": utc_hour("forecast_hour")})
    )
    return grid.join(profile, ["station", "weekday", "hour"], "left").select(
        F.col("station").alias("start_station_name"),
        "forecast_hour",
        F.coalesce("expected", F.lit(0.0)).alias("expected_trips"),
    )


# Trip duration -------------------------------------------------------------------

DURATION_FEATURES = ["f_pair", "f_hour", "f_bike", "f_plan"]
# The most rows of an effect table that are sent to every task; at 100 bytes each, 50 MB.
BROADCAST_LEVELS = 500_000


def with_effect(trips: DataFrame, effect: DataFrame, feature: str) -> DataFrame:
    """Join a stored effect table to the trips.

    A table of few levels is broadcast, so that trips, which gather on those levels, are not
    shuffled by them.  A longer one is joined by shuffle.
    """
    small = effect.count() <= BROADCAST_LEVELS
    return trips.join(F.broadcast(effect) if small else effect, feature, "left")


def duration_features(trips: DataFrame) -> DataFrame:
    """Adds the model's features: station pair, UTC hour, bike type and plan (trimmed, lower case)."""
    return trips.withColumns(
        {
            "f_pair": F.concat_ws(
                " -> ", F.coalesce("start_station_name", F.lit("?")), F.coalesce("end_station_name", F.lit("?"))
            ),
            "f_hour": F.coalesce(utc_hour("start_time"), F.lit(-1)),
            "f_bike": F.coalesce(F.lower(F.trim("bike_type")), F.lit("?")),
            "f_plan": F.coalesce(F.lower(F.trim("subscriber_type")), F.lit("?")),
        }
    )


def fit_duration_model(trips: DataFrame, prior: float = 20.0) -> tuple[float, dict[str, DataFrame]]:
    """Global mean of log minutes and one effect table per feature."""
    train = (
        duration_features(trips)
        .where(F.col("duration_minutes").isNotNull())
        .withColumn("y", F.log(F.least(F.greatest("duration_minutes", F.lit(1)), F.lit(24 * 60)).cast("double")))
        .select(*DURATION_FEATURES, "y")
    ).checkpoint()
    mean = train.agg(F.avg("y")).first()[0] or 0.0
    residual = train.withColumn("r", F.col("y") - F.lit(mean))
    effects: dict[str, DataFrame] = {}
    for feature in DURATION_FEATURES:
        effect = (
            residual.groupBy(feature)
            .agg(F.sum("r").alias("s"), F.count(F.lit(1)).alias("n"))
            .select(feature, (F.col("s") / (F.col("n") + F.lit(prior))).alias(f"e_{feature}"))
        ).checkpoint()
        effects[feature] = effect
        residual = (
            with_effect(residual, effect, feature)
            .withColumn("r", F.col("r") - F.coalesce(f"e_{feature}", F.lit(0.0)))
            .drop(f"e_{feature}")
        )
    return mean, effects


def predict_duration(trips: DataFrame, model: tuple[float, dict[str, DataFrame]]) -> DataFrame:
    """Adds ``predicted_minutes`` to each trip; unseen levels contribute nothing."""
    mean, effects = model
    scored = duration_features(trips)
    total = F.lit(mean)
    for feature, effect in effects.items():
        scored = with_effect(scored, effect, feature)
        total = total + F.coalesce(f"e_{feature}", F.lit(0.0))
    return scored.withColumn("predicted_minutes", F.exp(total)).drop(
        *DURATION_FEATURES, *[f"e_{f}" for f in effects]
    ).select(*trips.columns, "predicted_minutes")


# Station profiles ----------------------------------------------------------------


def station_hour_profiles(trips: DataFrame) -> DataFrame:
    """(start_station_name, trips, profile) with profile = 24 hourly shares summing to 1."""
    counts = (
        trips.where(F.col("start_time").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("start_station_name", utc_hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_station = counts.groupBy("start_station_name").agg(
        F.sum("n").alias("trips"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour")
    )
    shares = F.array(*[F.coalesce(F.col("by_hour")[h], F.lit(0)) / F.col("trips") for h in range(24)])
    return per_station.select("start_station_name", "trips", shares.cast("array<double>").alias("profile"))


def _share(profile, hours):
    return sum((profile[h] for h in hours), F.lit(0.0))


def cluster_station_profiles(trips: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """(start_station_name, trips, commute_share, midday_share, cluster, profile_group)."""
    profiles = station_hour_profiles(trips).withColumn("features", array_to_vector("profile")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = [list(c) for c in model.clusterCenters()]
    commute = sorted(range(len(centres)), key=lambda i: -sum(centres[i][h] for h in COMMUTE_HOURS))
    names = {commute[0]: "commuter"}
    rest = sorted(commute[1:], key=lambda i: -sum(centres[i][h] for h in MIDDAY_HOURS))
    if rest:
        names[rest[0]] = "leisure"
    for i in rest[1:]:
        names[i] = "mixed"
    label = F.create_map(*[x for i, n in sorted(names.items()) for x in (F.lit(i), F.lit(n))])
    scored = model.transform(profiles)
    return scored.select(
        "start_station_name",
        "trips",
        _share(F.col("profile"), COMMUTE_HOURS).alias("commute_share"),
        _share(F.col("profile"), MIDDAY_HOURS).alias("midday_share"),
        F.col("cluster").cast("int").alias("cluster"),
        label[F.col("cluster")].alias("profile_group"),
    )
