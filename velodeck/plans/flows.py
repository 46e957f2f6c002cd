"""Where bikes go: trips from zone to zone, estimated from what is taken and returned in each.

Nobody records single trips. A gravity model says that fewer go between zones the farther apart
they are; iterative proportional fitting scales it until each zone sends and receives as many
bikes as were taken and returned there. Hours of day are fitted in parallel. One task holds the
zones of one hour, which are as many as the zone map has names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.zones import assign_zone
from velodeck.plans.demand import hourly_zone_trips, located_readings


def zone_centres(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone the mean of its stations' different positions, among readings with a bike count."""
    places = located_readings(obs).where("available_bikes IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL").select("number", "lat", "lng").distinct()
    return assign_zone(places, zones, "lat", "lng").groupBy("quartier").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def fit_table(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """``weights`` with each row and column scaled so that they sum to ``rows`` and ``columns``.

    All weights and sums are positive and both sums have one total, so exactly one such table exists
    and each step comes closer to it.
    """
    right = np.ones(len(columns))
    while True:
        left = rows / (weights @ right)
        new = columns / (left @ weights)
        done = np.abs(new / right - 1).max() <= tolerance * len(right)
        right = new
        if done:
            return left[:, None] * weights * right


def _kilometres(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(lat), np.radians(lng)
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lng[:, None] - lng) / 2) ** 2
    return 2 * settings.EARTH_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _fit_hour(zones: pd.DataFrame) -> pd.DataFrame:
    zones = zones.sort_values("quartier")
    # A zone without a known place counts as next to all.
    away = np.nan_to_num(_kilometres(zones["lat"].to_numpy(float), zones["lng"].to_numpy(float)))
    taken, returned = zones["taken"].to_numpy(float), zones["returned"].to_numpy(float)
    sends, receives = np.flatnonzero(taken > 0), np.flatnonzero(returned > 0)
    if not len(sends) or not len(receives):
        return pd.DataFrame(columns=["heure", "from_quartier", "to_quartier", "trips"], dtype=object)  # numbers would not pass as text
    trips = fit_table(1 / (1 + away[np.ix_(sends, receives)]), taken[sends], returned[receives] * (taken.sum() / returned.sum()))
    names = zones["quartier"].to_numpy()
    return pd.DataFrame({
        "heure": zones["heure"].iloc[0], "from_quartier": np.repeat(names[sends], len(receives)),
        "to_quartier": np.tile(names[receives], len(sends)), "trips": trips.ravel(),
    })


def zone_trip_flows(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per hour of day, trips from each zone where bikes were taken to each where some were returned.

    They sum to the bikes taken in every zone, and to the bikes returned there scaled to the hour's bikes
    taken. An hour in which no bike was taken, or none returned, has no rows.
    """
    known = hourly_zone_trips(obs, zones).join(zone_centres(obs, zones), "quartier", "left")
    return known.groupBy("heure").applyInPandas(_fit_hour, "heure string, from_quartier string, to_quartier string, trips double")
