"""Stations grouped by the course of their day, each group shown by one of its stations.

This is k-medoids: the models are stations, chosen so that the distances of all stations to their
nearest model sum to as little as possible. Models are added one by one and then exchanged as long as
an exchange helps. Each step is one pass over all stations, which sums what every candidate would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.plans.jobs import station_hourly_load
from velodeck.tables import checkpointed

_ROWS = 1000


def station_profiles(obs: DataFrame) -> DataFrame:
    """Per station its mean load in every hour of day that occurs; its own mean fills in for missing hours."""
    hourly = checkpointed(station_hourly_load(obs).select("number", "heure", "avg_load"))
    hours = sorted(r.heure for r in hourly.select("heure").distinct().collect())
    load = lambda hour: F.coalesce(F.max(F.when(F.col("heure") == hour, F.col("avg_load"))), F.avg("avg_load"))
    return hourly.groupBy("number").agg(F.array(*[load(h) for h in hours]).alias("profile"))


def _distances(profiles: np.ndarray, others: np.ndarray) -> np.ndarray:
    out = np.zeros((len(profiles), len(others)))
    for hour in range(profiles.shape[1]):
        out += np.abs(profiles[:, hour, None] - others[None, :, hour])
    return out / profiles.shape[1]


def _best_change(stations: DataFrame, pool: np.ndarray, models: list[int], exchange: bool) -> tuple[float, int, int]:
    """The least sum of distances after one candidate joins, and which it is and which model it replaces."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = len(models) if exchange else 1
        sums = np.zeros((places, len(pool)))
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                away = _distances(np.stack(batch["profile"].iloc[first : first + _ROWS].to_list()), pool)
                for place in range(places):
                    kept = [m for k, m in enumerate(models) if not (exchange and k == place)]
                    nearest = away[:, kept].min(axis=1) if kept else np.full(len(away), np.inf)
                    sums[place] += np.minimum(away, nearest[:, None]).sum(axis=0)
        yield pd.DataFrame({"place": np.repeat(np.arange(places), len(pool)), "candidate": np.tile(np.arange(len(pool)), places), "total": sums.ravel()})

    found = stations.select("profile").mapInPandas(run, "place int, candidate int, total double")
    total = found.groupBy("place", "candidate").agg(F.round(F.sum("total"), 9).alias("total"))
    best = total.orderBy("total", "candidate", "place").first()
    return best.total, best.candidate, best.place


def station_groups(obs: DataFrame, k: int = 4, candidates: int = 2000) -> DataFrame:
    """Per station its ``model_number`` and the ``distance`` to that model.

    The distance is the mean absolute difference of two profiles; ties go to the lower number. Models come
    from up to ``candidates`` stations, all of a smaller network and else a draw by number; every
    station counts for the choice and gets a model. With ``k`` stations or fewer, each is a model.
    """
    stations = checkpointed(station_profiles(obs))
    drawn = stations.orderBy(F.xxhash64("number")).limit(candidates).toPandas().sort_values("number")
    if drawn.empty:
        return stations.select("number", F.col("number").alias("model_number"), F.lit(0.0).alias("distance"))
    pool, numbers, models, least = np.stack(drawn["profile"].to_list()), drawn["number"].tolist(), [], np.inf
    while len(models) < min(k, len(pool)):
        least, candidate, _ = _best_change(stations, pool, models, exchange=False)
        if candidate in models:  # nothing is left to gain, so any other station will do
            candidate = next(i for i in range(len(pool)) if i not in models)
        models.append(candidate)
    while True:
        total, candidate, place = _best_change(stations, pool, models, exchange=True)
        if total >= least:
            break
        least, models[place] = total, candidate

    def to(model: int) -> F.Column:
        gap = F.zip_with("profile", F.array(*[F.lit(float(x)) for x in pool[model]]), lambda a, b: F.abs(a - b))
        return F.struct((F.aggregate(gap, F.lit(0.0), lambda s, x: s + x) / pool.shape[1]).alias("distance"), F.lit(numbers[model]).alias("model_number"))

    nearest = F.array_min(F.array(*[to(m) for m in models]))
    return stations.select("number", nearest.alias("_m")).select("number", "_m.model_number", "_m.distance")
