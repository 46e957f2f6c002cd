"""Which bikes to move now, from nearby stations with bikes to spare to empty ones.

Pairs of stations are found by a join on cells of space as wide as the search radius. Then the
nearest pair moves first, and so on. Going through all pairs one by one would need one task, but
a pair only competes with pairs that share one of its stations. So every pair that comes first for
both of its stations can move at once, and a few rounds of that give the same plan.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import is_open
from velodeck.operators.current import latest_per_station
from velodeck.plans.demand import READING_ORDER
from velodeck.tables import checkpointed

PLAN_COLUMNS = ["from_number", "to_number", "distance_m", "bikes"]


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column, radius: float = settings.EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres, unrounded (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * radius)


def _cell(size: float) -> list[Column]:
    """The cube of space that a position lies in: right at the poles and across the date line too."""
    lat, lng = F.radians("lat"), F.radians("lng")
    point = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(x * (settings.EARTH_RADIUS_M / size)) for x in point]


def bikes_to_move(obs: DataFrame) -> DataFrame:
    """Open stations with what they can ``give`` (bikes above half full) or ``need`` (when empty)."""
    flat = obs.withColumns({"lat": F.col("position.lat"), "lng": F.col("position.lng")}).select(*READING_ORDER)
    known = latest_per_station(flat, READING_ORDER).where(is_open()).dropna(subset=["available_bikes", "available_bike_stands", "bike_stands", "lat", "lng"])
    half = F.floor(F.col("bike_stands") / 2)
    need = F.when(F.col("available_bikes") == 0, F.least(half, "available_bike_stands")).otherwise(0)
    return known.select("number", "lat", "lng", (F.col("available_bikes") - half).alias("give"), need.alias("need"))


def nearby_pairs(stations: DataFrame, within: int) -> DataFrame:
    """Every giving and needing station at most ``within`` metres apart, after rounding."""
    x, y, z = _cell(within + 1)
    placed = stations.withColumns({"x": x, "y": y, "z": z})
    around = F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip("xyz", step, strict=True)]) for step in product((-1, 0, 1), repeat=3)])
    givers = placed.where("give > 0").select(F.col("number").alias("from_number"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"), "give", "x", "y", "z")
    needy = placed.where("need > 0").select(F.col("number").alias("to_number"), "lat", "lng", "need", F.inline(around))
    away = F.round(distance_m(F.col("lat_a"), F.col("lng_a"), F.col("lat"), F.col("lng"))).cast("bigint")
    pairs = givers.join(needy, ["x", "y", "z"]).select("from_number", "to_number", away.alias("distance_m"), "give", "need")
    return pairs.where(F.col("distance_m") <= within)


def match_nearest_first(pairs: DataFrame) -> DataFrame:
    """The moves made by going through ``pairs`` by distance, then receiver, then giver.

    Each moves the lesser of what its giver can still ``give`` and its receiver still ``need``s.
    Every round commits the pairs that come first for both stations, each of which leaves at least one
    of them with nothing more to move, so every round removes pairs and the rounds end.
    """
    giver, receiver = Window.partitionBy("from_number"), Window.partitionBy("to_number")
    order = F.struct("distance_m", "to_number", "from_number")
    left, rounds = checkpointed(pairs), []
    while not left.isEmpty():
        first = left.withColumns({"_to": F.min(order).over(receiver), "_from": F.min(order).over(giver)})
        moved = F.when((F.col("_to") == order) & (F.col("_from") == order), F.least("give", "need"))
        first = first.withColumn("bikes", moved).drop("_to", "_from")
        spent = first.withColumn("give", F.col("give") - F.coalesce(F.max("bikes").over(giver), F.lit(0)))
        spent = spent.withColumn("need", F.col("need") - F.coalesce(F.max("bikes").over(receiver), F.lit(0)))
        done = checkpointed(spent.where("bikes IS NOT NULL OR (give > 0 AND need > 0)"))
        rounds.append(done.where("bikes IS NOT NULL").select(*PLAN_COLUMNS))
        left = done.where("bikes IS NULL").drop("bikes")
    return reduce(DataFrame.unionByName, rounds) if rounds else left.withColumn("bikes", F.col("give")).select(*PLAN_COLUMNS)


def rebalancing_plan(obs: DataFrame, within: int = settings.MOVE_METRES) -> DataFrame:
    """Bikes to move from stations more than half full to empty ones within ``within`` metres."""
    plan = match_nearest_first(nearby_pairs(bikes_to_move(obs), within))
    return plan.withColumn("bikes", F.col("bikes").cast("bigint"))
