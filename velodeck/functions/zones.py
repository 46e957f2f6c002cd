"""Point-in-box zone lookup.

A point belongs to the first zone box, by ascending ``zone_rank``, whose inclusive
latitude and longitude bounds contain it; otherwise to the fallback zone. Boxes may
overlap and share edges, so order matters.

A zone map is a small configuration table. Up to ``INLINE_LIMIT`` boxes are compiled
into one ``CASE WHEN`` expression that runs inside whole-stage codegen on every row, with
no join and no shuffle. A larger map of any size is cut into grid cells and joined on the
cell; both ways give the same zones, in batch and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodeck import settings

INLINE_LIMIT = 256

BOX_COLUMNS = ["zone_rank", "zone", "lat_min", "lat_max", "lng_min", "lng_max"]


def inline_boxes(boxes: DataFrame, limit: int = INLINE_LIMIT):
    """The boxes ordered by rank when there are at most ``limit`` of them, else ``None``."""
    rows = boxes.select(*BOX_COLUMNS).orderBy("zone_rank").limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def zone_case(lat: Column, lng: Column, boxes, other: str = settings.OTHER_ZONE) -> Column:
    """``CASE WHEN`` over ordered boxes; null coordinates fall through to ``other``."""
    expr = None
    for b in boxes:
        cond = lat.between(F.lit(float(b.lat_min)), F.lit(float(b.lat_max))) & lng.between(
            F.lit(float(b.lng_min)), F.lit(float(b.lng_max))
        )
        expr = F.when(cond, F.lit(b.zone)) if expr is None else expr.when(cond, F.lit(b.zone))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def assign_zone(
    df: DataFrame,
    boxes: DataFrame,
    lat: Column | str = "position.lat",
    lng: Column | str = "position.lng",
    out: str = "quartier",
    other: str = settings.OTHER_ZONE,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Add the zone of each row's position as column ``out``."""
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lng_c = F.col(lng) if isinstance(lng, str) else lng
    rows = inline_boxes(boxes, inline_limit)
    if rows is not None:
        return df.withColumn(out, zone_case(lat_c, lng_c, rows, other))
    return _assign_zone_by_join(df, boxes, lat_c, lng_c, out, other)


def _cells(low: Column, high: Column, size: float) -> Column:
    """Numbers of the grid cells between two degrees; what lies beyond the globe is put on its edge."""
    cell = lambda x: F.floor(F.greatest(F.lit(-180.0), F.least(F.lit(180.0), x)) / size)
    return F.sequence(cell(low), cell(high))


def _assign_zone_by_join(df, boxes, lat_c, lng_c, out, other):
    """Look a position up among the boxes that touch its grid cell.

    Each cell is one row with its boxes by rank, so the join keeps every row of ``df`` once and
    works on streams. Cells are as large as the mean box, so their number follows that of boxes.
    """
    known = boxes.select(*BOX_COLUMNS).where("lat_min <= lat_max AND lng_min <= lng_max")
    sides = [F.avg(F.least(F.col(f"{c}_max") - F.col(f"{c}_min"), F.lit(360.0))) for c in ("lat", "lng")]
    lat_size, lng_size = (max(x or 0.0, 1e-4) for x in known.agg(*sides).first())
    spread = known.withColumn("_cy", F.explode(_cells(F.col("lat_min"), F.col("lat_max"), lat_size)))
    spread = spread.withColumn("_cx", F.explode(_cells(F.col("lng_min"), F.col("lng_max"), lng_size)))
    by_cell = spread.groupBy("_cy", "_cx").agg(F.array_sort(F.collect_list(F.struct(*BOX_COLUMNS))).alias("_boxes"))
    located = df.withColumns({"_lat": lat_c, "_lng": lng_c})
    located = located.withColumns({"_cy": _cells(F.col("_lat"), F.col("_lat"), lat_size)[0], "_cx": _cells(F.col("_lng"), F.col("_lng"), lng_size)[0]})
    inside = F.filter(
        "_boxes", lambda b: F.col("_lat").between(b.lat_min, b.lat_max) & F.col("_lng").between(b.lng_min, b.lng_max)
    )
    joined = located.join(by_cell, ["_cy", "_cx"], "left")
    return joined.withColumn(out, F.coalesce(F.get(inside, F.lit(0)).zone, F.lit(other))).drop("_boxes", "_lat", "_lng", "_cy", "_cx")
