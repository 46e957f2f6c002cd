"""A twelve-row hand-made observation history with known results.

T0 is 2024-01-01 08:00:00 UTC; ages are measured at T0 + 5 h. Stations, names and
coordinates are made up for the test.
"""

from velodeck.schema import OBSERVATION_SCHEMA

T0 = 1704096000
AS_OF = T0 + 18000

# number, name, cap, bikes, free, status, updated (s after T0), collected (s after T0), lat, lng
ROWS = [
    (101, "101 - ALPHA", 20, 5, 15, "OPEN", 0, 60, 45.770, 4.833),
    (101, "101 - ALPHA", 20, 5, 15, "OPEN", 0, 2400, 45.770, 4.833),
    (101, "101 - ALPHA", 20, 15, 5, "OPEN", 17100, 17160, 45.770, 4.833),
    (101, "101 - ALPHA", 20, 10, 10, "OPEN", 17700, 17760, 45.770, 4.833),
    (102, "102 - BÊTA - NORD", 30, 0, 30, "OPEN", 0, 60, 45.755, 4.825),
    (102, "102 - BÊTA - NORD", 30, 0, 28, "OPEN", 16200, 16260, 45.755, 4.825),
    (103, "GAMMA", 16, 1, 15, "CLOSED", 10800, 10860, 45.764, 4.830),
    (104, "104 - DELTA", 25, 0, 0, "OPEN", 17400, 17460, 45.760, 4.860),
    (105, "105 - EPSILON", 20, 21, 0, "OPEN", 600, 660, 45.778, 4.855),
    (105, "105 - EPSILON", 20, 19, 1, "OPEN", 17400, 17460, 45.778, 4.855),
    (106, "106 - ZETA", 22, 15, 7, "OPEN", None, 18000, 45.810, 4.950),
    (107, "107 - ETA", 10, 4, 6, None, 3600, 3660, None, None),
]

# zone_rank, zone, lat_min, lat_max, lng_min, lng_max
ZONES = [
    (1, "Lyon1", 45.764, 45.775, 4.828, 4.838),
    (2, "Lyon2", 45.738, 45.764, 4.820, 4.840),
    (3, "Lyon3", 45.748, 45.770, 4.840, 4.880),
    (4, "Lyon4", 45.775, 45.790, 4.820, 4.840),
    (5, "Lyon5", 45.750, 45.770, 4.810, 4.828),
    (6, "Lyon6", 45.770, 45.785, 4.840, 4.870),
    (7, "Lyon7", 45.720, 45.748, 4.830, 4.870),
    (8, "Lyon8", 45.725, 45.748, 4.870, 4.900),
    (9, "Lyon9", 45.770, 45.800, 4.790, 4.820),
]


def observations(spark, rows=ROWS):
    data = []
    for number, name, cap, bikes, free, status, updated, collected, lat, lng in rows:
        data.append(
            (
                number,
                "demo",
                name,
                f"{number} Example Street",
                True,
                False,
                cap,
                free,
                bikes,
                status,
                None if updated is None else (T0 + updated) * 1000,
                None if lat is None else (lat, lng),
                T0 + collected,
            )
        )
    return spark.createDataFrame(data, OBSERVATION_SCHEMA)


def zones(spark):
    return spark.createDataFrame(
        ZONES, "zone_rank int, zone string, lat_min double, lat_max double, lng_min double, lng_max double"
    )
