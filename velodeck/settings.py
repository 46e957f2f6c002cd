"""Default parameters of the jobs and reports.

Every value here is a default of a function parameter; callers can override each one.
"""

from __future__ import annotations

# Age above which a station counts as not updated, in seconds (anomaly jobs).
NO_UPDATE_SECONDS = 1800
# Age above which a current station counts as stale, in seconds (attention report).
STALE_SECONDS = 7200
# Tariff behind the revenue potential: euros per bike per day, and days per year.
RATE_PER_DAY = 2
DAYS_PER_YEAR = 365
# Zone revenue strictly above this is an investment priority.
PRIORITY_REVENUE = 500000
# A zone is saturated when its mean load is above LOAD and its mean free docks below FREE.
SATURATION_LOAD = 0.85
SATURATION_FREE = 15
# Row limits of the top-k reports.
EMPTY_STATIONS_K = 15
PRESSURE_ZONES_K = 5
ATTENTION_K = 20
UNRELIABLE_K = 20
# Station whose history the history report shows by default (the network's hub).
HISTORY_STATION = 2010
# Look-back of the availability trend and the shortest reported empty streak, in seconds.
TREND_SECONDS = 600
STREAK_SECONDS = 14400
# Delay after which a topic message counts as late, and the shortest polling gap, in seconds.
LATE_MESSAGE_SECONDS = 300
POLL_GAP_SECONDS = 120
# Percentile of the hourly zone load.
LOAD_PERCENTILE = 0.95
# Zone of a position that lies in no zone box.
OTHER_ZONE = "Autre"
# Station label used when a name is missing.
UNKNOWN_LABEL = "INCONNU"
# Topic that carries the observation feed.
FEED_TOPIC = "station-feed"
# Status value of an open station; compared exactly.
OPEN = "OPEN"
CLOSED = "CLOSED"
# Anomaly types, in the order a reading emits them.
ANOMALY_TYPES = ["NO_UPDATE", "ZERO_BIKES", "FULL_STANDS"]
# Longest time a reading speaks for while no newer one arrives, in seconds.
HOLD_SECONDS = 1800
# How far ahead bikes are forecast, and the past that a forecast smooths over, in seconds.
FORECAST_SECONDS = 1800
# Radius of the sphere that distances are measured on, and how far bikes are moved, in metres.
EARTH_RADIUS_M = 6371000.0
MOVE_METRES = 2000
# Change of the mean daily load that counts as a shift, and the days compared before and from it on.
SHIFT_LOAD = 0.2
SHIFT_DAYS = 3
# Longest time between two events of one incident, in seconds.
INCIDENT_SECONDS = 1800
