"""Every job, report and audit as a function of (spark, data folder).

``folder`` holds the stored tables as ``<name>.parquet``. Time-dependent reports take
``as_of`` in epoch seconds; its default is the end of the fortnight the sample history
covers, so repeated runs give the same answer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from velodeck.plans import audits, consolidation, demand, diagnostics, flows, forecast, groups, jobs, load_summaries, rebalancing, reports, shifts
from velodeck.schema import OBSERVATION_COLUMNS
from velodeck.tables import (
    FEED_LINES,
    FEED_MESSAGES,
    FEED_SNAPSHOTS,
    OBSERVATIONS,
    new_work_dir,
    observations,
    read_table,
    stream_path,
    zone_boxes,
)

log = logging.getLogger(__name__)

# Moment the time-dependent reports measure ages at, unless given (2024-03-18 05:00 UTC).
REPORT_AS_OF = 1710738000
# Moment the point-in-time state is taken at, unless given (2024-03-09 16:00 UTC).
STATE_AT = 1710000000


def station_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: mean and population deviation of valid load factors, and sample counts."""
    return jobs.station_load_metrics(observations(spark, folder))


def station_anomalies(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Per station with an anomaly: event count and type of the latest event."""
    return jobs.station_anomalies(observations(spark, folder), as_of)


def hourly_zone_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day (all dates pooled) and zone: p95 load, samples and summed capacity."""
    return jobs.hourly_zone_load(observations(spark, folder), zone_boxes(spark, folder))


def hourly_zone_load_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_zone_load`` per calendar day of the update time instead of pooling days."""
    return jobs.hourly_zone_load_by_day(observations(spark, folder), zone_boxes(spark, folder))


def hourly_zone_load_approx(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_zone_load`` with a fixed-size quantile sketch for the percentile."""
    return jobs.hourly_zone_load_approx(observations(spark, folder), zone_boxes(spark, folder))


def zone_revenue_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: samples, capacity rebuilt from truncated revenue, revenue label, priority
    flag.
    """
    return jobs.zone_revenue_heatmap(observations(spark, folder), zone_boxes(spark, folder))


def station_p95_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: admitted samples and their exact p95 three-digit load factor."""
    return jobs.station_p95_load(observations(spark, folder))


def station_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and hour of day: samples, mean unrounded load and share of empty samples."""
    return jobs.station_hourly_load(observations(spark, folder))


def hourly_zone_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day and zone: distinct stations, each counted once at its greatest capacity."""
    return jobs.hourly_zone_capacity(observations(spark, folder), zone_boxes(spark, folder))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """All rows at each station's latest update time, the thirteen columns unchanged."""
    return reports.current_state(observations(spark, folder))


def largest_empty_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen largest stations whose current reading has no bike, whatever their status."""
    return reports.largest_empty_stations(observations(spark, folder))


def zones_under_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with most currently empty stations, then most capacity over their current
    stations.
    """
    return reports.zones_under_pressure(observations(spark, folder), zone_boxes(spark, folder))


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """One station's distinct readings over all history, newest first."""
    return reports.station_history(observations(spark, folder))


def stations_needing_attention(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The twenty stale-or-empty current stations with the oldest update, ages at ``as_of``."""
    return reports.stations_needing_attention(observations(spark, folder), as_of)


def stale_or_empty_stations(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Current stations that are stale, or open and empty, with their age in hours (no row
    limit).
    """
    return reports.stale_or_empty_stations(observations(spark, folder), as_of)


def saturated_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose current stations are on average nearly full and short of free docks."""
    return reports.saturated_zones(observations(spark, folder), zone_boxes(spark, folder))


def metadata_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of current stations reporting coordinates and a status."""
    return reports.metadata_completeness(observations(spark, folder))


def current_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone over one current row per station: counts, capacity, load, free docks."""
    return reports.current_zone_report(observations(spark, folder), zone_boxes(spark, folder))


def state_as_of(spark: SparkSession, folder: str, at: int = STATE_AT) -> DataFrame:
    """Each station's latest reading among those polled by ``at`` (epoch seconds)."""
    return reports.state_as_of(observations(spark, folder), at)


def last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null station number: greatest update time, as epoch ms and as a timestamp, and
    rows.
    """
    from velodeck.operators.current import last_seen as _last_seen

    return _last_seen(observations(spark, folder))


def availability_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: bikes now, bikes at the newest reading at least ten minutes older, change."""
    return diagnostics.availability_trend(observations(spark, folder))


def empty_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive empty readings of a station (any status) lasting at least
    ``seconds``.
    """
    return diagnostics.empty_streaks(observations(spark, folder))


def station_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: admitted samples, anomalous ones (age at poll time) and the clean share."""
    return diagnostics.station_reliability(observations(spark, folder))


def top_unreliable_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stations with the lowest reliability, most samples first among equals."""
    return diagnostics.top_unreliable_stations(observations(spark, folder))


def anomaly_events(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Every anomaly event of the admitted readings, age measured at ``as_of``."""
    return diagnostics.anomaly_events(observations(spark, folder), as_of)


def zone_anomaly_summary(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Per zone and anomaly type: events and distinct stations affected."""
    return diagnostics.zone_anomaly_summary(observations(spark, folder), zone_boxes(spark, folder), as_of)


def zone_investment(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone over one current reading per station: stations, capacity, revenue, priority."""
    return diagnostics.zone_investment(observations(spark, folder), zone_boxes(spark, folder))


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that never sent an update time, with their sample count."""
    return diagnostics.silent_stations(observations(spark, folder))


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct reading (all columns but the poll time) with first/last poll and
    count.
    """
    return audits.distinct_readings(observations(spark, folder))


def out_of_order_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose update time is older than one already polled for the same station."""
    return audits.out_of_order_readings(observations(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(station, update time) pairs carrying more than one distinct reading."""
    return audits.conflicting_readings(observations(spark, folder))


def capacity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with more than one dock count: when each count was first and last seen."""
    return audits.capacity_changes(observations(spark, folder))


def update_lag_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: how old readings are when polled; negative lags are future stamps."""
    return audits.update_lag_by_station(observations(spark, folder))


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: rows with each kind of defect the jobs guard against."""
    return audits.reading_quality_report(observations(spark, folder))


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """A station dimension from each station's most recent row, with its zone and poll span."""
    return audits.station_directory(observations(spark, folder), zone_boxes(spark, folder))


def station_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of status between consecutive kept readings of a station."""
    return audits.station_status_changes(observations(spark, folder))


def station_zone_map(spark: SparkSession, folder: str) -> DataFrame:
    """Zone of every distinct station position ever reported."""
    return audits.station_zone_map(observations(spark, folder), zone_boxes(spark, folder))


def station_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (station, name) with the label after the number prefix."""
    return audits.station_labels(observations(spark, folder))


def daily_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and poll day: polls, distinct update times, bike range and empty polls."""
    return audits.daily_station_summary(observations(spark, folder))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches between consecutive distinct poll times longer than ``min_gap`` seconds."""
    return audits.poll_gaps(observations(spark, folder))


def feed_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per poll time, plus a total row with null poll time."""
    return audits.feed_ingest_counts(observations(spark, folder))


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed lines that are well-typed observations, with their file and line number.

    They are read back from the typed columnar copy that the lines are stored in.
    """
    from velodeck.sources import lake

    stored = lake.store_lines(read_table(spark, folder, FEED_LINES), f"{new_work_dir(spark, 'parse_feed_lines')}/lines")
    return stored.where("accepted").select("file_name", "line_no", *OBSERVATION_COLUMNS)


def quarantine_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed lines that cannot become observations, with the reason for each."""
    from velodeck.sources.feeds import quarantine_lines

    return quarantine_lines(read_table(spark, folder, FEED_LINES))


def explode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per well-typed object element of each usable poll response.

    The number of unusable responses is logged.
    """
    from velodeck.sources import feeds

    polls = read_table(spark, folder, FEED_SNAPSHOTS)
    log.info("%d poll responses are unusable", feeds.unusable_snapshots(polls).count())
    return feeds.explode_snapshots(polls)


def snapshot_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll response: usable or not, element count, distinct stations and repeats."""
    from velodeck.sources.feeds import snapshot_station_counts as _counts

    return _counts(read_table(spark, folder, FEED_SNAPSHOTS))


def publish_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Send one unkeyed UTF-8 JSON message per observation, with a report per poll; the messages."""
    from velodeck.sources import topics

    work = new_work_dir(spark, "publish_observations")
    return topics.publish_observations(observations(spark, folder), topics.file_topic(f"{work}/topic"), f"{work}/report")


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values sent more than once to the same partition (at-least-once retries)."""
    from velodeck.sources.feeds import repeated_messages as _repeated

    return _repeated(read_table(spark, folder, FEED_MESSAGES))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages appended more than ``limit`` seconds after their poll."""
    from velodeck.sources.feeds import late_messages as _late

    return _late(read_table(spark, folder, FEED_MESSAGES))


def _drain(query) -> None:
    """Run a started streaming query until everything available is processed, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def land_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the stored topic records into a fresh raw history; the landed rows."""
    from velodeck.streaming import landing

    work = new_work_dir(spark, "land_feed_messages")
    records = landing.record_stream(spark, stream_path(folder, FEED_MESSAGES))
    q = landing.land_messages(records, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint", f"{work}/progress")
    q.awaitTermination()
    return landing.landed_messages(spark, f"{work}/raw")


def ingest_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored poll responses into a fresh raw history; the observations landed."""
    from velodeck.streaming import landing

    work = new_work_dir(spark, "ingest_snapshot_stream")
    snaps = landing.snapshot_stream(spark, stream_path(folder, FEED_SNAPSHOTS))
    _drain(landing.ingest_snapshots(snaps, f"{work}/raw", f"{work}/failed", f"{work}/checkpoint"))
    return landing.landed_snapshots(spark, f"{work}/raw")


def compact_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the observation history as a date-partitioned table; the stored rows."""
    from velodeck.sources import lake

    work = new_work_dir(spark, "compact_raw_history")
    lake.compact_raw_history(observations(spark, folder), f"{work}/history")
    return lake.read_compacted_history(spark, f"{work}/history")


def current_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the live current-state table; the table at the end."""
    from velodeck.streaming import live, merge

    work = new_work_dir(spark, "current_state_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(live.current_state_stream(stream, f"{work}/table", f"{work}/checkpoint"))
    return merge.read_latest(spark, f"{work}/table")


def anomaly_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the anomaly event job; every event it appended."""
    from velodeck.streaming import live

    work = new_work_dir(spark, "anomaly_event_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(live.anomaly_event_stream(stream, f"{work}/events", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/events")


def station_load_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the incremental load metrics; the table at the end."""
    from velodeck.streaming import live, merge

    work = new_work_dir(spark, "station_load_metrics_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(live.load_metrics_stream(stream, f"{work}/table", f"{work}/checkpoint"))
    return merge.read_latest(spark, f"{work}/table")


def land_distinct_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the de-duplicating landing job; the readings landed."""
    from velodeck.streaming import live

    work = new_work_dir(spark, "land_distinct_readings_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(live.distinct_readings_stream(stream, f"{work}/readings", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/readings")


def zone_load_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the hourly zone windows; the windows that closed."""
    from velodeck.streaming import live

    work = new_work_dir(spark, "zone_load_windows_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(live.zone_load_windows_stream(stream, zone_boxes(spark, folder), f"{work}/windows", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/windows")


def empty_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the empty-station alerts; the alerts that hold at the end."""
    from velodeck.streaming import alerts, live

    work = new_work_dir(spark, "empty_alert_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(alerts.empty_alert_stream(stream, f"{work}/changes", f"{work}/checkpoint"))
    return alerts.current_alerts(spark, f"{work}/changes")


def full_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive readings with no free dock (on a station with docks) lasting at
    least ``seconds``.
    """
    return diagnostics.full_streaks(observations(spark, folder))


def zone_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and zone: how long open stations had both a bike to take and a free dock."""
    return demand.zone_service_level(observations(spark, folder), zone_boxes(spark, folder))


def hourly_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day and zone: bikes taken and returned between consecutive readings."""
    return demand.hourly_zone_trips(observations(spark, folder), zone_boxes(spark, folder))


def forecast_station_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's bikes half an hour ahead, forecast for the last fifth of the history."""
    return forecast.forecast_station_bikes(observations(spark, folder))


def consolidate_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history of all landed copies of the feed, written as a table; the stored rows."""
    from velodeck.sources import feeds

    copies = {
        "history_rows": observations(spark, folder),
        "line_rows": feeds.parse_lines(read_table(spark, folder, FEED_LINES)),
        "message_rows": feeds.decode_messages(read_table(spark, folder, FEED_MESSAGES)),
        "snapshot_rows": feeds.explode_snapshots(read_table(spark, folder, FEED_SNAPSHOTS)),
    }
    path = f"{new_work_dir(spark, 'consolidate_history')}/history"
    consolidation.store_history(copies, path)
    return spark.read.parquet(path)


def rebuild_results_from_lines(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The nightly job from landed JSON lines to the four stored results; their stored lines."""
    from velodeck.sources import lake

    work = new_work_dir(spark, "rebuild_results_from_lines")
    return lake.rebuild_results(spark, read_table(spark, folder, FEED_LINES), zone_boxes(spark, folder), work, as_of)


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes to move now, from stations within two kilometres to stations that have run empty."""
    return rebalancing.rebalancing_plan(observations(spark, folder))


def station_lost_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: bikes taken and returned, and how many more would have been were it never
    empty or full.
    """
    return demand.station_lost_trips(observations(spark, folder))


def station_load_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the days from which its load stays a fifth above or below what it was."""
    return shifts.station_load_shifts(observations(spark, folder))


def zone_trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, trips from zone to zone, fitted to the bikes taken and returned."""
    return flows.zone_trip_flows(observations(spark, folder), zone_boxes(spark, folder))


def zone_load_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and zone: the load of the past seven days, from stored summaries of each day."""
    path = f"{new_work_dir(spark, 'zone_load_rolling_week')}/summaries"
    load_summaries.store_load_summaries(observations(spark, folder), zone_boxes(spark, folder), path)
    return load_summaries.rolling_load(spark.read.parquet(path))


def relay_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored poll responses to a topic and on into a raw history; the counts per poll."""
    from velodeck.sources.topics import file_topic
    from velodeck.streaming import landing, relay

    work = new_work_dir(spark, "relay_polls")
    polls = landing.snapshot_stream(spark, stream_path(folder, FEED_SNAPSHOTS))
    relay.relay_polls(polls, file_topic(f"{work}/topic"), f"{work}/raw", f"{work}/report", f"{work}/checkpoint").awaitTermination()
    return relay.relay_report(spark, f"{work}/report")


def station_incidents_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations through the incident job; every incident at the end."""
    from velodeck.streaming import incidents, live, merge

    work = new_work_dir(spark, "station_incidents_stream")
    stream = live.observation_stream(spark, stream_path(folder, OBSERVATIONS))
    _drain(incidents.station_incidents_stream(stream, f"{work}/table", f"{work}/checkpoint"))
    return merge.read_latest(spark, f"{work}/table")


def station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's group of four with alike days, named by a typical station."""
    return groups.station_groups(observations(spark, folder))
