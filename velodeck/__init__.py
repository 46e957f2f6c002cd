"""velodeck: bike-share station analytics on Spark.

Station snapshots (files, topic records or landed poll responses) become a typed
observation history; batch jobs, reports, audits and streaming queries over that
history are plain DataFrame functions, so Catalyst plans every one of them.
"""

__version__ = "0.1.0"
