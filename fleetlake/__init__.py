"""fleetlake: truck-fleet data engineering on Spark.

Loads CSV exports into warehouse tables and reports on them, keeps driving
events in a keyed table with upserts, lookups and updates, archives and
analyses the event topic with Structured Streaming, and runs fleet analytics
(sessions, streaks, route networks, risk scores) as distributed Spark jobs.
"""

__version__ = "0.1.0"
