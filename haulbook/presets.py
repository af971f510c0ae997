"""Defaults for the preset queries, which take only a session and a snapshot directory.

Jobs and reports never read the wall clock for business logic. They take the current time as a
parameter, so reruns are deterministic. The preset queries pass these values by default.
"""

from datetime import datetime

SNAPSHOT_TIME = datetime(2025, 9, 30, 23, 30)
RUN_DATE = SNAPSHOT_TIME.date()
