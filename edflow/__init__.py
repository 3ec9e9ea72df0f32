"""edflow: emergency-department patient-flow analytics on Spark DataFrames.

The package turns a free-text audit log and a stay registry into one row per
stay and then into departmental indicators (arrivals, waiting times, coding
completeness, hourly census, crowding, room occupancy, staffing).

Every operator is a function from DataFrames to a DataFrame, built only from
Spark SQL expressions so that Catalyst can prune, push down and pipeline the
whole plan.  I/O happens at the edges, in :mod:`edflow.sources` and the jobs of
:mod:`edflow.plans` and :mod:`edflow.streaming`.

Time values are wall-clock ``TIMESTAMP_NTZ``; elapsed time is always taken
after an explicit conversion from the department's zone to UTC, so results
do not depend on the session time zone.
"""

__version__ = "0.1.0"
