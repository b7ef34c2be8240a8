"""slotcast: timetable analytics and lecture-recording planning on Spark.

The library turns a university timetable (weekly teaching slots) into a dated
event feed and plans lecture recordings against a snapshot of a lecture-capture
service.  Every step is a DataFrame -> DataFrame transformation built from
Spark's own joins, aggregates and windows, so one run over many campuses and
years is a single deterministic batch job.

Packages:
  sources    - declared schemas, table readers and writers, text formats
  functions  - column expressions (name keys, wall-clock times, ids, lists)
  operators  - reusable relational building blocks (feed, matching, booking)
  plans      - the recording plan, its application and run summaries
  streaming  - incremental versions of the change-log and session reports
  jobs       - ready-to-run queries taking (spark, tables_dir)
"""

from slotcast.config import PlanParams

__all__ = ["PlanParams"]
