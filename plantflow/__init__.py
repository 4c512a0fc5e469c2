"""plantflow: shop-floor analytics on Spark.

Checkpoint passages, test results, manual checks, defects, part scans and
shift calendars from several car plants become production-day facts,
first-pass yield by quality gate, work-in-progress snapshots, volume feeds and
line-spacing reports.  Everything is a lazy DataFrame plan; see ``plans`` for
the jobs and ``operators`` for the reusable steps.
"""

__version__ = "0.1.0"
