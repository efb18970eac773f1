"""courtline: point-in-time basketball analytics on Apache Spark.

The package turns raw box-score feeds (team lines, player lines, schedules,
rosters and landed API payloads) into clean tables, leak-free historical
features, trained MLlib models and evaluation reports, all expressed as
DataFrame jobs so they partition and scale with the data.

Subpackages:

* ``sources``   - declared schemas, table readers, payload parsing and sinks.
* ``functions`` - column expressions (clock parsing, four factors, odds, ...).
* ``operators`` - reusable DataFrame operators (de-duplication, trailing
  windows, as-of lookups, scalable ordinals and ordered splits, side pairing).
* ``plans``     - the workloads: cleaning, four-factor outcome, money line,
  player points, availability, diagnostics and box-score ingest.
* ``streaming`` - Structured Streaming versions of payload ingest and team form.
"""

__version__ = "0.1.0"
