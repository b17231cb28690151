"""canvass: Spark jobs that turn raw election exports into standard, comparable result tables.

Subpackages:

* ``functions`` - ``Column -> Column`` cleaning rules (offices, parties, candidates, dates).
* ``sources`` - typed readers of the raw tables, the office-dump line repair, and file sinks.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (latest counts, lookups, audits,
  graph components, geometry).
* ``plans`` - the end-to-end jobs; each public job takes ``(spark, base_dir)`` and returns a
  DataFrame.
* ``streaming`` - election-night ingestion of precinct drops with Structured Streaming.
"""

__version__ = "0.1.0"
