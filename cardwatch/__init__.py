"""cardwatch: card-transaction monitoring on Apache Spark.

Raw broker messages, watchlist files and customer records are refined into
quality-checked tables; over-limit and watchlist alerts, event-time counts,
fraud scores and notification messages are derived from them. Every job is a
DataFrame-to-DataFrame function, so the same operators serve batch runs and
Structured Streaming queries.

Packages:
  sources    reading and writing the raw inputs (broker, files, database)
  functions  column-level helpers (parsing, formatting, expectations)
  operators  DataFrame transformations (refine, changes, alerts, scoring ...)
  plans      named batch jobs that read a folder of input tables
  streaming  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
