"""kestrel: rating, shop and camera-frame analytics as Spark DataFrame jobs.

Layout:

* ``sources``   - table, text, CSV and stream readers, report and table writers.
* ``functions`` - column expressions: line parsing, exact rounding, dates,
  text formatting, frame-message parsing, and the small per-image helpers.
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (aggregations, joins, windows, image operators).
* ``plans``     - the analyses, each a function of input DataFrames.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
* ``jobs``      - one runner per analysis taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
