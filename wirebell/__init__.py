"""wirebell: market screens and quiz-answer digests as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - declared schemas, table readers and idempotent table writers.
* ``functions`` - column expressions (Unicode trim, UTF-16 length, dates) and the
                  small per-page HTML scanner used on Arrow batches.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (indicators,
                  look-back profiles, as-of joins, page extraction, pairing, digests).
* ``plans``     - whole jobs over a folder of tables, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and notify jobs.
"""

__all__ = ["session"]
