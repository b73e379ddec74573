"""skyframe: turn archives of astronomical FITS images into queryable Spark tables.

The library reads an archive listing (one row per file with its bytes), parses
FITS headers into a pointing table, decodes image extensions, detects and
measures sources, ingests the text catalogs of an external detector, and offers
DataFrame operators for the usual catalog analyses (quality cuts, repeatable
sampling, position counts, sky maps).

Sub-packages:

- ``sources``: table readers, FITS byte helpers and table writers.
- ``functions``: Column expressions (header numbers, sample hashes, pixel to sky).
- ``operators``: DataFrame to DataFrame building blocks.
- ``plans``: complete jobs that take ``(spark, tables_dir)``.
- ``streaming``: continuous versions of the pointing and run-log jobs.
"""

__version__ = "0.1.0"
