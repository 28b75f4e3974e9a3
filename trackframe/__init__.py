"""trackframe: Spark-native analytics for music catalogs and listener libraries.

The package answers catalog, library, recommendation and table-change
questions for *every* key at once as DataFrame plans.  Operators take
DataFrames (usually through a :class:`~trackframe.sources.tables.Tables`
bundle) and return DataFrames; they never collect data to the driver.

Layout
------
``schemas``      declared schemas, keys and NOT NULL columns of the stored tables
``session``      session and working-folder helpers
``sources``      readers and writers (Parquet tables, dataset CSV, media listings)
``functions``    column expressions (durations, timestamps, keys, parsing)
``operators``    catalog, library, search, recommendation, similarity and change operators
``plans``        ready-to-run jobs of ``(spark, data_dir)`` over a folder of tables
``streaming``    Structured Streaming jobs that keep tables current from the event log
"""

__all__ = ["schemas", "session"]
