"""planloom: teaching-plan analytics on Spark.

Loads whole collections of teaching-plan sheets, checks their quality,
recovers the section / theme / activity hierarchy from row order, totals
teaching hours at every level, merges the results into the stored relational
tables without duplicates, captures row-level changes and keeps summaries
current, in batch or as a stream.

Every operator is a function from DataFrames to DataFrames; only the modules
under ``sources`` and ``streaming`` and the batch loader touch storage.
"""

__all__ = ["session", "tables"]
