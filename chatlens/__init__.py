"""chatlens: Spark-native analytics for large chat-message tables.

The package profiles chat tables and finds hot partitions, migrates messages
into month-bucketed tables without duplicates, reads room history newest first
and page by page, expires and archives old rows to partitioned Parquet, cleans
Vietnamese and English chat text while keeping emoticons, scores sentiment and
runs the same logic continuously over a live message feed.

Every operator is a function from DataFrames (or Columns) to DataFrames (or
Columns); I/O lives in ``chatlens.sources`` and the jobs in ``chatlens.plans``
and ``chatlens.streaming``.
"""

__all__ = ["session"]
