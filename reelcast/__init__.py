"""reelcast: Spark-native feature engineering, training and scoring for film opening-day
revenue bands and store sales.

The library is a set of functions from DataFrames to DataFrames:

* ``reelcast.sources``    reading and writing tables, CSV feeds, JSON documents and models
* ``reelcast.functions``  column-expression builders (dates, list slots, genres, bands, tiers)
* ``reelcast.operators``  reusable relational operators (profiles, windows, imputation, encoding,
                          splits, metrics, upserts)
* ``reelcast.plans``      end-to-end jobs over named tables (film features, store features,
                          training and evaluation, scoring)
* ``reelcast.streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
