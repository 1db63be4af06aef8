"""marquee: a Spark-native toolkit for movie catalogs, plot search and rating recommendations.

The library turns raw text dumps of movie lists (titles, genres, cast, plot summaries) and a
rating site's CSV lines into typed tables, groups them into a queryable catalog, indexes plots
with TF-IDF for keyword search and similarity, and recommends titles with ALS. Every job is a
function from DataFrames (or table locations) to DataFrames, so Catalyst plans the whole flow.

Layout:

- ``functions``: column expressions (title keys, the JVM string hash, the plot stemmer, CSV fields).
- ``sources``: readers and writers for line files, multi-line record files and stored tables.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, catalog, ratings, text index,
  search, recommendation, discovery, graph and sketch operators).
- ``plans``: end-to-end jobs that read the raw tables of a data folder and return results.
- ``streaming``: Structured Streaming versions of the ingest and running-aggregate jobs.
"""

__version__ = "0.1.0"
