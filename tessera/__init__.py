"""tessera: Spark-native analytics over social graphs, reviews, ratings and posts.

The library is a set of plain functions over Spark DataFrames:

* ``tessera.sources``   declared table schemas, Parquet and delimited-text readers, text writers
* ``tessera.functions`` column expressions (star parsing, sentences, tokens, sentiment labels, hashing)
* ``tessera.operators`` DataFrame-in / DataFrame-out operators (graph, reviews, ratings, clustering,
  recommendation, sentiment, top-k)
* ``tessera.plans``     named jobs: each reads the tables of a folder and returns a result DataFrame;
  ``tessera.plans.jobs`` writes them to an output folder
* ``tessera.streaming`` Structured Streaming versions of the post jobs
"""

__version__ = "0.1.0"
