"""brandscope: a brand recommender for card-payment transaction feeds, built on Spark.

The library turns two payment networks' monthly extracts into a customer-by-brand
interaction matrix, filters out low-volume brands and low-activity customers, fits an
implicit-feedback ALS model, ranks a fixed list of target brands for every customer and
scores those rankings on a holdout period (mean percentile rank and hit rates).

Every stage is a function from DataFrames to DataFrames; Catalyst plans the work and
nothing but small scalars (counts, thresholds, the bounded target list) reaches the
Spark driver.

Subpackages:

* ``sources``   - readers for the raw feeds and the target list, quarantine of malformed
  input, delimited-text writers and readers, model persistence.
* ``functions`` - reusable column expressions and the dense, repeatable id assignment.
* ``operators`` - the relational building blocks: merging, encoding, filters, ranking,
  evaluation, feed-quality audits and approximate statistics.
* ``plans``     - the staged flows that compose operators and write their outputs, and the
  named jobs that take ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of ingestion and running totals.
"""

__version__ = "0.1.0"
