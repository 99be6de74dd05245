"""assay: table preparation, statistics and segment modelling on Spark DataFrames.

Every operator takes DataFrames and column names and returns a DataFrame, so
steps compose with ``DataFrame.transform``.  Anything learned from data (scaler
statistics, quantile fences, centroids, coefficients) is computed by one Spark
aggregate whose result is bounded by the number of columns, groups, levels or
clusters, never by the number of rows.

Subpackages:

* ``assay.sources``   - table, CSV, JDBC and cached readers and writers
* ``assay.functions`` - column expressions: missing values, hashing, p-values, bins
* ``assay.operators`` - relational, cleaning, profiling, feature, split, scale,
  statistics, clustering and regression operators
* ``assay.plans``     - the housing, mall and tax-model jobs built from them
* ``assay.streaming`` - incremental latest-sale maintenance with Structured Streaming
"""

__version__ = "0.1.0"
