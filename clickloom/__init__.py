"""clickloom: batch and streaming analytics over shop-visit, ad-click and text logs on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``clickloom.functions`` - column expressions (log field splitting, the
  click/order/pay action rule, list entries, buckets).
* ``clickloom.sources`` - readers for the landed logs and typed tables, and
  the sinks (text, SequenceFile, partitioned Parquet, file layouts).
* ``clickloom.operators`` - reusable operators: top-n per group, skew-safe
  adjacent pairs inside ordered groups, null-safe set operations,
  partition-dependent folds, partition layout and sampling.
* ``clickloom.plans`` - the analytics jobs built from those operators.
* ``clickloom.streaming`` - the same jobs kept up to date over arriving data.
* ``clickloom.jobs`` - one ``(spark, tables_dir)`` entry point per job;
  ``python -m clickloom --list`` lists them and runs any one of them.
* ``clickloom.session`` - the session settings the jobs are written for and
  the shared folder (``spark.checkpoint.dir``) where they write.
"""

__version__ = "0.1.0"
