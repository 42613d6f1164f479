"""The analytics jobs, each a function from input DataFrames to a result DataFrame.

* ``categories`` - click/order/payment touches per category, rankings and drill-downs.
* ``sessions`` - page flow: consecutive jumps, funnel conversion, session paths and sizes.
* ``overview`` - whole-table counts, distincts, pages, hours, cities and keywords.
* ``text`` - word counts, prefixes, initials, per-file top words, line search.
* ``ads`` - ad-click parsing, top ads, shares and clicks per hour.
* ``billing`` - the ad clicks that advertisers pay for.
* ``landing`` - landed visit-log parsing, quarantine, metrics and reconciliation.
* ``loading`` - exactly-once incremental loading of landed files.
* ``buckets`` - user and city buckets, bucketed folds, parity routing and sampling.
* ``files`` - exports and table rewrites that write files and read them back.
* ``reports`` - the run that ingests the logs and writes the six standard reports.

Where a job's result can be stated in SQL, the module holds that statement
(DuckDB dialect) as a constant beside the job; the tests compare the two.
"""
