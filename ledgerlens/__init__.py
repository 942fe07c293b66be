"""ledgerlens: retail transaction analytics on Spark.

Raw invoice lines go in; clean sale lines, sales KPIs, cohorts, RFM
segments, churn scores, lifetime-value predictions and revenue forecasts
come out, each as a Spark DataFrame built from Spark SQL, MLlib and, where
a per-series or per-group numeric routine is unavoidable, Arrow-batched
pandas functions.

Subpackages:

- ``sources``   reading the invoice-line extract and writing CSV exports
- ``functions`` reusable column expressions (dates, ids, special functions)
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``plans``     whole analyses over a folder of tables, one function each
- ``streaming`` incremental versions of the cleaning and revenue jobs
"""

__version__ = "0.1.0"
