"""tidemark: incremental loading and maintenance of payroll tables on Spark.

The library backs up a live table into an append-only copy with SQL ``NOT IN``
semantics, reconciles the two, checks incoming extracts against a staging
layout, imports monthly, supplementary and 13th-salary runs without loading a
key twice, copies termination dates from HR onto staff records, and records
the rows each step touched. Every job is an ordinary DataFrame plan that Spark
optimises and runs across the cluster.
"""

__version__ = "0.1.0"
