"""tessera: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by what the code does:

* ``sources``   – readers for the input tables and writers for text, table and report outputs.
* ``functions`` – column expressions shared by the operators (tokenisers, integer parsing, key formats).
* ``operators`` – DataFrame -> DataFrame building blocks (word counts, log statistics, co-occurrence,
  matrix products, grouped statistics, reproducible sampling, relational helpers).
* ``plans``     – named queries that read a folder of tables and compose operators, plus the
  command-line jobs that write their results.
* ``streaming`` – Structured Streaming versions of the running-total queries.
"""

__version__ = "0.1.0"
