"""driftkit: find and repair drift between copies of ERP data and deployments, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``driftkit.operators`` holds the building blocks (key reconciliation,
  dictionary validation, cache capacity, label comparison, version inventory).
* ``driftkit.plans`` composes them into jobs that read a folder of tables and
  return (and where the job demands it, publish) a result.
* ``driftkit.streaming`` keeps the latest version report per file from a stream.
* ``driftkit.sources`` reads and writes the inputs and exports.
* ``driftkit.functions`` holds the column expressions shared by all of them.
"""

__version__ = "0.1.0"
