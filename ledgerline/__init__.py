"""ledgerline: a Spark-native sales warehouse and tabular-classifier library.

Landed database extracts are turned into bronze snapshots, type-2 silver
histories and a type-1 star schema, checked, masked and reported on; a
decision-tree classifier is prepared, trained, tuned, saved and applied with
``pyspark.ml``.  Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
