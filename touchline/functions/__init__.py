"""Column-level functions.

* `columns`: built-in expressions (rates, ages, pitch scaling, money and
  number text, search URLs, the goal predicate).
* `names`: name normalisation for cross-source matching (pandas UDF).
* `html`: field extraction from stored pages (pandas UDF).
* `shipping`: makes the package importable by the Python workers.
"""
