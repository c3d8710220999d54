"""Row-level Spark SQL expression strings for ``selectExpr``, ``where`` and ``F.expr``.

A wide projection built from SQL strings needs a single JVM call instead of one per operator.
"""
