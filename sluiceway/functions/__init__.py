"""Row-level SQL expression builders.

Every function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or
``functions.expr``. This sends a whole expression to the JVM in one call, which matters for
streaming jobs because they rebuild their query plans for every micro-batch.
"""
