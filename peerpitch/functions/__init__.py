"""Scalar expression helpers.

Most take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``aliased_columns``. A
string needs one JVM call per expression, whereas a ``Column`` tree needs several per node.
"""
