"""Column expressions built as Spark SQL strings.

SQL strings compose with plain formatting and reach the JVM in one call, whereas a ``Column``
tree needs one call per node. Use these expressions in ``selectExpr``, ``filter`` or ``F.expr``.
"""
