"""SQL expression builders for text, raw fields, dates and money, using Spark's built-in functions.

They take SQL expressions, such as a column name, and return one for ``selectExpr``, ``where`` or ``F.expr``.
"""
