"""Generic DataFrame operators with no taxi-specific logic.

Operators take their grouping columns in ``by``. Those columns must not contain nulls. Column names
that start with an underscore are reserved, as are the names of the columns an operator adds.
"""
