"""Column expressions: predicates, labels, calendar fields and money helpers.

Every function returns a ``pyspark.sql.Column`` built from built-in functions,
so the rules stay inside whole-stage code generation and can be combined
freely in ``select``, ``where`` and ``groupBy``.
"""
