"""Row-level expressions composed of Spark built-in functions.

Expressions are Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``. A string takes one
JVM call, whereas a ``Column`` tree takes several per node. Streaming jobs replan their wide
projections in every micro-batch, where those calls would add seconds of overhead.
"""
