"""Jobs and reports exposed as functions of ``(spark, inputs)``.

``inputs`` is a directory of input tables or a mapping of table names to paths. Inputs are read-only:
a job that writes tables works on copies in a new directory under ``spark.checkpoint.dir`` and
returns what it wrote.

If ``some_query`` can be expressed in plain SQL, its module also defines ``SOME_QUERY_SQL`` in the
DuckDB dialect. This reference SQL is written for clarity rather than scale, and the tests check that
both produce the same result.
"""
