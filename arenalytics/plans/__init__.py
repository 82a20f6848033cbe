"""Query-level jobs.

Each public function takes ``(spark, root, ...)`` where ``root`` is a lake
folder holding the landed tables, reads what it needs, applies operators and
returns the result DataFrame without collecting it.  Optional parameters
have defaults, so every job also runs as ``job(spark, root)``.

Some jobs have a DuckDB statement beside them in ``plans/sql`` stating the
same result in plain SQL over the landed tables; the tests compare the two.
"""
