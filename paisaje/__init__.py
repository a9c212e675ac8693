"""paisaje: country-indicator integration and analysis on Spark.

The library loads relational country tables and exported document collections,
reconciles them into a two-table star schema (``dim_pais`` and
``hechos_indicadores_pais``) and reports on the result.  Every step is a
DataFrame-to-DataFrame function so that Catalyst plans the whole job.

Layout:

* ``sources``    typed readers for the source tables, raw CSV batches, JDBC and
                 the versioned warehouse store.
* ``functions``  column expressions: name translation, nested price
                 extraction, NaN handling, rounding rules.
* ``operators``  reusable DataFrame operators: dense surrogate keys, exact and
                 approximate quantiles, latest-row selection, integrity checks,
                 graph components.
* ``plans``      the jobs themselves, each ``(spark, source_dir) -> DataFrame``.
* ``streaming``  Structured Streaming versions of the document jobs.
"""

__version__ = "0.2.1"
