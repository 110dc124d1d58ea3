"""The jobs, one module per subject area.

Each module has DataFrame-level functions (inputs in, result out) and ``*_job``
functions taking ``(spark, base_dir)`` that read the raw extracts from ``base_dir`` and
run one job end to end. Reference SQL (DuckDB dialect, one view per extract) that
states a job's result sits beside the job as a ``*_SQL`` constant; the tests compare
the two.
"""
