"""Built-in jobs, organised into one package per domain.

A job is a function of ``(spark, tables_dir)`` that returns its result as a DataFrame. Jobs with
side outputs (reports, quarantined rows, prediction files) also take an ``output_dir``. Where the
result can be expressed in SQL, a ``.sql`` file next to the job provides an independent reference
implementation in DuckDB's dialect, and the tests compare the two.
"""
