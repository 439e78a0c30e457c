"""Ready-made jobs: each reads a data folder of input tables and runs one operator.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``lap_times.parquet``, ``race_calendar.parquet`` and ``car_telemetry.parquet``,
and returns a lazy DataFrame. Some modules also carry reference SQL (DuckDB
dialect, over views named after the input tables) that states what a job
returns; the tests compare the two.
"""
