"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a snapshot of the raw data, with one Parquet dataset ``<table>.parquet`` per table.
Jobs that write data run in a new scratch environment and return their output, so they can be
tested on real data without modifying production tables.

Each module has a ``<module>_sql`` counterpart in DuckDB SQL; the tests compare their results.
"""
