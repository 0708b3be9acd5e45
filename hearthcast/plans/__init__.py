"""Reports: functions that take a SparkSession and a data directory and return one DataFrame.

Where a report can be expressed in SQL, an adjacent ``.sql`` file of the same name provides an
independent reference implementation in DuckDB's dialect. The tests check each report against it.
"""
