"""Jobs over the fleet's tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Where a job's result can be stated in
SQL, a ``*_SQL`` constant beside it holds that statement over the same
tables (registered as views under their names); the tests compare both.
"""
