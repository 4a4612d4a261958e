"""End-to-end jobs over a folder of collected-data tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (sinks and streams write first and
return what they read back).  Beside some jobs sits a DuckDB SQL text that
states the same result over the same tables; the tests compare the two.
"""
