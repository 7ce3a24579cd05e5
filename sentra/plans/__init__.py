"""Jobs: each reads the tables of a data folder, runs operators, writes what it must.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist
results write them under the session's checkpoint folder and return the rows
read back from storage.
"""
