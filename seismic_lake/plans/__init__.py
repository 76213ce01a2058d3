"""Jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs by name, runs the DataFrame operators and
returns the result as a DataFrame.  Jobs that write (landing, silver, the
event table, exports) write under the shared folder named by
``spark.checkpoint.dir`` and return what they read back.
"""
