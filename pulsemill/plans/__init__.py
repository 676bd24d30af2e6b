"""Jobs that read a source directory, apply operators, write any outputs and return a DataFrame.

Every job is a function with the signature `(spark, source, ...)`. Jobs that write tables also take
a `target` directory. Each job module has a matching `*_sql` module with reference DuckDB queries
for the default arguments; the tests compare the Spark results against them.
"""
