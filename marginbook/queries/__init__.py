"""Built-in queries and jobs, grouped by subject area.

Each function takes a SparkSession and a source and returns a DataFrame. The source is either a data
folder or ``Inputs``, which adds the company's settings and stored history. Queries that write
output take an optional ``output_dir``, which defaults to a new folder under the session's
checkpoint directory. Where a query can be expressed in plain SQL, the equivalent statement is stored
next to the function as ``<name>.sql``, and the tests verify that the results match.
"""
