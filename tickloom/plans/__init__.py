"""Built-in queries. Each takes a session and a `Dataset` folder and returns a DataFrame.

Queries that write output use a new subfolder of the shared folder and never modify the dataset.
The `sql` folder holds plain SQL reference implementations of most of them.
"""
