"""Reference implementations of each report in DuckDB SQL, using the example settings.

The queries use the explicit joins and window functions that the Spark plans avoid, and share no
code with them. They define each report's expected output, and the tests compare the two.
"""
