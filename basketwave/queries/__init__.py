"""The standard reports, each a function of a session and the folder that holds the panel tables.

They fix the parameters of the jobs elsewhere in the package, and so double as examples of how to
call those. Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, row by
row and without regard to speed; the tests compare the two.
"""
