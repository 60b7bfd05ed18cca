"""Individual steps of the warehouse load, each runnable as a standalone job.

Use these to inspect intermediate results when debugging a table. They contain no logic of their
own: each calls the same code as the full load.
"""
