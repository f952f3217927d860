"""Jobs that load the warehouse.

A job is a function whose first argument is a transaction; `Warehouse.transact(job, ...)` runs it and commits its
tables together with its cursor. Unless documented otherwise, a job returns the row count written to its main table.
"""
