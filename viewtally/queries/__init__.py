"""Predefined queries that run each job and report on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Inputs are never modified: jobs
that write data use a new scratch warehouse in the cluster's shared directory. The files under
``sql`` contain equivalent plain SQL queries, and the tests compare the results of the two.
"""
