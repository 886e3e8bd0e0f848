"""Runnable jobs: each takes (spark, data_folder) and returns a DataFrame.

A job reads the input tables from the folder, composes operators and returns
its result lazily; jobs that must persist state write into a fresh warehouse
folder under the session's shared checkpoint folder.
"""
