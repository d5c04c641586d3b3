"""Ready-made queries. Each takes a session and a folder of input tables, and returns a DataFrame.

A query that stands for a job runs the whole job against a new store in the session's shared folder, and
returns what it reads back. To keep the tables, call the job in `railtally.jobs` with a store of your own.
"""
