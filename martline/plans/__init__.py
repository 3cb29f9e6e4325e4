"""Built-in jobs and reports, grouped by topic.

Each takes a session and a ``data_dir`` containing the tables of ``martline.sources.tables``, and returns a DataFrame.
Reports also accept a store as their ``data_dir``. Jobs that write tables take a ``store_dir``, which defaults to
a new store in the shared scratch directory. The data directory is never modified. If a job's result can be expressed
as a single SQL statement, that SQL is stored next to the job's module.
"""
