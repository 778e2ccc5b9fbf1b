"""Jobs for a data warehouse of customers, contacts, products, subscriptions and orders.

Each job takes a Spark session and ``data_dir``, the directory of source extracts and stored vault tables, and returns
its result with hashes as lowercase hex. Jobs never write to ``data_dir``. Those that write output accept ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Most jobs have a ``.sql`` file of the same name in their package, containing the equivalent DuckDB query.
"""
