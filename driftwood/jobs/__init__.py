"""Runnable jobs.

Each job takes a Spark session and the folder holding the input tables
(one ``<name>.parquet`` per table), runs one piece of the data estate's
work, writes what the job publishes under the session's shared folder and
returns the result as a DataFrame.
"""
