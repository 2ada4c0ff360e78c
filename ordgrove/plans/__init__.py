"""End-to-end jobs over the modelling tables, one function per job.

Each job takes a SparkSession and the folder that holds the tables and
returns a DataFrame; jobs that must keep models, metrics or quarantined rows
also write them under the session's output folder.
"""
