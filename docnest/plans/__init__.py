"""The jobs: migration, analytics, data quality, reports, collection upkeep, generation.

Each job is a function from DataFrames (and parameters) to a DataFrame. Functions
named ``*_job`` take ``(spark, tables_dir)``, read the tables from that folder and run
the job with its default parameters; they are what command lines and schedulers call.
"""
