"""Analytics for a film rental chain, written as Spark jobs.

Every job is a function ``job(spark, source_dir, ...)`` that returns a DataFrame. Jobs are composed
of DataFrame transformations that can also be used on their own.
"""
