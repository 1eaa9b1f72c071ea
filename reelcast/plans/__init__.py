"""End-to-end jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that maintain stored tables write
them under :func:`reelcast.session.store_root` and return what they stored.
"""
