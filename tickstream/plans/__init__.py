"""Ready-made jobs over a folder of landed tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns its result as a DataFrame.
"""
