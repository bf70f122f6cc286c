"""Ready-to-run jobs over a folder of bank tables (one Parquet per table).

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults documented on it, reads the tables it needs with their declared
schemas, and returns a DataFrame. Jobs that maintain tables write them under
``output_dir`` (by default a fresh folder in the session's shared checkpoint
folder) and return what they wrote, read back.
"""
