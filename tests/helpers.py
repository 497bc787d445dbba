import datetime as dt

from cargoflow.sources.tables import read_table


def like_table(spark, data_dir, name, rows):
    """A small frame with the stored table's schema; unspecified columns are null."""
    schema = read_table(spark, data_dir, name).schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def d(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)
