"""Helpers the tests share."""

import os


def write_landed(spark, folder, tables):
    """Write generated landed tables as ``landing_<table>.parquet`` folders; returns the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"landing_{name}.parquet"))
    return folder
