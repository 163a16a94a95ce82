"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes streams from `read_parquet_stream` and an `output_dir`, which also holds its
checkpoint. By default it processes the available data and returns its table; if `every` is set to
a trigger interval such as "5 minutes", it keeps running. No job uses a watermark, because late data
must never be dropped. Results do not depend on arrival order or batch boundaries, and rows are
neither lost nor duplicated on restart.
"""
