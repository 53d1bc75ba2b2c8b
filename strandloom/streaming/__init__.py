"""Structured Streaming jobs that update their results incrementally as input arrives.

A job given a dedicated input path streams from that directory; one given a directory of tables replays its table.
In both cases it returns after processing all available data, and a later call with the same ``output`` resumes.
Upsert jobs then publish their merged result as the latest version under ``published``, in plain Parquet.
No job uses a watermark, because files can arrive days late and late records must still be included.
"""
