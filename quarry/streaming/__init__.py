"""Structured Streaming jobs.  Sources are folders of Parquet files; each job keeps its checkpoint and
its batch-keyed output under one work folder, so rerunning it resumes instead of starting over."""
