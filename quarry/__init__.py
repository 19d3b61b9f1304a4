"""quarry: data-mining jobs expressed as Spark DataFrame plans.

Subpackages
-----------
sources    readers and writers (price logs, whole-text folders, JSON, CSV, text, bucketed tables)
functions  column-expression helpers shared by many jobs (text, hashing, vectors, distributions)
operators  DataFrame-in, DataFrame-out building blocks grouped by family
plans      end-to-end jobs over the stored tables, each a function of (spark, folder)
streaming  Structured Streaming jobs and the helpers that run them to a durable result table
"""

__version__ = "0.1.0"
