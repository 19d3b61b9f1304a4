"""End-to-end jobs over a folder of stored tables; each is a function of (spark, folder)."""
