"""Jobs over a data folder: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw tables as ``<folder>/<name>.parquet`` (see
``spendcrawl.tables``). Jobs that write tables put them in the session's
warehouse and stream state in its checkpoint folder (see ``spendcrawl.storage``).
"""
