"""Jobs: each reads the forum tables from a folder, runs its operators and
writes its sinks, and returns the result as a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``.  Sinks go to a fresh folder under the session's shared
folder (see ``threadlens.config``).
"""
