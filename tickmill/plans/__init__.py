"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file or folder per table (``trade_frames``,
``quote_bodies``, ``landed_lines``, ``watchlist``, ``check_log``,
``minute_bars``). Jobs that write (landing, Silver refreshes, the Gold
star, the audit log) do so in a fresh deployment under the session's shared
folder and return what they read back.
"""
