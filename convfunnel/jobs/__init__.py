"""Runnable jobs: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the four
regional conversion logs ``conversions_<region>``, ``ledger_users``,
``delivery_profiles`` and ``run_requests``. Jobs that write keep their outputs
in the folder named by the session setting ``spark.convfunnel.store``, or in a
fresh folder under ``spark.checkpoint.dir`` when it is unset.
"""
