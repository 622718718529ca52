"""The jobs. Each public function takes ``(spark, data_dir, **params)``.

``data_dir`` is the folder holding the landed tables (``observations``,
``places``, ``feed_pages``, ``panel_extract``, ``indicators``, ...), one
Parquet dataset each. Parameters have the dashboard's defaults.
"""
