"""The jobs, one function ``(spark, data_dir) -> DataFrame`` each.

``credit`` and ``credit_model`` (credit customers), ``sales`` (sales files),
``store`` (store sales), ``loans`` and ``loan_streams`` (loan snapshot and
streams), ``orders`` and ``source_db`` (order database), ``files`` (text and
XML staging).  Run one with ``python -m quipu <module>.<function> <data_dir>``.
"""
