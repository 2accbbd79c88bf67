"""Text-corpus preparation for model training: filters, deduplication, mixing and sharding.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where named, ``source``
or ``lang``) and runs on all of its rows and whole texts. Jobs named ``run_*`` take
``(spark, data_dir)`` and read ``<data_dir>/documents.parquet`` and the tables they name.
"""
