"""Ready-to-run jobs over a folder of lake tables.

Each public function takes ``(spark, root)``, where ``root`` holds the tables
``vendor_lines``, ``item_actions``, ``catalog_items``, ``mail_messages``,
``mail_attachments`` and ``route_configs`` as Parquet, and returns a DataFrame.
Jobs that write (lake copies, workbooks, archives, streams) write under the
session's shared work folder (``spark.checkpoint.dir``).
"""
