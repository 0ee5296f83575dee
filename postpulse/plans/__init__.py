"""Built-in jobs that run on a data directory: ``job(spark, data_dir) -> DataFrame``.

Jobs that write output use a new subdirectory of the shared directory, or their ``folder`` argument
if given. Each module's companion ``<module>_sql`` defines the exact results as reference SQL.
"""
