"""Ready-made jobs over a folder of tables: each is ``job(spark, data_dir) -> DataFrame``."""
