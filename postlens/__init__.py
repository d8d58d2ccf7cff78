"""postlens: Spark jobs that clean, profile, score and cluster collections of short posts.

The package is organised by role:

* ``postlens.sources``   - reading the post tables, CSV export lines and word lists, and storing results
* ``postlens.functions`` - Column expressions (text cleaning, dates, tokens)
* ``postlens.operators`` - DataFrame-to-DataFrame operators (profiles, sentiment, features, clustering)
* ``postlens.plans``     - ready-made jobs ``job(spark, data_dir) -> DataFrame`` over a folder of tables
* ``postlens.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
