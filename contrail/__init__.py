"""contrail: review mining and booking-conversion modelling on Apache Spark.

The package turns stored review listing pages into a clean review table,
finds the words and phrases that separate good reviews from bad ones, fits
topic models, profiles booking data, and cross-validates, tunes and explains
models of booking completion. Every job is a DataFrame function or a Spark ML
pipeline, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- declared-schema readers, HTML field extraction, table writers
* ``functions`` -- column expressions (tokens, cleaning rules, logs, labels)
* ``operators`` -- reusable DataFrame operators (tf-idf, top-k, profiles,
  resampling, recipes, metrics, models, topics)
* ``plans``     -- the named jobs, each taking ``(spark, data_dir)``
* ``streaming`` -- incremental ingestion of review pages
* ``llm``       -- operators that prepare text corpora for language models
"""

__version__ = "0.1.0"
