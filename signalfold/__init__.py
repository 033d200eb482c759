"""signalfold: daily public-attention indicators and early warnings on Spark.

The package turns large raw tables of attention signals (page views, wiki
edits, feed headlines, news volume and tone timelines, satellite heat
detections and coded conflict events) into daily indicators, a blended
pressure index, lagged features, next-day classifiers, anomaly and regime
detection, short-horizon forecasts, explanations, regional risk rankings and
rule-based alerts.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL, MLlib and Structured Streaming.

Layout:

* ``sources``   declared schemas, table readers, payload decoders and sinks
* ``functions`` column expressions (HTML cleaning, keyword hits, dates, scaling)
* ``operators`` relational and model operators
* ``plans``     end-to-end jobs taking ``(spark, base_dir)``
* ``streaming`` incremental headline ingest
"""

__version__ = "0.1.0"
