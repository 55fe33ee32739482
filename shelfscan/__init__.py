"""shelfscan: phone-listing analytics on Spark.

Stored shop search pages become a typed listings table (name, price, rating,
RAM, storage); listings are cleaned, deduplicated, profiled and segmented by
price; a random-forest rating model is trained, evaluated and used for batch
and streaming scoring.  Every step is a DataFrame transformation, so Catalyst
plans it and the work scales with the cluster.
"""

__version__ = "0.2.0"
