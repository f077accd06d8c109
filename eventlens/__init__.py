"""eventlens: detect real-world events (parties, traffic incidents, sales) in short posts with Spark.

The package collects posts by keyword, language and place, trains and compares bag-of-words
classifiers per topic, scores a live feed with the saved models, and runs a tabular
classification experiment. Everything is expressed with DataFrames, Spark SQL functions,
``pyspark.ml`` and Structured Streaming, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
