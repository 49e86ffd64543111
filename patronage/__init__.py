"""Customer analytics for a retail loyalty programme, built on Apache Spark.

``functions``   column expressions: tiers, age bands, months, exact ratios
``operators``   reusable DataFrame transformations
``models``      ML models: churn, spend, response, uplift, segmentation, recommendations
``streaming``   tables updated incrementally from file streams
``sources``     warehouse readers and result writers
``plans``       predefined jobs that take a Spark session and a warehouse location
"""

__version__ = "0.1.0"
