"""tessella: spatial analytics on Spark.

Vector layers, raster tiles, road networks and customer deliveries are plain
DataFrames; spatial joins, measures, overlays, raster statistics, routing and
validated loads are ordinary Spark jobs built from DataFrame operations.
"""

__version__ = "0.1.0"
