"""Feedloom consolidates GTFS timetable feeds into national tables and metrics using PySpark.

``functions``  column expressions for names, modes, times, coordinates and identifiers
``sources``    readers and writers for archives, the catalog, downloads, CSV and the date-partitioned data folder
``operators``  DataFrame transformations that process all feeds at once
``models``     models that impute missing feed and catalog data
``plans``      batch jobs that read and write a data folder
``streaming``  streaming jobs that incrementally update persisted tables
``queries``    predefined ``(spark, tables_dir)`` queries over a directory of Parquet tables
"""

__version__ = "0.1.0"
