"""Change-of-use analysis of yearly tax-lot panels on Spark.

The package follows tax lots through renumbering and splits, classifies each
lot's use in each year, finds buildings that went from offices to housing
without being torn down, repairs missing values from a lot's other years,
places lots in neighborhoods with a distributed point-in-polygon join, and
reports converted floor area by building, neighborhood and year.

Layout:

``functions``  column and aggregate expressions with explicit missing-value rules
``sources``    readers for the panel, its updates and the zone layer; table sinks
``operators``  ordered panel operations, donor fills and the spatial join
``plans``      the analysis stages and reports, as DataFrame-to-DataFrame functions
``streaming``  incremental consumption of panel update deliveries
``jobs``       one runnable job per named query: ``job(spark, tables_dir)``
"""

__version__ = "0.1.0"
