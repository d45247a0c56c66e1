"""strata: a layered (raw -> bronze -> silver -> gold) product-catalogue pipeline on Spark.

Every stage is a DataFrame -> DataFrame function built from Spark's own column
expressions, so Catalyst plans the whole refresh and prunes what a query does
not read.  I/O lives in :mod:`strata.sources`, the layer jobs in
:mod:`strata.plans`, streaming variants in :mod:`strata.streaming`, and
:mod:`strata.jobs` exposes one ``(spark, root)`` callable per published query.
"""

__version__ = "0.1.0"
