"""gridbias: measure geographic sampling bias in geo-tagged observation records with Spark.

The package loads captured search-service pages into a raw document collection, refines the
documents into bronze and silver tables, models them as a star schema, and reports which grid
cells are under- or oversampled.  Every step is a DataFrame transformation, so Catalyst plans
the whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
