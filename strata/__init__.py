"""strata: layered refinement, segmentation and validation of retail transactions on Spark.

Raw landing rows (Bronze) are cleaned and typed into Silver, scored with a
k-means segmentation model into Gold, and verified with data-quality checks
and row reconciliation.  Every job is a DataFrame-to-DataFrame composition of
built-in Spark operators, so that it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
