"""Workforce competency analytics on Spark.

The package cleans raw skill claims into one typed row per employee and skill,
profiles skills by headcount, proficiency and experience, clusters skills and
employees with K-Means (choosing the cluster count by silhouette), and reports
department heatmaps, training recommendations and shortfalls against staffing
targets. Every step is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the jobs in :mod:`talentlens.plans` and
:mod:`talentlens.streaming` wire them to files and tables.
"""

__version__ = "0.1.0"
