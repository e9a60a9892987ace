"""tessera: batch and streaming analytics jobs on Spark DataFrames.

The library answers questions about auction bids, police incident reports,
address lookups, flight schedules (as a route graph and as a delay
classifier) and movie ratings (reports and an ALS recommender). Every job
takes a SparkSession plus the folder holding the input tables and returns a
DataFrame; nothing is collected to the Spark driver except a handful of scalars
that steer loops and model set-up.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
