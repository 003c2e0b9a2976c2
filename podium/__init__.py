"""podium: load, validate and analyse multi-sport competition workbooks on Spark.

The library turns the raw sheets of competition workbooks (athletes, events,
entries and results) into normalised tables, checks keys, domains, foreign keys
and eligibility rules as set-based DataFrame jobs, and answers the analytical
questions of a games: athlete ages, team sizes, medal tables and more.

Every job is a function from DataFrames (or a data folder) to a lazy DataFrame,
so Catalyst plans the whole chain and the work runs partitioned on the cluster.
"""

__version__ = "0.1.0"
