"""tripyard: a PySpark warehouse for monthly taxi-trip files.

Raw monthly trip files are cleaned into a star schema (one fact table plus
calendar, clock, location and code dimensions), loaded month by month without
duplicating a month, and queried for demand, revenue, route, payment, vendor,
efficiency and data-quality answers. Everything is expressed with DataFrame
and Spark SQL operations so that the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
