"""caudal: water billing and service cutoff analytics on Spark.

Raw bill and cutoff feeds flow through Bronze (raw text), Silver (cleaned
and typed) and Gold (bills paired with cutoffs) layers; reports, data
quality checks, customer analytics, a relational model and streaming jobs
read those layers.  Everything is a lazy DataFrame plan; I/O stays at the
edges in ``caudal.sources`` and ``caudal.jobs``.
"""

__version__ = "0.1.0"
