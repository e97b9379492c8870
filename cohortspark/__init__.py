"""cohortspark: observational cohort analytics on Spark DataFrames.

Subpackages: ``sources`` (declared schemas, loaders, file sinks), ``functions`` (column
expressions for codes, dates and distribution tails), ``operators`` (cohort, feature, quality,
statistics and model operators, all DataFrame → DataFrame), ``plans`` (the named study and
analysis jobs, each taking a session and a release folder).
"""

__version__ = "0.1.0"
