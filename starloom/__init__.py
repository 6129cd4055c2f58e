"""starloom: dimensional modelling on Spark.

Loads typed transactional tables, builds deduplicated dimensions with stable
surrogate keys, assembles fact tables from them, checks the result with
data-quality rules, profiles its measures and publishes the star schema as
Parquet.  Every step is a DataFrame -> DataFrame function, so Catalyst plans
the whole job; only sinks, the quality gate and the pipeline run actions.

The retail sales model in :mod:`starloom.plans.retail` is the worked example.
"""

__version__ = "0.1.0"
