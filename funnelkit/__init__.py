"""funnelkit: A/B-test funnel analytics for an upsell screen, as Spark DataFrame operators.

Given an experiment's settings and its tables of assignments, accounts, click events, sales and
support contacts, funnelkit builds the cohort, matches each user's views and clicks to their
variant, attributes actual and projected revenue, and reports conversion and contact rates by
segment, plus audits, daily trends, statistical tests, ingestion and streaming jobs around it.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions (pandas UDF bodies, mapInPandas steps) to Python workers by
# value, so executors need no installed copy of funnelkit.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from funnelkit.spec import UPSELL_SCREEN_TEST, ExperimentConfig, ExperimentSpec, load_config

__all__ = ["UPSELL_SCREEN_TEST", "ExperimentConfig", "ExperimentSpec", "load_config"]
