"""claimlake: Spark jobs for health-plan claim-expense filings.

The library turns raw regulatory filings (quarterly accounting statements,
the operator registry, the open-data portal's listing pages and archives, and
the search service's request log) into quarterly totals, per-operator
statistics, reports and paged searches.  Every job is a DataFrame plan:
column functions live in ``claimlake.functions``, readers in
``claimlake.sources``, table-to-table operators in ``claimlake.operators``,
multi-step jobs with side effects (stage files, published tables) in
``claimlake.plans`` and incremental jobs in ``claimlake.streaming``.
``claimlake.queries`` exposes one entry point per job, taking a session and a
folder of input tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDFs, mapInPandas bodies) to the
# executors by value, so Python workers do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
