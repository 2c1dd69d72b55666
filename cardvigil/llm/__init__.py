"""Build LLM training data from a web crawl: extract, filter, deduplicate, sanitise, mix and pack.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
