"""Credit-risk analytics on Spark: how much does repayment history add to default prediction?

``plans`` and ``streaming`` contain ready-to-run jobs. They are composed from ``sources`` (inputs
and outputs), ``operators`` (DataFrame transformations), ``models`` (training and scoring) and
``functions`` (SQL expressions), all of which can be used on their own.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
