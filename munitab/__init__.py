"""munitab: municipal statistics from landed web pages and files, on Spark.

Turns archived crime-portal responses, downloaded waste CSV files, open-data
portal pages and a municipal indicator panel into tidy, typed commune x time
tables.  Every operator is a ``DataFrame -> DataFrame`` function or a
``Column`` expression; the jobs in ``munitab.plans`` compose them.
"""

import sys

from pyspark import cloudpickle

# Per-row helpers (HTML, CSV and Unicode readers) run inside Python workers.
# Shipping this package's functions by value lets them run there even when
# the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
