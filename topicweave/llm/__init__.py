"""Training corpus preparation: filtering, deduplication, mixing and archiving.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. This does not apply to
# broadcast variables, which therefore must not contain any of its classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
