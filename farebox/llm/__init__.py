"""Text operators that turn a corpus of documents into training data.

Every operator takes DataFrames and the names of the columns it reads;
``queries`` applies them to a folder of tables. Functions that run in Python
workers are shipped with the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
