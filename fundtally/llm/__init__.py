"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with a long `doc_id` and a string `text`; embedding and conversation
operators document their own input columns. Unless stated otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- every input row gets a result, including duplicate rows and rows with a null id;
- rows are ordered by id, nulls last, with ties broken by a hash of the text;
- other columns are never read, regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema;
- each text is processed whole, so a task needs memory for several times the size of the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
