"""Corpus preprocessing for language-model training: filtering, deduplication, redaction, formatting and encoding.

Document tables have `doc_id` and `text` columns. Unless an operator states otherwise, null text is treated as empty,
IDs may be null or duplicated, empty input produces empty output, and other columns are never read.
"""

from pyspark import cloudpickle

import plantcast

# Serialize the package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(plantcast)
