"""Text corpus preparation for model training. Nothing else in the library depends on this package.

- ``quality_votes`` and ``quality_rules`` assess document quality by labelled neighbours or rules.
- ``jaccard_join`` finds near duplicates.
- ``personal_data`` and ``licenses`` detect PII and license notice spans.
- ``main_text`` and ``url_filter`` process web pages.
- ``mixing`` and ``packing`` turn the corpus into training sequences.
- ``vector_search`` runs exact nearest-neighbour search over embeddings.
- ``queries`` applies each of these to a directory of tables.

Operators that add columns preserve the other input columns and overwrite any with the same name.
Invalid UTF-8 bytes are treated as replacement characters.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
