"""ingestkit: Spark-native ingestion and enrichment of user-profile records.

Producers land JSON files of user records; each landed file is parsed,
enriched (birthdate normalised, ``createdAt`` stamped, ``lastLogin`` drawn)
and upserted into a users table keyed by the string ``id``.  Every step is
expressed with the DataFrame API so that Catalyst plans it and the work is
spread over the cluster.
"""

import sys

from pyspark import cloudpickle

# Executors receive the package's code with each task instead of importing it,
# so Python steps (``mapInPandas``) run wherever Spark schedules them without
# installing the package on every host.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema", "session"]
