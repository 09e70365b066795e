"""Weather-station time series on Spark: load two feeds, merge them, query and analyse them."""

import sys

from pyspark import cloudpickle

from stationlake.functions.units import TO_METRIC, Conversion, Mappings
from stationlake.jobs.extend import extend_stores
from stationlake.jobs.ingest import ingest_ghcnd, ingest_synoptic
from stationlake.sources.table import TableExistsError
from stationlake.store import Store

__all__ = [
    "TO_METRIC",
    "Conversion",
    "Mappings",
    "Store",
    "TableExistsError",
    "extend_stores",
    "ingest_ghcnd",
    "ingest_synoptic",
]

# Pickle the package's few UDFs by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
