"""regstats: Spark jobs over an archive of pension-fund statistics.

The archive holds landed HTTP responses (HTML tables, ZIPs, exports), workbook
cells, a listing of stored files and download requests. The jobs here decode,
parse, type, reshape, compound and audit that archive as DataFrame plans, so the
same code runs on one laptop core or a large cluster.
"""

import sys

from pyspark import cloudpickle

__all__ = ["queries"]

# Functions that run on executors carry this package with them, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
