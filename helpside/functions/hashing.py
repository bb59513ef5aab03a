"""Row hashes for comparing rows without shuffling their contents."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Iterable[Column | str]) -> Column:
    """Return a null-aware 64-bit hash of ``columns``.

    Spark's hash skips nulls, so rows differing only in the position of a null would collide.
    """
    columns = list(columns)
    return xxhash64(*columns, *map(isnull, columns))
