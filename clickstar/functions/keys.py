"""Content-hash surrogate keys of the agent dimensions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(family: Column | str, version: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text ``family`` + ``version``.

    There is no separator, so ``('A1', '2')`` and ``('A', '12')`` share a key;
    the warehouse has always keyed rows this way.  NULL in either part gives
    NULL (``concat`` propagates NULL, unlike ``concat_ws``).  The key needs no
    lookup or sequence, so every executor can compute it independently and a
    replayed batch gets the same keys.
    """
    f = F.col(family) if isinstance(family, str) else family
    v = F.col(version) if isinstance(version, str) else version
    return F.sha2(F.concat(f, v), 256)
