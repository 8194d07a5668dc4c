"""Host and last domain label of a shop page URL.

Only the last label of the public suffix matters for the country (``co.uk``
gives ``uk``), so no suffix list is needed: the host's last label is checked
against the catalog of known labels.  URLs arrive upper-cased, with ports,
credentials, missing schemes, trailing dots and very long tracking queries, so
the host is taken with one anchored regular expression rather than a strict
URL parser (which rejects spaces or a missing scheme).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional "scheme://" or bare "//", optional "user:pass@" up to the last '@'
# before the path, then the host up to '/', '?', '#' or ':'.
_HOST = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)"
_OUTER_SPACE = r"^\s+|\s+$"


def page_host_of(url: Column | str) -> Column:
    """Lower-cased host of ``url`` without trailing dots; NULL for NULL."""
    col = F.col(url) if isinstance(url, str) else url
    cleaned = F.lower(F.regexp_replace(col, _OUTER_SPACE, ""))
    host = F.regexp_extract(cleaned, _HOST, 1)
    return F.regexp_replace(host, r"\.+$", "")


def host_label_of(host: Column | str) -> Column:
    """Text after the host's last dot (the whole host when it has none)."""
    col = F.col(host) if isinstance(host, str) else host
    return F.substring_index(col, ".", -1)
