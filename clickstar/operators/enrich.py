"""Label events with browser, operating system, domain label and country.

Labels depend only on the user agent and the page URL, so every operator here
is a per-row projection (plus a broadcast join against the small domain
catalog): no shuffle, and the same code runs on a table or a stream.  Reports
that need one label per distinct agent or host aggregate first and label the
far smaller distinct set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.functions.keys import surrogate_key
from clickstar.functions.urls import host_label_of, page_host_of
from clickstar.operators.lookup import bounded_broadcast
from clickstar.schema import AGENT_COLUMNS

_RULE = "_{kind}_rule"
_HOST = "_page_host"
_LABEL = "_host_label"
_CAT_TLD = "_catalog_tld"
_CAT_COUNTRY = "_catalog_country"


def classify(df: DataFrame, rules: AgentRules, kind: str, ua: str = "user_agent") -> DataFrame:
    """Add ``<kind>_family`` and ``<kind>_version`` from the ordered rules.

    The matching rule's index is computed once per row; family and version
    are read off it, so each rule's pattern is tried at most once per row.
    """
    rule = _RULE.format(kind=kind)
    return (
        df.withColumn(rule, rules.match_index(kind, ua))
        .withColumn(f"{kind}_family", rules.family(kind, rule))
        .withColumn(f"{kind}_version", rules.version(kind, rule, ua))
        .drop(rule)
    )


def classify_browser(df: DataFrame, rules: AgentRules, ua: str = "user_agent") -> DataFrame:
    return classify(df, rules, "browser", ua)


def classify_os(df: DataFrame, rules: AgentRules, ua: str = "user_agent") -> DataFrame:
    return classify(df, rules, "os", ua)


def enrich_user_agent(df: DataFrame, rules: AgentRules, ua: str = "user_agent") -> DataFrame:
    """Add browser and OS labels and their surrogate keys (six columns).

    A NULL agent makes all six NULL; the row is kept.
    """
    out = classify(classify(df, rules, "browser", ua), rules, "os", ua)
    return out.withColumns(
        {
            "browser_key": surrogate_key("browser_family", "browser_version"),
            "os_key": surrogate_key("os_family", "os_version"),
        }
    )


class DomainCatalog:
    """The domain catalog prepared for joins: one row per lower-case label.

    Its size is checked once, when it is prepared; a loader reuses the
    prepared catalog for every micro-batch.
    """

    def __init__(self, catalog: DataFrame):
        known = (
            catalog.select(F.lower("tld").alias(_CAT_TLD), F.col("country_name").alias(_CAT_COUNTRY))
            .where(F.col(_CAT_TLD).isNotNull())
            .dropDuplicates([_CAT_TLD])
        )
        self.lookup = bounded_broadcast(known)

    @classmethod
    def of(cls, catalog: "DataFrame | DomainCatalog") -> "DomainCatalog":
        return catalog if isinstance(catalog, DomainCatalog) else cls(catalog)


def label_hosts(df: DataFrame, catalog: "DataFrame | DomainCatalog", host: str, with_country: bool = True) -> DataFrame:
    """Add ``tld`` (and ``country_name``) for a column of page hosts.

    ``tld`` is the host's last label when the catalog knows it, ``''`` when it
    does not, NULL for a NULL host.  ``country_name`` is the catalog's name,
    NULL for generic labels such as com and eu.
    """
    with_label = df.withColumn(_LABEL, host_label_of(host))
    joined = with_label.join(DomainCatalog.of(catalog).lookup, F.col(_LABEL) == F.col(_CAT_TLD), "left")
    tld = F.when(F.col(host).isNull(), F.lit(None)).when(F.col(_CAT_TLD).isNotNull(), F.col(_LABEL)).otherwise(F.lit(""))
    out = joined.withColumn("tld", tld.cast("string"))
    if with_country:
        out = out.withColumn("country_name", F.col(_CAT_COUNTRY))
    return out.drop(_LABEL, _CAT_TLD, _CAT_COUNTRY)


def enrich_tld(df: DataFrame, catalog: DataFrame, url: str = "current_url", with_country: bool = False) -> DataFrame:
    """Add the page's domain label ``tld`` (``co.uk`` gives ``uk``)."""
    with_host = df.withColumn(_HOST, page_host_of(url))
    return label_hosts(with_host, catalog, _HOST, with_country).drop(_HOST)


def enrich_country(df: DataFrame, catalog: DataFrame, url: str = "current_url") -> DataFrame:
    """Add ``tld`` and the ``country_name`` the catalog gives for it."""
    return enrich_tld(df, catalog, url, with_country=True)


def enrich_events(decoded: DataFrame, rules: AgentRules, catalog: DataFrame) -> DataFrame:
    """Decoded events plus the six agent columns, ``tld`` and ``country_name``.

    The row count is unchanged: the catalog has one row per label and the
    join is a left join.
    """
    return enrich_country(enrich_user_agent(decoded, rules), catalog)


def agent_labels(decoded: DataFrame, rules: AgentRules) -> DataFrame:
    """One row per distinct user agent (NULL as one row) with its event count.

    Aggregating before classifying runs the rules once per agent instead of
    once per event; partial aggregation absorbs hot agents such as monitors.
    """
    counts = decoded.groupBy("user_agent").agg(F.count(F.lit(1)).alias("events"))
    labelled = enrich_user_agent(counts, rules)
    # Out of inline(), so that a filter on a label is not moved below the aggregate and run per event.
    return labelled.select("user_agent", "events", F.inline(F.array(F.struct(*AGENT_COLUMNS))))


def host_labels(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct page host (NULL URL gives a NULL host row)."""
    counts = decoded.groupBy(page_host_of("current_url").alias("host")).agg(F.count(F.lit(1)).alias("events"))
    return label_hosts(counts, catalog, "host").select("host", "tld", "country_name", "events")
