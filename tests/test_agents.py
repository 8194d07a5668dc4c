"""Ordered agent rules, as DataFrame columns and as SQL functions."""

from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.functions.sql import register_sql_functions
from clickstar.operators.enrich import enrich_user_agent

# Made-up rules in the shape of the rule table: a fixed version, a captured
# version with '_' separators, a pattern without a group, and priorities out
# of order.
RULES = [
    (1, "browser", 20, r"Chrome/(\d+(?:[._]\d+){0,2})", "Chrome", None),
    (2, "browser", 10, r"Edg/(\d+(?:[._]\d+){0,2})", "Edge", None),
    (3, "browser", 30, r"Bot", "Some Bot", None),
    (4, "os", 10, r"Windows NT 10\.0", "Windows", "10"),
    (5, "os", 20, r"Mac OS X (\d+(?:[._]\d+){0,2})", "Mac OS X", None),
    (6, "os", 30, r"Linux", "Linux", ""),
]

AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64) Chrome/125.0.0.0 Safari/537.36 Edg/125.0.2535.67", "Edge", "125.0.2535", "Windows", "10"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Chrome/124.0.6367.91", "Chrome", "124.0.6367", "Mac OS X", "10.15.7"),
    ("SomeBot/1.0 (X11; Linux x86_64)", "Some Bot", "", "Linux", ""),
    ("xyz", "Other", "", "Other", ""),
    ("", "Other", "", "Other", ""),
    (" chrome/1.0", "Other", "", "Other", ""),
    (None, None, None, None, None),
]


def rules_table(spark):
    return spark.createDataFrame(RULES, "rule_id long, kind string, priority int, pattern string, family string, version string")


def test_first_matching_rule_by_priority(spark):
    rules = AgentRules.from_table(rules_table(spark))
    df = spark.createDataFrame([(i, a[0]) for i, a in enumerate(AGENTS)], "i int, user_agent string")
    got = {r["i"]: r for r in enrich_user_agent(df, rules).collect()}
    for i, (ua, bf, bv, of, ov) in enumerate(AGENTS):
        r = got[i]
        assert (r["browser_family"], r["browser_version"], r["os_family"], r["os_version"]) == (bf, bv, of, ov), ua
        if ua is None:
            assert r["browser_key"] is None and r["os_key"] is None
        else:
            assert len(r["browser_key"]) == 64


def test_sql_function_equals_dataframe_columns(spark):
    rules = AgentRules.from_table(rules_table(spark))
    catalog = spark.createDataFrame([("de", "Germany"), ("com", None)], "tld string, country_name string")
    register_sql_functions(spark, rules, catalog)
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "user_agent string")
    via_sql = df.select("user_agent", F.expr("parse_user_agent(user_agent)").alias("info")).select("user_agent", "info.*")
    via_columns = enrich_user_agent(df, rules)
    cols = ["user_agent", "browser_family", "browser_version", "os_family", "os_version", "browser_key", "os_key"]
    assert sorted(map(tuple, via_sql.select(*cols).collect()), key=str) == sorted(map(tuple, via_columns.select(*cols).collect()), key=str)
    tld = spark.sql("SELECT get_tld('https://Shop.Example.DE/x') AS a, get_tld(NULL) AS b, get_tld('http://localhost/') AS c").first()
    assert tuple(tld["a"]) == ("de", "Germany")
    assert tuple(tld["b"]) == (None, None)
    assert tuple(tld["c"]) == ("", None)


def test_agent_classification_plans_without_python(spark):
    rules = AgentRules.from_table(rules_table(spark))
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "user_agent string")
    plan = enrich_user_agent(df, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
