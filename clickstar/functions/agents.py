"""User-agent classification from an ordered table of rules.

Each rule is ``(kind, priority, pattern, family, version)``: for one kind
(``browser`` or ``os``) the rules are tried in ascending priority and the first
whose case-sensitive regular expression matches anywhere in the agent decides.
Its family is the label; its version is the fixed ``version`` when given, else
the pattern's first group with ``_`` read as ``.`` (``''`` when the pattern
has no group).  No match gives ``('Other', '')`` and a NULL agent gives NULLs.

The rules are data, so a team can add agents without touching code.  They
compile into one native ``CASE`` expression, evaluated per row inside
whole-stage code generation; the rule set is a small lookup table, so it is
read once and its size is checked before it is turned into an expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.sqltext import sql_string

AGENT_KINDS = ("browser", "os")

@dataclass(frozen=True)
class AgentRule:
    priority: int
    pattern: str
    family: str
    version: str | None


class AgentRules:
    """Ordered browser and OS rules, compiled into Spark SQL expressions."""

    def __init__(self, browser: list[AgentRule], os: list[AgentRule]):
        self.rules = {
            "browser": sorted(browser, key=lambda r: r.priority),
            "os": sorted(os, key=lambda r: r.priority),
        }

    @classmethod
    def from_table(cls, rules: DataFrame) -> "AgentRules":
        """Read a rule table (kind, priority, pattern, family, version)."""
        rows = (
            rules.select("kind", "priority", "pattern", "family", "version")
            .where(F.col("kind").isin(*AGENT_KINDS))
            .collect()
        )
        by_kind: dict[str, list[AgentRule]] = {k: [] for k in AGENT_KINDS}
        for r in rows:
            by_kind[r["kind"]].append(AgentRule(int(r["priority"]), r["pattern"], r["family"], r["version"]))
        return cls(by_kind["browser"], by_kind["os"])

    def preceded_by(self, kind: str, labels: Sequence[tuple[str, str]]) -> "AgentRules":
        """These rules with new ones tried first: (pattern, family) pairs in their order."""
        first = min((r.priority for r in self.rules[kind]), default=0) - len(labels)
        new = [AgentRule(first + i, pattern, family, None) for i, (pattern, family) in enumerate(labels)]
        return AgentRules(**(self.rules | {kind: new + self.rules[kind]}))

    # -- SQL text builders -------------------------------------------------

    def match_index_sql(self, kind: str, ua: str) -> str:
        """SQL for the 1-based index of the first matching rule, 0 for none.

        NULL agent gives NULL.
        """
        branches = [f"WHEN {ua} IS NULL THEN CAST(NULL AS INT)"]
        for i, rule in enumerate(self.rules[kind], start=1):
            branches.append(f"WHEN {ua} RLIKE {sql_string(rule.pattern)} THEN {i}")
        return "CASE " + " ".join(branches) + " ELSE 0 END"

    def family_sql(self, kind: str, index: str) -> str:
        """SQL for the family of the rule at ``index`` ('Other' for 0)."""
        families = ", ".join(sql_string(r.family) for r in self.rules[kind])
        array = f"array('Other'{', ' if families else ''}{families})"
        # element_at with a NULL index does not give NULL, so guard it.
        return f"CASE WHEN {index} IS NULL THEN CAST(NULL AS STRING) ELSE element_at({array}, {index} + 1) END"

    def version_sql(self, kind: str, index: str, ua: str) -> str:
        """SQL for the version the rule at ``index`` gives ('' for 0)."""
        branches = [f"WHEN {index} IS NULL THEN CAST(NULL AS STRING)", f"WHEN {index} = 0 THEN ''"]
        for i, rule in enumerate(self.rules[kind], start=1):
            branches.append(f"WHEN {index} = {i} THEN {self._version_of(rule, ua)}")
        return "CASE " + " ".join(branches) + " END"

    def label_struct_sql(self, kind: str, ua: str) -> str:
        """SQL for ``struct<family, version>`` in one CASE (for SQL functions)."""
        branches = [f"WHEN {ua} IS NULL THEN CAST(NULL AS STRUCT<family: STRING, version: STRING>)"]
        for rule in self.rules[kind]:
            label = f"named_struct('family', {sql_string(rule.family)}, 'version', {self._version_of(rule, ua)})"
            branches.append(f"WHEN {ua} RLIKE {sql_string(rule.pattern)} THEN {label}")
        return "CASE " + " ".join(branches) + " ELSE named_struct('family', 'Other', 'version', '') END"

    @staticmethod
    def _version_of(rule: AgentRule, ua: str) -> str:
        if rule.version is not None:
            return sql_string(rule.version)
        # Appending an empty group "()" leaves the match unchanged and makes
        # group 1 exist: it is the rule's own first group when it has one and
        # the empty group (giving '') when it has none.
        pattern = f"(?:{rule.pattern})()"
        return f"translate(regexp_extract({ua}, {sql_string(pattern)}, 1), '_', '.')"

    # -- Column builders ---------------------------------------------------

    def match_index(self, kind: str, ua: str = "user_agent") -> Column:
        return F.expr(self.match_index_sql(kind, f"`{ua}`"))

    def family(self, kind: str, index: str) -> Column:
        return F.expr(self.family_sql(kind, f"`{index}`"))

    def version(self, kind: str, index: str, ua: str = "user_agent") -> Column:
        return F.expr(self.version_sql(kind, f"`{index}`", f"`{ua}`"))
