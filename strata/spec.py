"""Table specifications: schema, key, change order, tracked columns and rules.

A :class:`TableSpec` describes one source table of the change feed. Specs are
normally loaded from two small configuration tables:

* a registry with one row per table (name, bus topic, payload schema as a DDL
  string, key columns, order columns, tracked columns, whether it keeps
  history), and
* a rule table with one row per named quality rule (table, rule name,
  position, SQL predicate that is true when a row passes).

Both are configuration, a handful of rows, so they are collected to the
driver once and turned into column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Rule:
    """A named row predicate; ``predicate`` is Spark SQL, true means pass."""

    name: str
    predicate: str
    position: int = 0


@dataclass(frozen=True)
class TableSpec:
    """Everything the pipeline needs to know about one source table."""

    name: str
    topic: str
    payload_ddl: str
    key_columns: tuple[str, ...] = ("id",)
    order_columns: tuple[str, ...] = ("ts_ms", "lsn")
    tracked_columns: tuple[str, ...] = ()
    keeps_history: bool = False
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.payload_ddl)

    @property
    def payload_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_rules(self, rules) -> "TableSpec":
        ordered = tuple(sorted(rules, key=lambda r: r.position))
        return TableSpec(self.name, self.topic, self.payload_ddl, self.key_columns,
                         self.order_columns, self.tracked_columns, self.keeps_history, ordered)

    def with_tracked(self, tracked) -> "TableSpec":
        return TableSpec(self.name, self.topic, self.payload_ddl, self.key_columns,
                         self.order_columns, tuple(tracked), self.keeps_history, self.rules)


class Registry(dict):
    """Ordered mapping of table name to :class:`TableSpec`.

    Iteration order is the registry's declaration order; the quality gate
    uses it to break ties.
    """

    @property
    def topics(self) -> list[str]:
        return [s.topic for s in self.values()]

    def topic_pattern(self) -> str:
        """Regular expression that matches exactly the registered topics."""
        return "^(" + "|".join(re.escape(t) for t in self.topics) + ")$"


def load_registry(registry: DataFrame, rules: DataFrame | None = None) -> Registry:
    """Build specs from a registry table and an optional rule table.

    Registry order is the row order of the registry table as stored; it is a
    handful of configuration rows, read once.
    """
    rows = registry.collect()
    rule_rows = rules.collect() if rules is not None else []
    by_table: dict[str, list[Rule]] = {}
    seen = set()
    for r in rule_rows:
        k = (r["table_name"], r["rule_name"])
        if k in seen:  # the rule table may hold repeated copies of a rule
            continue
        seen.add(k)
        by_table.setdefault(r["table_name"], []).append(
            Rule(r["rule_name"], r["predicate"], int(r["position"])))
    out = Registry()
    for r in rows:
        spec = TableSpec(
            name=r["table_name"],
            topic=r["topic"],
            payload_ddl=r["payload_schema"],
            key_columns=tuple(r["key_columns"]),
            order_columns=tuple(r["order_columns"]),
            tracked_columns=tuple(r["tracked_columns"] or ()),
            keeps_history=bool(r["keeps_history"]),
        )
        out[spec.name] = spec.with_rules(by_table.get(spec.name, []))
    return out


def read_registry(spark: SparkSession, registry_path: str, rules_path: str | None = None) -> Registry:
    """Load specs from the parquet registry and rule tables at the given paths."""
    reg = spark.read.parquet(registry_path)
    rules = spark.read.parquet(rules_path) if rules_path else None
    return load_registry(reg, rules)


def rule_column(rule: Rule):
    """The rule's predicate as a column; see :func:`whole_value_regex`."""
    return F.expr(whole_value_regex(rule.predicate))


# A pattern behind an operator or as the last argument of a function, in either kind of quotes, raw or not.
_PATTERN_END = re.compile(
    r"""(?P<use>\b(?:RLIKE|REGEXP|REGEXP_LIKE)\s+|\b(?:RLIKE|REGEXP|REGEXP_LIKE)\s*\([^'"]*,\s*)"""
    r"""(?P<raw>r?)(?P<quote>['"])(?P<body>(?:(?!(?P=quote))[^\\]|\\.)*?)(?<!\\)\$(?P=quote)""", re.IGNORECASE)


def whole_value_regex(predicate: str) -> str:
    """Make a pattern's closing ``$`` anchor mean the end of the value.

    Java regular expressions let ``$`` match just before a final line break,
    so ``'a@b.com\\n'`` would pass ``^...$``. Rules state what a whole value
    must look like, so the closing anchor is rewritten to ``\\z`` (end of
    input); a value with a trailing newline then fails, as in SQL engines
    with RE2 or POSIX semantics.
    """
    def end(m: re.Match) -> str:
        return f"{m['use']}{m['raw']}{m['quote']}{m['body']}{chr(92) if m['raw'] else chr(92) * 2}z{m['quote']}"

    return _PATTERN_END.sub(end, predicate)
