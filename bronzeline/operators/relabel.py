"""Naming of JMX samples by ordered rules, as the Prometheus JMX exporter applies its rule files.

A sample's path is ``domain<key=value, ...><>attribute``.  The first rule whose
pattern is found in ``path: value`` names the sample; its name and labels may
refer to the pattern's groups as ``$n``.  Samples that no rule names are left
out.  Patterns are Java regular expressions, which Spark's functions use too,
so everything runs without Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEAN = r"^([^<]*)<([^>]*)>"


@dataclass(frozen=True)
class Rule:
    pattern: str
    name: str
    labels: Mapping[str, str] = field(default_factory=dict)
    value: float | None = None  # instead of the sample's own

    @property
    def domain(self) -> str:
        """What every path that the rule matches starts with, as far as the pattern says it literally."""
        return re.match(r"[\w.]*", self.pattern)[0].split(".")[0]


@dataclass(frozen=True)
class RuleSet:
    """The rules of one kind of process.

    ``allowed`` and ``denied`` are object names ``domain:key=value,...`` with
    ``*`` for any text; a last ``,*`` admits further keys.  Without allowed
    names every bean is.
    """

    rules: Sequence[Rule]
    allowed: Sequence[str] = ()
    denied: Sequence[str] = ()
    lower_names: bool = True
    lower_labels: bool = True


def _glob(text: str) -> str:
    return "".join(".*" if part == "*" else re.escape(part) for part in re.split(r"(\*)", text) if part)


def _bean_is(object_name: str) -> Column:
    """Whether a bean has the object name; the order of its keys doesn't matter."""
    domain, _, keys = object_name.partition(":")
    wanted = keys.split(",")
    further = "*" in wanted
    wanted = [f"^{_glob(key)}$" for key in wanted if key != "*"]

    def held(pattern: str) -> Column:
        return F.exists("_keys", lambda key: key.rlike(pattern))

    count = F.lit(True) if further else F.size("_keys") == len(wanted)
    return reduce(and_, map(held, wanted), F.col("_domain").rlike(f"^{_glob(domain)}$") & count)


def _text(value: str) -> str:
    """``value`` as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _filled(template: str, pattern: str) -> str:
    """SQL for ``template`` with the groups that ``pattern`` finds in the sample."""
    parts = [f"regexp_extract(_told, {_text(pattern)}, {part[1:]})" if part.startswith("$") else _text(part)
             for part in re.split(r"(\$\d+)", template) if part]
    return f"concat({', '.join(parts)})"


def _named(rule: Rule) -> str:
    """SQL for the name, labels and value that ``rule`` gives a sample."""
    pairs = [f"struct({_filled(name, rule.pattern)} AS key, {_filled(value, rule.pattern)} AS value)" for name, value in rule.labels.items()]
    value = "value" if rule.value is None else f"double({rule.value})"
    return (f"struct({_filled(rule.name, rule.pattern)} AS metric, "
            f"cast(array({', '.join(pairs)}) AS array<struct<key: string, value: string>>) AS pairs, {value} AS value)")


def _safe(name: Column, lower: bool) -> Column:
    """``name`` with one underscore for each run of characters that names can't have."""
    name = F.regexp_replace(name, r"[^a-zA-Z0-9:]+", "_")
    return F.lower(name) if lower else name


def _labels(pairs: Column, lower: bool) -> Column:
    """Labels without empty names and values; of two with one name, the last counts."""
    safe = F.transform(pairs, lambda p: F.struct(_safe(p["key"], lower).alias("key"), p["value"].alias("value")))
    return F.aggregate(F.filter(safe, lambda p: (p["key"] != "") & (p["value"] != "")), F.create_map().cast("map<string, string>"),
                       lambda seen, p: F.map_concat(F.map_filter(seen, lambda k, _: k != p["key"]), F.map_from_entries(F.array(p))))


def relabel(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """(ts, instance, metric, labels, value) of the samples in ``lines`` (ts, instance, path, value) that ``rules`` name."""
    told = F.concat(F.col("path"), F.lit(": "), F.col("value").cast("string"))
    keys = F.split(F.regexp_extract("path", _BEAN, 2), ", *")
    beans = lines.where(F.col("path").rlike(_BEAN)).select(
        "ts", "instance", "value", told.alias("_told"), F.regexp_extract("path", _BEAN, 1).alias("_domain"), keys.alias("_keys"))
    if rules.allowed:
        beans = beans.where(reduce(or_, map(_bean_is, rules.allowed)))
    if rules.denied:
        beans = beans.where(~reduce(or_, map(_bean_is, rules.denied)))
    # Neighbouring rules of one domain are tried together: a sample of another domain skips them all.
    # As SQL text the many expressions are built in one step.
    first, named = [], []
    for domain, group in groupby(enumerate(rules.rules), lambda r: r[1].domain):
        tried = " ".join(f"WHEN _told RLIKE {_text(rule.pattern)} THEN {number}" for number, rule in group)
        first.append(f"CASE WHEN startswith(_domain, {_text(domain)}) THEN CASE {tried} END END")
    for number, rule in enumerate(rules.rules):
        named.append(f"WHEN {number} THEN {_named(rule)}")
    beans = beans.withColumn("_rule", F.expr(f"coalesce({', '.join(first)})")).where("_rule is not null")
    found = beans.select("ts", "instance", F.expr(f"CASE _rule {' '.join(named)} END").alias("named")).select("ts", "instance", "named.*")
    return found.select("ts", "instance", _safe(F.col("metric"), rules.lower_names).alias("metric"),
                        _labels(F.col("pairs"), rules.lower_labels).alias("labels"), "value")


def relabel_processes(lines: DataFrame, kinds: Mapping[str, RuleSet]) -> DataFrame:
    """`relabel` of ``lines`` that also name the ``process`` they come from, each by the rules of its kind."""
    return reduce(DataFrame.unionByName, [relabel(lines.where(F.col("process") == kind), rules) for kind, rules in kinds.items()])
