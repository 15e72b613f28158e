"""Secret scans with a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that any match must
contain. The index posts, for each of these trigrams, the texts that hold it; the
postings of a text decide which rules can match it, and only those patterns are run
on it. A rule without mandatory trigrams, such as a long hexadecimal run, is run on
every text.

Texts are posted under their hash, so equal texts share their postings and repeated or
missing ids do no harm; two texts with the same hash only cost a needless pattern
run. Everything is made of column expressions and joins.

Defined cases: a null or empty text has no secret; repeated documents are scanned row
by row; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.session import stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are kept where ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # The same matches as runs of any length that are kept from 32 characters on.
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
RULES = (
    *BASE_RULES,
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Strings that a part of a pattern may stand for, before its trigrams are taken one part at a time.
_MOST_STRINGS = 64

Query = tuple  # ("all", parts), ("any", parts) or ("has", trigram)
ALWAYS: Query = ("all", ())


def _all(parts: list[Query]) -> Query:
    parts = [p for p in dict.fromkeys(parts) if p != ALWAYS]
    return parts[0] if len(parts) == 1 else ("all", tuple(parts))


def _any(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return ALWAYS if ALWAYS in parts else parts[0] if len(parts) == 1 else ("any", tuple(parts))


def _of_strings(strings: set[str]) -> Query:
    """What a text must hold if it holds one of ``strings``."""
    return _any([_all([("has", s[i : i + 3]) for i in range(len(s) - 2)]) for s in sorted(strings)])


def _parts(nodes) -> tuple[set[str] | None, Query]:
    """For a parsed pattern: all strings it stands for, if they are few, and what any match must hold."""
    strings, queries, whole = {""}, [], True
    for operation, value in nodes:
        name, own, query = str(operation), None, ALWAYS
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, query = _parts(value[-1])
        elif name == "BRANCH":
            found = [_parts(branch) for branch in value[1]]
            own = set().union(*(s for s, _ in found)) if all(s is not None for s, _ in found) else None
            query = _any([_of_strings(s) if s is not None else q for s, q in found])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            inside, query = _parts(inner)
            if inside is not None and most == 1:
                own = inside | {""} if least == 0 else inside
            elif inside is not None and least:
                query = _of_strings(inside)
            query = query if least else ALWAYS
        if own is not None and len(own) * len(strings) <= _MOST_STRINGS:
            strings = {a + b for a, b in product(strings, own)}
            continue
        queries += [_of_strings(strings), _of_strings(own) if own is not None else query]
        strings, whole = {""}, False
    return (strings, _of_strings(strings)) if whole else (None, _all([*queries, _of_strings(strings)]))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of ``pattern`` must contain."""
    return _parts(re._parser.parse(pattern))[1]


def query_trigrams(query: Query) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*map(query_trigrams, query[1]))


def _holds(query: Query, trigrams: Column) -> Column:
    if query[0] == "has":
        return F.array_contains(trigrams, query[1])
    return reduce(Column.__and__ if query[0] == "all" else Column.__or__, (_holds(q, trigrams) for q in query[1]))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> DataFrame:
    """One row per text hash that satisfies the query of a rule: ``text_hash`` and the ``kinds`` to run."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) != ALWAYS}
    trigrams = sorted(set().union(*map(query_trigrams, queries.values())))
    lowered = docs.select(F.xxhash64(text_col).alias("text_hash"), F.lower(text_col).alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), t) for t in trigrams)))
    postings = lowered.select("text_hash", F.explode(held).alias("trigram"))
    texts = postings.groupBy("text_hash").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*(F.when(_holds(q, F.col("trigrams")), kind) for kind, q in queries.items())))
    return texts.select("text_hash", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column) -> Column:
    """The sums of the first one, two, ... of an array of integers.

    Every addition copies the sums so far, so they are made in blocks of about the square
    root of the array's length."""

    def added(block: Column, before: Column) -> Column:
        return F.aggregate(
            block, F.struct(before.alias("last"), F.array().cast("array<int>").alias("sums")),
            lambda s, v: F.struct((s["last"] + v).alias("last"), F.concat(s["sums"], F.array(s["last"] + v)).alias("sums")),
            lambda s: s["sums"],
        )

    def blocks(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v) + F.lit(1))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(v), width), lambda at: F.slice(v, at + 1, width))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, v: total + v))
        return _with(added(totals, F.lit(0)), lambda ends: F.flatten(F.transform(
            parts, lambda part, n: added(part, F.when(n > 0, F.get(ends, n - 1)).otherwise(0)))))

    return _with(_with(values, blocks), joined)


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """The matches of a rule as structs (start, number, kind, end), in code points, end exclusive."""
    between, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    steps = F.zip_with(
        F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("match"), measured.alias("value")),
        lambda gap, m: F.struct((F.length(gap) + F.length(m["match"])).alias("step"), F.length(m["match"]).alias("length"), F.length(m["value"]).alias("measured")),
    )
    placed = _with(steps, lambda found: F.zip_with(running_sums(found["step"]), found, lambda end, m: F.struct(
        (end - m["length"]).alias("start"), F.lit(number).alias("number"), F.lit(rule.kind).alias("kind"), end.alias("end"), m["measured"].alias("measured"))))
    return F.transform(
        F.filter(placed, lambda s: s["measured"] >= rule.least),
        lambda s: F.struct(s["start"], s["number"], s["kind"], s["end"]),
    )


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans``, all secrets as structs (start, number, kind, end) by start and rule."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    # Staged, so that the join deals both sides anew and a text with very many copies can be split.
    marked = texts.join(stage(candidates(docs, rules, text_col)), F.col("hash") == F.col("text_hash"), "left")
    none = F.array().cast("array<struct<start:int,number:int,kind:string,end:int>>")

    def spans(number: int, rule: Rule) -> Column:
        scanned_fully = trigram_query(rule.pattern) == ALWAYS
        wanted = F.col("text").rlike(rule.pattern) if scanned_fully else F.array_contains("kinds", rule.kind)
        return F.when(wanted, rule_spans(F.col("text"), rule, number)).otherwise(none)

    found = F.array_sort(F.flatten(F.array(*(spans(n, r) for n, r in enumerate(rules)))))
    return marked.select(F.col("id").alias(id_col), found.alias("spans"))
