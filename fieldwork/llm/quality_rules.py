"""Document quality rules kept as a ledger of failure bits, with DataFrame functions only.

Every rule is evaluated once per text.  The ledger stores the measurements and
one bit per failed rule, so a policy (a versioned choice of rules) is a bitwise
test, and an ablation (what a policy would keep without one of its rules) is an
aggregate over the few distinct bit patterns, not over texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Failure conditions over the measurements; a rule's place in the list is its bit, so new rules go last.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STRICT = Policy("strict-1", tuple(name for name, _ in RULES))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text."""
    n = F.size(words)

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; each of them marks its place.
        def places(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
                             | F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(_let(marked, places), total))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, 1, n - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return F.when(n < 3, 0).otherwise(_let(windows, covered))


def quality_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``, one bit per rule that the text fails.

    Words are runs of anything but ASCII white space.  Null and empty texts
    measure 0 throughout and fail ``few_words``.  Columns of ``docs`` that bear a
    measurement's name are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    measured = docs.withColumns({
        "_words": _let(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))),
        "_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))),
        "n_symbols": F.size(F.split(text, f"[{SYMBOLS}]")) - 1,
    }).withColumns({
        "n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"), "n_repeat_words": F.col("_words.repeated"),
        "n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.n") - F.col("_lines.different"),
    }).drop("_words", "_lines").withColumns({m: F.col(m).cast("long") for m in MEASURES})
    failures = F.lit(0).cast("long")
    for bit, (_, condition) in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """(version, rule, failed, rejected_alone): what each rule of a policy rejects, and what only it rejects."""
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("pattern")).agg(F.count("*").alias("n"))
    names = [name for name, _ in RULES]
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in policy.rules))
    each = patterns.withColumn("r", F.explode(rules))
    hit = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
