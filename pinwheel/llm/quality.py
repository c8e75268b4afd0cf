"""Quality rules learned from labelled documents, as one ordered Spark expression.

Documents are described by counts of words, symbols, capitals and repetition.
Fixed base limits drop texts that are too short or repeat themselves. For the
others a decision list is learned by sequential covering: a rule is grown
condition by condition towards documents labelled bad, pruned on labels it
didn't see, and kept only if it hardly ever meets a good document; what it
covers is set aside before the next one. A document that no rule meets is kept.

Spark reduces all labelled documents to a table of cells, one for each
combination of steps that the measures fall into. It has at most
2 * (len(SHARES) + 1) ** len(MEASURES) rows however many labels there are, and
the rules are searched in it on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: Compared with thresholds at these shares of the good documents.
SHARES = (0.002, 0.02, 0.2, 0.8, 0.98, 0.998)
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines_per_line": "n_dup_lines / n_lines",
    "repeated_words_share": "n_repeat_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "distinct_words_share": "n_distinct_words / n_words",
    "characters_per_word": "word_chars / n_words",
}
MAX_CONDITIONS = 3
MIN_PRECISION = 0.98
MIN_COVERED = 5

_SPACE = r" \t\n\u000B\u000C\r"

# The lambdas over one-element arrays name a value, so that it is computed once.
_REPEATED = f"""
    transform(array(if(size(words) < {REPEAT_WINDOW}, array(), transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}), i -> xxhash64(slice(words, i, {REPEAT_WINDOW}))))), hashes ->
        if(size(array_distinct(hashes)) = size(hashes), 0L,
            transform(array(array_sort(transform(hashes, (h, i) -> struct(h, i)))), found ->
                aggregate(
                    array_sort(transform(filter(found, (x, k) -> coalesce(x.h = get(found, k - 1).h, false) or coalesce(x.h = get(found, k + 1).h, false)), x -> x.i)),
                    struct(0L as words, {-REPEAT_WINDOW} as last),
                    (a, i) -> struct(a.words + least({REPEAT_WINDOW}, i - a.last) as words, i as last),
                    a -> a.words))[0]))[0]"""
_WORDS = f"""
    transform(array(filter(split(translate(text, '{_SPACE}', '      '), ' '), word -> word != '')), words ->
        struct(size(words) as n_words, size(array_distinct(words)) as n_distinct_words, {_REPEATED} as n_repeat_words))[0]"""
_LINES = f"""
    transform(array(filter(split(text, '\\n'), line -> translate(line, '{_SPACE}', '') != '')), lines ->
        struct(size(lines) as n_lines, size(lines) - size(array_distinct(lines)) as n_dup_lines))[0]"""


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.measure) > self.limit if self.above else F.col(self.measure) <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def describe(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, its counts, and the measures that rules compare (NULL without words)."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = text.select(
        "doc_id",
        F.expr(_WORDS).alias("w"),
        F.expr(_LINES).alias("l"),
        F.expr(f"length(translate(text, '{_SPACE}', ''))").cast("long").alias("word_chars"),
        F.expr("length(text) - length(translate(text, '#*$%&|<>', ''))").cast("long").alias("n_symbols"),
        F.expr(r"length(text) - length(regexp_replace(text, '\\p{Lu}+', ''))").cast("long").alias("n_capitals"),
    )
    names = {"n_words": "w", "n_distinct_words": "w", "n_repeat_words": "w", "n_lines": "l", "n_dup_lines": "l"}
    return counted.select("doc_id", "word_chars", "n_symbols", "n_capitals", *(F.col(f"{group}.{name}").cast("long").alias(name) for name, group in names.items()))


def with_measures(described: DataFrame) -> DataFrame:
    return described.withColumns({name: F.expr(f"if(n_words > 0, {sql}, null)") for name, sql in MEASURES.items()})


def base_failed() -> Column:
    """Too few words, or too many in windows that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


Cell = tuple[tuple[int, ...], bool, int, int]  # the step of each measure, whether it's for pruning, bad and good documents


def _counts(cells: list[Cell], for_pruning: bool) -> tuple[int, int]:
    return sum(c[2] for c in cells if c[1] == for_pruning), sum(c[3] for c in cells if c[1] == for_pruning)


def _meets(cell: Cell, test: tuple[int, bool, int]) -> bool:
    measure, above, step = test
    return (cell[0][measure] > step) == above


def _grow(cells: list[Cell], steps: list[int]) -> list[tuple[int, bool, int]]:
    """Tests that raise the share of bad documents most, weighted by how many stay (FOIL's gain)."""
    rule: list[tuple[int, bool, int]] = []
    while len(rule) < MAX_CONDITIONS:
        bad, good = _counts(cells, False)
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for measure, n in enumerate(steps):
            tally = [[0, 0] for _ in range(n + 1)]
            for at, pruning, b, g in cells:
                if not pruning:
                    tally[at[measure]][0] += b
                    tally[at[measure]][1] += g
            for step, (b, g) in enumerate(accumulate(tally[:-1], lambda x, y: [x[0] + y[0], x[1] + y[1]])):
                for above, (p, q) in ((False, (b, g)), (True, (bad - b, good - g))):
                    if p and (new := p * (math.log(p / (p + q)) - math.log(bad / (bad + good)))) > gain:
                        best, gain = (measure, above, step), new
        if best is None:
            break
        rule.append(best)
        cells = [c for c in cells if _meets(c, best)]
    return rule


def _prune(rule: list[tuple[int, bool, int]], cells: list[Cell]) -> tuple[list[tuple[int, bool, int]], int, int]:
    """The rule's beginning that does best on the labels set aside, with the bad and good documents it meets there."""
    best = ([], 0, 0)
    for n in range(1, len(rule) + 1):
        bad, good = _counts([c for c in cells if all(_meets(c, t) for t in rule[:n])], True)
        if bad + good and (not best[0] or (bad - good) / (bad + good) > (best[1] - best[2]) / (best[1] + best[2])):
            best = (rule[:n], bad, good)
    return best


def learn_rules(described: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for bad documents, in order, from `labels` (doc_id, quality: 0 is bad).

    All labelled documents that pass the base limits count; a doc_id with two
    labels counts as bad. No label of either kind gives no rules.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled = with_measures(described.where(~base_failed())).join(labels, "doc_id").select("doc_id", "bad", *MEASURES)
    good = labelled.where("not bad")
    limits = good.agg(*(F.percentile_approx(name, F.array(*map(F.lit, SHARES)), 10_000).alias(name) for name in MEASURES)).first()
    if limits is None or any(limits[name] is None for name in MEASURES):
        return []
    cuts = {name: sorted(set(limits[name])) for name in MEASURES}
    step = [reduce(lambda a, b: a + b, [(F.col(name) > cut).cast("int") for cut in cuts[name]]) for name in MEASURES]
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    grouped = labelled.select(F.array(*step).alias("at"), pruning.alias("pruning"), F.col("bad").cast("int").alias("bad")).groupBy("at", "pruning").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    cells: list[Cell] = [(tuple(r["at"]), r["pruning"], r["bad"], r["n"] - r["bad"]) for r in grouped.collect()]

    names, rules = list(MEASURES), []
    while True:
        rule, bad, good_met = _prune(_grow(cells, [len(cuts[n]) for n in names]), cells)
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good_met):
            return rules
        rules.append(tuple(Condition(names[m], above, cuts[names[m]][at]) for m, above, at in rule))
        cells = [c for c in cells if not all(_meets(c, t) for t in rule)]


def rule_met(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, or NULL."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), " and ".join(map(str, rule))).otherwise(first)
    return first


def judge_quality(docs: DataFrame, labels: DataFrame, spark: SparkSession) -> DataFrame:
    """Per row of `docs`: its counts, base_failed, the rule that it meets, and kept.

    A NULL or empty text has no words and fails the base limits. Repeated rows
    are judged alike. Columns other than `doc_id` and `text` are ignored.
    """
    described = materialize(describe(docs), spark, "described")
    judged = with_measures(described).withColumn("base_failed", base_failed()).withColumn("rule", rule_met(learn_rules(described, labels)))
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality verdict on every document, by rules learned from the labels table."""
    return judge_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), spark)
