"""A quality classifier made of a few rules over text statistics.

Small trees are grown on labelled texts, and every path from a root becomes a
rule: a conjunction of bounds on statistics. A logistic regression with an L1
penalty weighs the rules and drops most of them. What remains is compiled into
one column expression, so texts are scored without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import staged

TREES = 20
DEPTH = 3
PENALTY = 0.002
#: Labelled rows that the rules are fitted on at most, chosen by a hash.
MAX_ROWS = 20_000

#: Statistics of a text, by name. Each is 0 for an empty text.
STATISTICS = [
    "n_words", "word_length", "longest_word", "distinct_words", "repeated_words", "words_without_letters",
    "upper_case", "symbols", "digits", "words_per_line",
]


def statistics(text: Column) -> Column:
    """A struct of the statistics of a text; NULL reads as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words, n_chars = F.size(words), F.length(text)

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    following = F.slice(words, F.lit(2), F.greatest(n_words, F.lit(1)))
    same = F.filter(F.zip_with(words, following, lambda a, b: a == b), lambda x: x)
    values = [
        n_words.cast("double"),
        share(F.length(F.array_join(words, "")), n_words),
        F.coalesce(F.array_max(F.transform(words, F.length)), F.lit(0)).cast("double"),
        share(F.size(F.array_distinct(words)), n_words),
        share(F.size(same), n_words),
        share(F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))), n_words),
        share(matches(r"\p{Lu}"), n_chars),
        share(matches(r"[^\p{L}\p{N}\s]"), n_chars),
        share(matches(r"\p{N}"), n_chars),
        share(n_words, matches("\n") + 1),
    ]
    return F.struct(*[value.alias(name) for name, value in zip(STATISTICS, values)])


#: Bounds (statistic, above, up to): above < value <= up to.
Rule = tuple[tuple[str, float, float], ...]


@dataclass
class RuleModel:
    """Weighted rules; their sum is the log odds of label 1."""

    intercept: float
    rules: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        """The probability of label 1 for a struct of statistics."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            odds = odds + F.when(fits(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fits(rule: Rule, stats: Column) -> Column:
    found = F.lit(True)
    for name, above, up_to in rule:
        value = stats.getField(name)
        if above > -math.inf:
            found = found & (value > above)
        if up_to < math.inf:
            found = found & (value <= up_to)
    return found


def tree_rules(node, bounds: dict[str, tuple[float, float]] | None = None) -> list[Rule]:
    """Every path from the root of a tree as a rule, inner paths too."""
    bounds = bounds or {}
    rules = [tuple((name, *b) for name, b in sorted(bounds.items()))] if bounds else []
    if node.subtreeDepth() == 0:
        return rules
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    above, up_to = bounds.get(name, (-math.inf, math.inf))
    rules += tree_rules(node.leftChild(), bounds | {name: (above, min(up_to, threshold))})
    return rules + tree_rules(node.rightChild(), bounds | {name: (max(above, threshold), up_to)})


def fit(labelled: DataFrame) -> RuleModel:
    """Fit rules to (stats, label), the labels being 0 or 1.

    At most ``MAX_ROWS`` rows are used. With one label alone every text gets
    that label's score (0 or 1), and without any rows the score is 1, so an
    untrained classifier rejects nothing.
    """
    values = F.array(*[F.col("stats").getField(name) for name in STATISTICS])
    rows = labelled.where("label in (0, 1) and stats is not null")
    chosen = rows.orderBy(F.xxhash64("stats", "label")).limit(MAX_ROWS)
    sample = staged(chosen.select("stats", values.alias("values"), F.col("label").cast("double").alias("label")), "quality-sample")
    labels = {r.label for r in sample.select("label").distinct().collect()}
    if len(labels) < 2:
        return RuleModel(-math.inf if labels == {0.0} else math.inf, {})
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1
    ).fit(sample.select(array_to_vector("values").alias("features"), "label"))
    found = [rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))]
    rules = list(dict.fromkeys(found))
    indicators = F.array(*[fits(rule, F.col("stats")).cast("double") for rule in rules])
    lasso = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(
        sample.select(array_to_vector(indicators).alias("features"), "label")
    )
    kept = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleModel(float(lasso.intercept), kept)
