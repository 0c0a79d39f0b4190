"""Quality rules: measures of a text and a learned decision list over them.

Everything that runs per document is a Spark expression. The list is learned by
sequential covering: a rule is a conjunction of thresholds, grown one condition
at a time on labelled texts and pruned on others, and the texts that it covers
are set aside before the next rule. The result is an ordered CASE expression that
people can read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import labelled_texts

MAX_LABELLED = 12_000  #: most labelled documents that rules are learned from
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEVELS = 16  #: thresholds tried per measure
PURE = 0.9  #: least share of bad texts among those that a rule rejects
COVERED = 8  #: fewest bad texts that a rule must find

#: Ratios that rules may use, by the counts that make them.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _bound(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window that occurs more than once in the array.

    Windows are compared by a 64-bit hash. Sorting them puts equal ones together,
    so a long text costs little more per word than a short one.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(
            F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def twice(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: (
            (F.get(windows, i + 1)["hash"] == w["hash"]) | (F.get(windows, i - 1)["hash"] == w["hash"])))
        return _bound(F.sort_array(F.transform(again, lambda w: w["start"])), covered)

    def sorted_windows(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _bound(F.sort_array(pairs), twice))

    def windows(inner: Column) -> Column:
        return F.transform(F.slice(inner, 1, F.greatest(F.size(inner) - 2, F.lit(0))),
                           lambda w, i: F.xxhash64(w, F.get(inner, i + 1), F.get(inner, i + 2)))

    return _bound(words, lambda inner: _bound(windows(inner), sorted_windows))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that quality rules use; a null text counts as empty.

    Words end at ASCII white space. ``word_chars`` are the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_marks`` exclamation and question marks,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in three-word windows that the text has twice or more.
    They replace columns of these names.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    solid = _without(whole, SPACE)
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(_without(line, SPACE)) > 0)
    letters = F.length(solid)
    return docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": letters.cast("long"),
        "n_symbols": (letters - F.length(_without(solid, SYMBOLS))).cast("long"),
        "n_marks": (letters - F.length(_without(solid, "!?"))).cast("long"),
        "n_digits": (letters - F.length(_without(solid, "0123456789"))).cast("long"),
        "n_upper": F.length(F.regexp_replace(solid, r"\P{Lu}+", "")).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    })


@dataclass(frozen=True)
class Rule:
    """Rejects a text if every ``(measure, at_least, threshold)`` holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def sql(self) -> str:
        return " AND ".join(f"{MEASURES[m]} {'>=' if up else '<'} {t!r}D" for m, up, t in self.conditions)


@dataclass
class DecisionList:
    """Ordered rules; the first that holds rejects a text, and a text that none rejects is kept."""

    rules: list[Rule]

    def rejected_by(self) -> Column:
        """Number of the first rule that rejects a row of ``text_measures``, from 1; else null."""
        cases = " ".join(f"WHEN {rule.sql()} THEN {n}" for n, rule in enumerate(self.rules, 1))
        return F.expr(f"CASE {cases} END") if cases else F.lit(None).cast("int")


def learn_rules(docs: DataFrame, labels: DataFrame, target: str = "quality") -> DecisionList:
    """Learn a list that rejects texts labelled 0, from at most ``MAX_LABELLED`` texts.

    Only their measures reach the driver. Sets of texts are held as the bits of
    whole numbers there, so trying a condition is one AND and a count. Two thirds
    of the texts grow rules, the others prune them. Without clear cases there are
    no rules, and nothing is rejected.
    """
    measured = text_measures(labelled_texts(docs, labels, target, MAX_LABELLED))
    rows = measured.select("label", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prune"),
                           *(F.expr(sql).cast("double").alias(m) for m, sql in MEASURES.items())).collect()

    def bits(holds) -> int:
        return int("0" + "".join("1" if holds(r) else "0" for r in rows), 2)

    bad, good = bits(lambda r: r["label"] == 0), bits(lambda r: r["label"] == 1)
    prune = bits(lambda r: r["prune"])
    tests: dict[tuple[str, bool, float], int] = {}
    for measure in MEASURES:
        values = sorted(r[measure] for r in rows if r["label"] == 0)
        for level in {values[i * (len(values) - 1) // LEVELS] for i in range(LEVELS + 1)} if values else ():
            above = bits(lambda r, m=measure, t=level: r[m] >= t)
            tests[measure, True, level] = above
            tests[measure, False, level] = (bad | good) & ~above

    def worth(covered: int) -> float:
        """Share of bad texts, drawn towards one half for small sets."""
        found = (covered & bad).bit_count()
        return (found + 1) / (covered.bit_count() + 2)

    def cover(conditions: tuple, left: int) -> int:
        for condition in conditions:
            left &= tests[condition]
        return left

    rules, left = [], bad | good
    while True:
        grown: tuple = ()
        covered = left & ~prune
        while len(grown) < 4:
            better = [(worth(covered & bits_of), (covered & bits_of & bad).bit_count(), test)
                      for test, bits_of in tests.items() if (covered & bits_of & bad).bit_count() >= COVERED]
            best = max(better, default=(0.0, 0, None))
            if best[0] <= worth(covered) + 0.005:
                break
            grown, covered = (*grown, best[2]), covered & tests[best[2]]
        while len(grown) > 1:
            shorter = [tuple(c for c in grown if c != drop) for drop in grown]
            best = max(shorter, key=lambda c: worth(cover(c, left & prune)))
            if worth(cover(best, left & prune)) < worth(cover(grown, left & prune)):
                break
            grown = best
        covered = cover(grown, left)
        found = (covered & bad).bit_count()
        if not grown or found < COVERED or found < PURE * covered.bit_count():
            return DecisionList(rules)
        rules.append(Rule(grown))
        left &= ~covered


def judged(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and those with over half of their
    words in repeated windows. ``rejected_by`` is the first learned rule that holds.
    These and the measures replace columns of the same names.
    """
    return (text_measures(docs)
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .withColumn("rejected_by", rules.rejected_by())
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))
