"""Label names by a table of substring rules of any length.

The names are searched for all rules at once by an automaton that every task builds. Its
size is checked first: a table too large for that is joined to the substrings of the
names instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netreach.session import join_groups

# Characters of all rules together up to which tasks build the automaton.
MOST_CHARS = 8_000_000


def last_matching(names: DataFrame, name: str, rules: DataFrame, order: Sequence[str],
                  most_chars: int = MOST_CHARS) -> DataFrame:
    """(name, label) for each distinct name: the label of the last rule whose substring occurs anywhere in it.

    ``rules`` has the columns substring and label; ``order`` names those that put them in
    a total order. Case matters. An empty substring occurs in every name, a null one in
    none. The label is null where no rule matches, and for a null name.
    """
    distinct = names.select(name).distinct()
    rules = rules.where(F.col("substring").isNotNull())
    if (rules.agg(F.sum(F.length("substring"))).first()[0] or 0) > most_chars:
        return _by_join(distinct, name, rules, order)
    in_order = [tuple(row) for row in rules.orderBy(*order).select("substring", "label").collect()]

    @F.pandas_udf("string")
    def label(batches: pd.Series) -> pd.Series:
        automaton, always = ahocorasick.Automaton(), -1
        for i, (substring, _) in enumerate(in_order):
            if substring:
                automaton.add_word(substring, i)
            else:
                always = i
        if len(automaton):
            automaton.make_automaton()

        def of(text: str | None) -> str | None:
            if text is None:
                return None
            last = max((i for _, i in automaton.iter(text)), default=-1) if len(automaton) else -1
            return in_order[max(last, always)][1] if max(last, always) >= 0 else None
        return batches.map(of).astype(object)

    return distinct.select(name, label(name).alias("label"))


def _by_join(names: DataFrame, name: str, rules: DataFrame, order: Sequence[str]) -> DataFrame:
    """The same by an equi-join of the rules to all substrings of the names that have a rule's length."""
    lengths = [row[0] for row in rules.select(F.length("substring")).distinct().collect()]
    text = F.col(name)

    def parts(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda start: text.substr(start, F.lit(n)))

    parts_of_all = F.array_distinct(F.flatten(F.array(*map(parts, lengths))))
    found = names.where(text.isNotNull()).select(name, F.explode(parts_of_all).alias("substring")).join(
        rules, "substring")
    last = found.groupBy(name).agg(F.max_by(F.struct("label"), F.struct(*order)).alias("last"))
    return join_groups(names, last, [name], "left").select(name, F.col("last.label").alias("label"))
