"""Classify documents by quality, with what their site's other documents say.

A logistic model judges each text by its form. One short text says little, though,
and a site's pages are often all good or all bad. The judgements are therefore
averaged over the site and over its sections. An average over few documents is
drawn toward that of the level above, by as much as the levels' spread in the whole
corpus warrants (empirical Bayes), and then shifts the odds of each document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netreach.llm.text import blocks, row_key
from netreach.session import save_table

# Labelled documents that the model is fitted on, at most; a hash of the id picks them.
MOST_LABELLED = 20_000

FEATURES = ("upper", "digit", "end mark", "exclamation", "bar", "symbol", "bracket", "line", "word length",
            "long word", "repeated neighbour", "distinct", "words")

_UPPER = np.arange(65, 91)
_LETTER = np.r_[_UPPER, 97:123, 128:256]
_CLASSES = {"digit": b"0123456789", "end mark": b".?;:,", "exclamation": b"!", "bar": b"|", "symbol": b"#$%&*@^~=+_\\",
            "bracket": b"<>{}[]()/", "line": b"\n"}


def features(text: str | None) -> np.ndarray:
    """What FEATURES name, as shares of bytes or words; all 0 for a text without words."""
    counts, n, size, long, same, distinct, last = np.zeros(256, np.int64), 0, 0, 0, 0, 0, None
    for block in blocks(text):
        counts += np.bincount(np.frombuffer(block.encode(), np.uint8), minlength=256)
        found = block.split()
        if not found:
            continue
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, size, long = n + len(found), size + int(lengths.sum()), long + int((lengths > 15).sum())
        same += sum(map(str.__eq__, found[1:], found)) + (found[0] == last)
        # Of a sliding choice of a hundred words those that are new, so that long texts compare with short ones.
        distinct += sum(len(set(found[i:i + 100])) for i in range(0, len(found), 100))
        last = found[-1]
    if not n:
        return np.zeros(len(FEATURES))
    total = counts.sum()
    shares = [counts[list(chars)].sum() / total for chars in _CLASSES.values()]
    return np.array([counts[_UPPER].sum() / max(counts[_LETTER].sum(), 1), *shares, size / n / 10, long / n, same / n,
                     distinct / n, np.log10(n)])


@dataclass
class Model:
    """A logistic model of standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Model:
        """Newton's method with a ridge penalty. One class alone, or no rows, gives its smoothed share."""
        x = x.reshape(-1, len(FEATURES))
        mean, spread = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        rows = np.column_stack([np.ones(len(x)), np.clip((x - mean) / spread, -8, 8)])
        weights = np.zeros(rows.shape[1])
        weights[0] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
        if len(np.unique(good)) < 2:
            return cls(mean, spread, weights)
        ridge = np.diag(np.r_[1e-3, np.full(x.shape[1], penalty)])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            step = np.linalg.solve(rows.T * (p * (1 - p)) @ rows + ridge, rows.T @ (good - p) - ridge @ weights)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, spread, weights)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.clip(self.weights[0] + rows @ self.weights[1:], -12, 12)


def _features_of(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(features)
    return of(text)


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
        most: int = MOST_LABELLED) -> Model:
    """Fit the model on labelled documents (label 1: good, 0: bad), ``most`` at most.

    Rows without an id, label or text are left out.
    """
    known = labels.select(F.col(f"`{id}`").alias("id"), F.col(f"`{label}`").cast("double").alias("good")).where(
        F.col("id").isNotNull() & F.col("good").isNotNull())
    chosen = known.orderBy(F.xxhash64("id"), "good").limit(most)
    rows = (docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "id").select("good", _features_of(F.col("text")).alias("x"))
            .orderBy(F.xxhash64("x", "good")).limit(most).toPandas())
    return Model.fit(np.array(rows["x"].tolist(), float), rows["good"].to_numpy(float))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_levels(judged: DataFrame) -> DataFrame:
    """(site, section, site_n, site_sum, n, sum, site_strength, section_strength, prior) for each section.

    ``judged`` has site, section and p, the chance that a document is good. A
    strength says how many documents the average of the level above is worth. It is
    the variance within groups over that between them, both taken over the whole
    corpus, so groups that hardly differ are drawn together and others stand for
    themselves.
    """
    sections = judged.groupBy("site", "section").agg(F.count("p").alias("n"), F.sum("p").alias("sum"),
                                                     F.sum(F.col("p") * F.col("p")).alias("squares"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("sum").alias("site_sum"),
                                         F.sum("squares").alias("site_squares"))

    def strength(n: Column, total: Column, squares: Column, whole_n: Column, whole_sum: Column) -> Column:
        """Variance within over between groups, by the moments of a one-way layout."""
        within = F.sum(squares - total * total / n) / F.greatest(F.sum(n) - F.count(n), F.lit(1))
        apart = F.sum(n * F.pow(total / n - whole_sum / whole_n, F.lit(2)))
        between = F.greatest((apart - within * F.count(n)) / F.greatest(F.sum(n), F.lit(1)), F.lit(1e-6))
        return F.greatest(F.lit(1.0), F.least(F.lit(1e6), within / between))

    whole = sites.agg(F.sum("site_n").alias("all_n"), F.sum("site_sum").alias("all_sum"))
    # One row each, whatever the size of the corpus.
    of_sites = sites.crossJoin(whole).agg(
        strength(F.col("site_n"), F.col("site_sum"), F.col("site_squares"), F.col("all_n"), F.col("all_sum"))
        .alias("site_strength"), (F.max("all_sum") / F.max("all_n")).alias("prior"))
    joined = sections.join(sites.drop("site_squares"), "site")
    of_sections = joined.agg(strength(F.col("n"), F.col("sum"), F.col("squares"), F.col("site_n"), F.col("site_sum"))
                             .alias("section_strength"))
    return joined.drop("squares").crossJoin(of_sites).crossJoin(of_sections)


def judge(docs: DataFrame, model: Model, id: str = "doc_id", site: str = "source", section: str = "lang",
          text: str = "text") -> DataFrame:
    """Each row's id, key (see ``row_key``), text_odds, site_share, section_share, odds and is_good.

    text_odds are the model's log odds for the text alone. The shares are those of
    good documents expected of the site and section by their other documents; the
    row itself has no say in them. odds add to text_odds what the section's share
    is above or below that of the corpus. A row is good if odds are above 0.

    Null and empty texts are judged as texts without words. A null site or section
    is one of its own. Repeated rows each give a row. An empty table gives an empty
    result.
    """
    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        return pd.Series(model.log_odds(np.stack([features(t) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    judged = save_table(docs.select(
        F.col(f"`{id}`").alias("id"), row_key(F.col(f"`{id}`"), F.col(f"`{text}`")).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{site}`").cast("string")), F.lit("")).alias("site"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{section}`").cast("string")), F.lit("")).alias("section"),
        log_odds(F.col(f"`{text}`")).alias("text_odds")), "judged").withColumn("p", 1 / (1 + F.exp(-F.col("text_odds"))))
    site_share = ((F.col("site_sum") - F.col("p") + F.col("site_strength") * F.col("prior"))
                  / (F.col("site_n") - 1 + F.col("site_strength")))
    section_share = ((F.col("sum") - F.col("p") + F.col("section_strength") * F.col("site_share"))
                     / (F.col("n") - 1 + F.col("section_strength")))
    return (judged.join(site_levels(judged), ["site", "section"])
            .withColumn("site_share", site_share).withColumn("section_share", section_share)
            .withColumn("odds", F.col("text_odds") + _logit(F.col("section_share")) - _logit(F.col("prior")))
            .select("id", "key", "text_odds", "site_share", "section_share", "odds", (F.col("odds") > 0).alias("is_good")))


def keep_good(docs: DataFrame, model: Model, id: str = "doc_id", site: str = "source", section: str = "lang",
              text: str = "text") -> DataFrame:
    """``docs`` without the rows judged bad. Columns stay as they are; repeated rows stay."""
    bad = judge(docs, model, id, site, section, text).where(~F.col("is_good")).select("key").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       row_key(F.col(f"`{id}`"), F.col(f"`{text}`")).alias("key"))
    return rows.join(bad, "key", "left_anti").select("doc.*")
