"""Weighted survey estimates from person-level microdata.

Two surveys: a supplement with person, household and respondent weights plus
160 replicate household weights (``cps_people``), and a census extract with
person and household weights (``ipums_people``). Each universe has its own
weight; a missing answer adds nothing to a rate's numerator but keeps its
weight in the denominator. Every estimate is a conditional aggregate in one
map-side combined pass; replicate errors sum 160 weighted totals as columns
instead of multiplying the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netreach.functions.columns import any_equal, flag, round_half_even, safe_log, weighted_mean
from netreach.operators.neighbors import knn_regress
from netreach.sources.tables import read_table

PERSON_PLACES = ("peinhome", "peinwork", "peinschl", "peincafe", "peintrav", "peinlico", "peinelho", "peinothr")
HOUSE_PLACES = ("heinhome", "heinwork", "heinschl", "heincafe", "heintrav", "heinlico", "heinelho", "heinothr")

# Person activities answered 1 (yes) / 2 (no): indicator name -> answer column.
PERSON_ACTIVITIES = {
    "p_email": "peemail", "p_text": "petextim", "p_social": "pesocial", "p_video": "pevideo",
    "p_services": "peusesvc", "p_confcall": "peconfer", "p_remote": "petelewk", "p_financ": "pefinanc",
}

INDICATOR_COLUMNS = ["hrhhid", "pulineno", "is_person", "is_householder", "is_respondent", "p_at_home",
                     "p_anywhere", "p_computer", "p_smartphone", "p_email", "p_video", "h_at_home",
                     "h_anywhere", "h_highsp", "h_mobdat", "h_nonuse_cost", "h_nonuse_no_interest",
                     "h_nonuse_not_available"]


def _yes(c: str):
    return F.col(c) == 1


def cps_indicators_of(cps: DataFrame) -> DataFrame:
    """Universes and 0/1 use indicators, NULL outside their universe.

    Universes: person (age 3 or more, not an armed-forces record), householder
    (reference person or spouse in a household), adult person (15 or more) and
    self-respondent. Passes the weights and geography through.
    """
    person = F.coalesce((F.col("prtage") >= 3) & (F.col("prpertyp") != 3), F.lit(False))
    house = F.coalesce(F.col("perrp").between(1, 2) & F.col("hrhtype").between(1, 8), F.lit(False))
    respondent = F.coalesce(F.col("puelgflg") == 20, F.lit(False))
    base = cps.withColumn("is_person", person).withColumn("is_householder", house) \
        .withColumn("is_adult", F.col("is_person") & F.coalesce(F.col("prtage") >= 15, F.lit(False))) \
        .withColumn("is_respondent", respondent)

    def p(cond):
        return F.when(F.col("is_person"), flag(cond))

    def h(cond):
        return F.when(F.col("is_householder"), flag(cond))

    reason = F.col("heprinoh")
    cols = {
        "p_at_home": p(_yes("peinhome")),
        "p_anywhere": p(any_equal(PERSON_PLACES, 1)),
        "p_computer": p(_yes("pelaptop") | _yes("pedesktp")),
        "p_smartphone": p(_yes("pemphone")),
        **{name: p(_yes(c)) for name, c in PERSON_ACTIVITIES.items()},
        "h_at_home": h(_yes("heinhome")),
        "h_anywhere": h(any_equal(HOUSE_PLACES, 1)),
        "h_highsp": h(_yes("hehomte1")),
        "h_mobdat": h(_yes("hemobdat")),
        "h_nonuse_cost": h(reason.isin(2, 3)),
        "h_nonuse_no_interest": h(reason == 1),
        "h_nonuse_not_available": h(reason == 5),
    }
    return base.withColumns(cols)


def cps_indicators(spark: SparkSession, root: str) -> DataFrame:
    return cps_indicators_of(read_table(spark, root, "cps_people")).select(*INDICATOR_COLUMNS)


GROUPINGS: Mapping[str, str | None] = {"state": "gestfips", "metro": "gtcbsa", "all": None}


def access_table_of(ind: DataFrame, groupings: Mapping[str, str | None] = GROUPINGS, places: int = 3) -> DataFrame:
    """Household, person and respondent rates per group, each in its own universe and weight.

    All groupings come from one aggregation with a grouping set for each of them.
    """
    columns = [c for c in groupings.values() if c]
    hh, person, resp = F.col("is_householder"), F.col("is_person"), F.col("is_respondent")
    offline = hh & (F.col("h_at_home") == 0)

    def rate(x, w, universe):
        return round_half_even(weighted_mean(x, w, universe), places)

    # Which columns a row isn't grouped by, one bit each, tells the groupings apart.
    number = {name: sum(1 << i for i, other in enumerate(reversed(columns)) if other != c) for name, c in groupings.items()}
    grouping = group = F.lit(None).cast("string")
    for name, c in groupings.items():
        own = F.grouping_id() == number[name]
        grouping = F.when(own, F.lit(name)).otherwise(grouping)
        group = F.when(own, F.col(c).cast("string") if c else F.lit("all")).otherwise(group)
    sets = [[F.col(c)] if c else [] for c in groupings.values()]
    return ind.groupingSets(sets, *columns).agg(
        grouping.alias("grouping"), group.alias("group"),
        rate("h_at_home", "hwhhwgt", hh).alias("h_at_home"),
        rate("h_mobdat", "hwhhwgt", hh).alias("h_mobdat"),
        rate("h_highsp", "hwhhwgt", hh).alias("h_highsp"),
        rate("h_nonuse_cost", "hwhhwgt", offline).alias("h_nonuse_cost"),
        rate("h_nonuse_no_interest", "hwhhwgt", offline).alias("h_nonuse_no_interest"),
        rate("h_nonuse_not_available", "hwhhwgt", offline).alias("h_nonuse_not_available"),
        F.coalesce(F.sum(F.when(person, F.col("pwsswgt"))), F.lit(0.0)).alias("population"),
        F.count_if(person).alias("n"),
        rate("p_anywhere", "pwsswgt", person).alias("p_anywhere"),
        rate("p_at_home", "pwsswgt", person).alias("p_at_home"),
        rate("p_smartphone", "pwsswgt", person).alias("p_smartphone"),
        rate("p_computer", "pwsswgt", person).alias("p_computer"),
        rate("p_email", "pwprmwgt", resp).alias("p_email"),
        rate("p_video", "pwprmwgt", resp).alias("p_video")).drop(*columns)


def cps_access_table(spark: SparkSession, root: str) -> DataFrame:
    return access_table_of(cps_indicators_of(read_table(spark, root, "cps_people")))


def replicate_se_of(ind: DataFrame, by: str = "gestfips", x: str = "h_at_home", weight: str = "hwhhwgt",
                    replicates: str = "hhwgt_rep", n_rep: int = 160, factor: float = 4.0 / 160.0,
                    universe: str = "is_householder") -> DataFrame:
    """Weighted rate per group with its replicate-weight standard error and 95% margin.

    se = sqrt(factor * sum_r (estimate_r - estimate)^2). All 2 x n_rep replicate
    totals are sums in the same aggregation pass.
    """
    xv = F.col(x).cast("double")
    aggs = [F.sum(xv * F.col(weight)).alias("_num"), F.sum(F.col(weight)).alias("_den"),
            F.count(F.lit(1)).alias("n")]
    for r in range(n_rep):
        wr = F.get(F.col(replicates), F.lit(r))
        aggs.append(F.sum(xv * wr).alias(f"_n{r}"))
        aggs.append(F.sum(wr).alias(f"_d{r}"))
    # Groups come from universe rows only; filtering first also keeps the
    # replicate arrays of other rows out of the shuffle.
    totals = ind.where(F.col(universe)).groupBy(by).agg(*aggs)

    def est(num, den):
        return F.try_divide(F.when(den.isNotNull(), F.coalesce(num, F.lit(0.0))), den)

    e = est(F.col("_num"), F.col("_den"))
    reps = F.array(*[est(F.col(f"_n{r}"), F.col(f"_d{r}")) for r in range(n_rep)])
    out = totals.select(by, "n", e.alias("estimate"), reps.alias("_reps"))
    sq = F.aggregate(F.col("_reps"), F.lit(0.0), lambda acc, v: acc + (v - F.col("estimate")) ** 2)
    se = F.when(F.col("estimate").isNotNull(), F.sqrt(factor * sq))
    return out.select(by, "estimate", se.alias("se"), (1.96 * se).alias("moe"), F.col("n").cast("long").alias("n"))


def cps_replicate_se(spark: SparkSession, root: str) -> DataFrame:
    return replicate_se_of(cps_indicators_of(read_table(spark, root, "cps_people")))


MILLION = 1e6


def weighted_totals_of(ind: DataFrame, by: str = "gestfips") -> DataFrame:
    """Estimated population, sample size, households and offline households (millions) by reason."""
    person, hh = F.col("is_person"), F.col("is_householder")
    offline = hh & (F.col("h_at_home") == 0)
    reason = F.col("heprinoh")

    def total(cond, w):
        return F.coalesce(F.sum(F.when(cond, F.col(w))), F.lit(0.0))

    return ind.groupBy(by).agg(
        total(person, "pwsswgt").alias("population"),
        F.count_if(person).alias("n"),
        total(hh, "hwhhwgt").alias("households"),
        (total(offline & (reason == 1), "hwhhwgt") / MILLION).alias("no_interest_m"),
        (total(offline & reason.between(2, 3), "hwhhwgt") / MILLION).alias("cost_m"),
        (total(offline & (reason == 5), "hwhhwgt") / MILLION).alias("not_available_m"))


def cps_weighted_totals(spark: SparkSession, root: str) -> DataFrame:
    return weighted_totals_of(cps_indicators_of(read_table(spark, root, "cps_people")))


# City rules: (label, equalities on geography codes); the last matching rule wins.
CITY_RULES: Sequence[tuple[str, Mapping[str, int]]] = (
    ("Lakeview", {"gtcbsa": 16980}),
    ("Lakeview Core", {"gtcbsa": 16980, "gtco": 1}),
    ("Bayside", {"gtcbsa": 31080}),
    ("Harbor", {"gtcbsa": 35620}),
    ("Plains", {"gtcbsa": 19100}),
)


def label_by_rules(df: DataFrame, rules: Sequence[tuple[str, Mapping[str, int]]] = CITY_RULES,
                   out: str = "city") -> DataFrame:
    """Label each row by the last rule whose equalities all hold; NULL codes match nothing."""
    expr = F.lit(None).cast("string")
    for label, eqs in rules:
        cond = F.lit(True)
        for c, v in eqs.items():
            cond = cond & F.coalesce(F.col(c) == v, F.lit(False))
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return df.withColumn(out, expr)


def cps_city_labels(spark: SparkSession, root: str) -> DataFrame:
    cps = read_table(spark, root, "cps_people", ["hrhhid", "pulineno", "gestfips", "gtco", "gtcbsa", "gtmetsta"])
    return label_by_rules(cps).select("hrhhid", "pulineno", "city")


# --- census microdata ----------------------------------------------------------------

MICRODATA_COLUMNS = ["serial", "pernum", "met2013", "perwt", "hhwt", "ba", "log_hhinc", "log_inc", "sex", "blk",
                     "hisp", "pov", "age_decade", "any_access", "broadband", "data_plan", "laptop", "smartphone"]


def microdata_indicators_of(ipums: DataFrame, metros: Sequence[int] | None = None) -> DataFrame:
    """Household-population rows of the chosen metros with derived labels and 0/1 flags."""
    keep = F.col("gq").between(1, 2)
    keep = keep & (F.col("met2013").isin(*metros) if metros else F.col("met2013") != 0)
    rows = ipums.where(F.coalesce(keep, F.lit(False)))
    return rows.select(
        "serial", "pernum", "met2013", "perwt", "hhwt",
        flag(F.col("educ") >= 10).alias("ba"),
        safe_log("hhincome").alias("log_hhinc"),
        safe_log("inctot").alias("log_inc"),
        F.when(F.col("sex") == 1, "Male").otherwise("Female").alias("sex"),
        F.when(F.col("racblk") == 2, "Black").otherwise("Non-Black").alias("blk"),
        F.when(F.col("hispan") > 0, "Hispanic").otherwise("Non-Hispanic").alias("hisp"),
        F.when(F.col("poverty") < 100, "Below Poverty Line").otherwise("Above Poverty Line").alias("pov"),
        F.expr("age div 10").cast("int").alias("age_decade"),
        flag(F.col("cinethh").between(1, 2)).alias("any_access"),
        flag(F.col("cihispeed").between(10, 19)).alias("broadband"),
        flag(F.col("cidatapln") == 1).alias("data_plan"),
        flag(F.col("cilaptop") == 1).alias("laptop"),
        flag(F.col("cismrtphn") == 1).alias("smartphone"))


def microdata_indicators(spark: SparkSession, root: str) -> DataFrame:
    return microdata_indicators_of(read_table(spark, root, "ipums_people"))


MEAN_COLUMNS = ("broadband", "any_access", "data_plan", "ba", "log_hhinc")


def weighted_means_of(ind: DataFrame, by: str = "met2013", weights: Sequence[str] = ("perwt", "hhwt"),
                      cols: Sequence[str] = MEAN_COLUMNS) -> DataFrame:
    """Weighted means per group and weight (household weights summed over person rows)."""
    long = ind.select(by, *cols, F.explode(F.array(*[
        F.struct(F.lit(w).alias("weight"), F.col(w).cast("double").alias("w")) for w in weights])).alias("_w"))
    long = long.select(by, *cols, "_w.weight", "_w.w")
    return long.groupBy(by, "weight").agg(
        *[weighted_mean(c, "w").alias(c) for c in cols], F.count(F.lit(1)).alias("n"))


def microdata_weighted_means(spark: SparkSession, root: str) -> DataFrame:
    return weighted_means_of(microdata_indicators(spark, root))


# Contrasts: (label, column, low side, high side).
CONTRASTS = (
    ("Sex", "sex", "Female", "Male"),
    ("Race", "blk", "Black", "Non-Black"),
    ("Ethnicity", "hisp", "Hispanic", "Non-Hispanic"),
    ("Poverty", "pov", "Below Poverty Line", "Above Poverty Line"),
)


def _gap_rates(ind: DataFrame, by: str, outcome: str, weight: str, contrasts) -> DataFrame:
    aggs = []
    for label, col, low, high in contrasts:
        aggs.append(weighted_mean(outcome, weight, F.col(col) == low).alias(f"_{label}_low"))
        aggs.append(weighted_mean(outcome, weight, F.col(col) == high).alias(f"_{label}_high"))
    one = ind.groupBy(by).agg(*aggs)
    entries = [F.struct(F.lit(label).alias("contrast"), F.col(f"_{label}_low").alias("rate_low"),
                        F.col(f"_{label}_high").alias("rate_high")) for label, *_ in contrasts]
    return one.select(by, F.explode(F.array(*entries)).alias("_c")).select(
        by, "_c.contrast", "_c.rate_low", "_c.rate_high")


def group_gap_of(ind: DataFrame, by: str = "met2013", outcome: str = "broadband", weight: str = "perwt",
                 contrasts=CONTRASTS, places: int = 3) -> DataFrame:
    """Weighted outcome rate on each side of each contrast, and the gap, per group."""
    r = _gap_rates(ind, by, outcome, weight, contrasts)
    gap = F.col("rate_high") - F.col("rate_low")
    return r.select(by, "contrast", round_half_even("rate_low", places).alias("rate_low"),
                    round_half_even("rate_high", places).alias("rate_high"),
                    round_half_even(gap, places).alias("gap"))


def group_gap(spark: SparkSession, root: str) -> DataFrame:
    return group_gap_of(microdata_indicators(spark, root))


def _contrast_sides(ind: DataFrame, contrasts) -> DataFrame:
    """One row per (person, contrast) with side 'low' or 'high' (other values drop)."""
    entries = [F.struct(F.lit(label).alias("contrast"),
                        F.when(F.col(col) == low, "low").when(F.col(col) == high, "high").alias("side"))
               for label, col, low, high in contrasts]
    out = ind.select("*", F.explode(F.array(*entries)).alias("_s"))
    return out.select("*", "_s.contrast", "_s.side").drop("_s").where(F.col("side").isNotNull())


def knn_regress_query(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Predicted broadband of Black residents from their 10 nearest non-Black
    neighbours in the same metro, on log household income and age decade."""
    ind = microdata_indicators(spark, root).withColumn("age_key", F.col("age_decade") * 1000)
    sides = _contrast_sides(ind, [c for c in CONTRASTS if c[0] == "Race"])
    train = sides.where(F.col("side") == "high")
    query = sides.where(F.col("side") == "low")
    pred = knn_regress(train, query, ["serial", "pernum"], ["met2013"], "log_hhinc", "broadband",
                       coarse="age_key", k=k)
    return pred.select("serial", "pernum", "prediction")


def knn_adjusted_gap_of(ind: DataFrame, contrasts=CONTRASTS, k: int = 10) -> DataFrame:
    """Per metro and contrast: raw weighted gap, and the weighted mean of
    (predicted - actual) broadband of the low side, predicted from the k most
    similar high-side members (log household income, age decade x 1000)."""
    base = ind.where(F.col("log_hhinc").isNotNull()).withColumn("age_key", F.col("age_decade") * 1000)
    sides = _contrast_sides(base, contrasts)
    train = sides.where(F.col("side") == "high")
    query = sides.where(F.col("side") == "low")
    pred = knn_regress(train, query, ["serial", "pernum"], ["met2013", "contrast"], "log_hhinc", "broadband",
                       coarse="age_key", k=k)
    scored = query.join(pred, ["met2013", "contrast", "serial", "pernum"], "left")
    diff = F.col("prediction") - F.col("broadband")
    adj = scored.groupBy("met2013", "contrast").agg(
        F.try_divide(F.sum(diff * F.col("perwt")), F.sum(F.when(diff.isNotNull(), F.col("perwt")))).alias(
            "adjusted_gap"),
        F.count(F.lit(1)).alias("n_query"))
    n_train = train.groupBy("met2013", "contrast").agg(F.count(F.lit(1)).alias("n_train"))
    raw = _gap_rates(base, "met2013", "broadband", "perwt", contrasts).select(
        "met2013", "contrast", (F.col("rate_high") - F.col("rate_low")).alias("raw_gap"))
    out = raw.join(adj, ["met2013", "contrast"], "left").join(n_train, ["met2013", "contrast"], "left")
    return out.select("met2013", "contrast", "raw_gap",
                      F.when(F.coalesce(F.col("n_train"), F.lit(0)) > 0, F.col("adjusted_gap")).alias("adjusted_gap"),
                      F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
                      F.coalesce(F.col("n_query"), F.lit(0)).cast("long").alias("n_query"))


def knn_adjusted_gap(spark: SparkSession, root: str) -> DataFrame:
    return knn_adjusted_gap_of(microdata_indicators(spark, root))


def compare_sources_of(access: DataFrame, means: DataFrame, micro: DataFrame, top: int = 20) -> DataFrame:
    """Top metros by survey population beside the census estimate, plus one
    row (metro 0) with the correlation of the two rates over matched metros."""
    metros = access.where((F.col("grouping") == "metro") & (F.col("group") != "0") & F.col("group").isNotNull())
    metros = metros.select(F.col("group").cast("int").alias("metro"), "population",
                           F.col("h_highsp").alias("cps_rate"))
    # one row per metro: a few hundred rows at most
    w = Window.orderBy(F.col("population").desc(), F.col("metro").asc())
    left = metros.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    right = means.where(F.col("weight") == "hhwt").select(F.col("met2013").alias("metro"),
                                                          F.col("broadband").alias("acs_rate"))
    pop = micro.groupBy(F.col("met2013").alias("metro")).agg(F.sum("perwt").alias("_acs_pop"))
    rows = left.join(right, "metro", "left").join(pop, "metro", "left").select(
        "metro", "cps_rate", "acs_rate", F.try_divide(F.col("population"), F.col("_acs_pop")).alias("pop_ratio"),
        F.lit(None).cast("double").alias("r"))
    matched = rows.where(F.col("acs_rate").isNotNull() & F.col("cps_rate").isNotNull())
    den = F.sqrt(F.regr_sxx("acs_rate", "cps_rate") * F.regr_syy("acs_rate", "cps_rate"))
    corr = matched.agg(F.when(den > 0, F.regr_sxy("acs_rate", "cps_rate") / den).alias("r")).select(
        F.lit(0).alias("metro"), F.lit(None).cast("double").alias("cps_rate"),
        F.lit(None).cast("double").alias("acs_rate"), F.lit(None).cast("double").alias("pop_ratio"), "r")
    return rows.unionByName(corr)


def compare_survey_sources(spark: SparkSession, root: str) -> DataFrame:
    micro = microdata_indicators(spark, root)
    return compare_sources_of(cps_access_table(spark, root), weighted_means_of(micro), micro)
