"""Reports over cleaned claims and labelled skill profiles.

Functions here take the cleaned claims table (one row per employee and skill)
or a skill profile carrying a ``cluster_id`` and return small report tables.
Global figures, such as workforce headcount, are one-row aggregates attached
with a broadcast: a single row has a proven size bound. Other joins are left
to Spark, which broadcasts a side only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.claims import clean_label, rounded_mean
from talentlens.operators.common import attach_scalars, rank_desc, shared, top_n_per_group


def skill_distribution(claims: DataFrame, n: int | None = 20) -> DataFrame:
    """Rank skills by holders with their share of the workforce; top ``n`` ranks.

    ``claims`` has one row per (employee_id, skill), so holders are a plain
    count. ``rank`` is 1 + the number of skills with more holders: ties share a
    rank and every skill tied at the cut is kept. Holders per skill and the
    distinct employees come from one grouping-sets pass, materialised once.
    """
    sets = shared(claims.groupingSets([["skill"], ["employee_id"]], "skill", "employee_id").agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("holders")))
    per_skill = sets.where(F.col("_set") == 1).select("skill", "holders")
    workforce = sets.where(F.col("_set") == 2).agg(F.count(F.lit(1)).alias("_workforce"))
    ranked = rank_desc(per_skill, "holders", "rank", max_rank=n)
    return attach_scalars(ranked, workforce).select(
        "skill",
        F.col("holders").cast("long").alias("holders"),
        (F.col("holders") / F.col("_workforce")).alias("share"),
        "rank",
    )


def team_composition(claims: DataFrame) -> DataFrame:
    """Per department and skill: holders, department headcount, share, mean score.

    ``claims`` has one row per (employee_id, skill). A NULL department is a
    group of its own; an employee listed under two departments counts in both.
    One grouping-sets aggregation yields both the (department, skill) counts
    and the distinct (department, employee) pairs; it is materialised once, so
    the claims are read and shuffled once, and headcounts are counted from
    the pairs.
    """
    sets = claims.groupingSets(
        [["department", "skill"], ["department", "employee_id"]], "department", "skill", "employee_id",
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("holders"),
        F.avg("proficiency_score").alias("avg_proficiency"),
    )
    sets = shared(sets)
    # grouping_id is 1 for (department, skill) rows (employee_id rolled up)
    # and 2 for (department, employee_id) rows (skill rolled up).
    dept_skill = sets.where(F.col("_set") == 1).select("department", "skill", "holders", "avg_proficiency")
    headcount = sets.where(F.col("_set") == 2).groupBy(F.col("department").alias("_dept")).agg(
        F.count(F.lit(1)).alias("headcount"))
    joined = dept_skill.join(headcount, dept_skill["department"].eqNullSafe(headcount["_dept"]))
    return joined.select(
        "department", "skill",
        F.col("holders").cast("long").alias("holders"),
        F.col("headcount").cast("long").alias("headcount"),
        (F.col("holders") / F.col("headcount")).alias("share"),
        "avg_proficiency",
    )


def proficiency_mix(claims: DataFrame) -> DataFrame:
    """For each skill, how its claims spread over proficiency scores.

    One row per (skill, score) that occurs, with the share of the skill's
    claims. The per-skill total is a window over the at most four aggregated
    rows of each skill.
    """
    counts = claims.groupBy("skill", "proficiency_score").agg(F.count(F.lit(1)).alias("claims"))
    total = F.sum("claims").over(Window.partitionBy("skill"))
    return counts.select(
        "skill", F.col("proficiency_score").cast("int").alias("proficiency_score"),
        F.col("claims").cast("long").alias("claims"),
        (F.col("claims") / total).alias("share"),
    )


def headline_metrics(claims: DataFrame, labelled_skills: DataFrame | None = None,
                     cluster_of_skill=None) -> DataFrame:
    """Skills, clusters, employees and mean proficiency (to one decimal) in one row.

    Clusters come from ``labelled_skills`` (a ``cluster_id`` per skill), or,
    for a labelling that is a function of the skill name, from the column
    expression ``cluster_of_skill``. ``claims`` is read twice.
    """
    # One pass for skills and one for employees: counting both at once would copy every claim for each count.
    skills = claims.groupBy("skill").agg(F.sum("proficiency_score").alias("score"), F.count("proficiency_score").alias("scored"))
    clusters = F.lit(None) if cluster_of_skill is None else cluster_of_skill
    totals = skills.select("*", clusters.alias("cluster")).agg(
        F.count("skill").alias("total_skills"), rounded_mean(F.sum("score"), F.sum("scored"), 1).alias("avg_proficiency"),
        F.count_distinct("cluster").alias("total_clusters"))
    if cluster_of_skill is None:
        totals = attach_scalars(totals.drop("total_clusters"), labelled_skills.agg(F.count_distinct("cluster_id").alias("total_clusters")))
    people = claims.agg(F.count_distinct("employee_id").alias("total_employees"))
    return attach_scalars(totals, people).select("total_skills", "total_clusters", "total_employees", "avg_proficiency")


def search_skills(claims: DataFrame, text: str, exact: bool = False) -> DataFrame:
    """Claims whose skill contains (or with ``exact``, equals) the search text.

    The text is cleaned like skill names, so its case does not matter; an empty
    text matches every row of a substring search.
    """
    needle = clean_label(F.lit(text))
    cond = F.col("skill") == needle if exact else F.col("skill").contains(needle)
    return claims.where(cond)


def preview(df: DataFrame, n: int = 10, order_by=("employee_id", "skill")) -> DataFrame:
    """The first ``n`` rows in a stated order; a top-n sort, not a full sort."""
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


def length_mod_label(modulus: int = 4):
    """A fixed labelling of skills by name length, for reports that only read labels."""
    return (F.length("skill") % modulus).cast("int")


def length_mod_labels(profile: DataFrame, modulus: int = 4) -> DataFrame:
    """The skill profile with the name-length labelling as ``cluster_id``."""
    return profile.withColumn("cluster_id", length_mod_label(modulus))


def cluster_stats(labelled: DataFrame) -> DataFrame:
    """Per cluster: skills, summed holders and unweighted means of the skill means."""
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("long").alias("num_skills"),
        F.sum("employee_count").cast("long").alias("total_employees"),
        F.avg("avg_proficiency").alias("avg_cluster_proficiency"),
        F.avg("avg_experience").alias("avg_cluster_experience"),
    ).select(F.col("cluster_id").cast("int"), "num_skills", "total_employees",
             "avg_cluster_proficiency", "avg_cluster_experience")


def cluster_cards(labelled: DataFrame, examples: int = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """Dashboard cards: per cluster its most-held skill as name, examples and size.

    Examples are the first ``examples`` skills by holders, ties by name, found
    with a salted two-stage top-n so that a large cluster never sorts in one task.
    The columns ``by`` split the clusters further, into cards of their own.
    """
    keys = [*by, "cluster_id"]
    order = [F.desc("employee_count"), F.asc("skill")]
    skills = labelled.select(*keys, "skill", "employee_count")
    top = top_n_per_group(skills, keys, order, examples, salt_col=F.xxhash64("skill"))
    top = top.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "skill"))).alias("_top"))
    size = labelled.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("count"))
    return top.join(size, keys).select(
        *by,
        F.col("cluster_id").cast("int").alias("id"),
        F.col("_top")[0]["skill"].alias("name"),
        F.transform("_top", lambda t: t["skill"]).alias("skills"),
        "count",
    )


def labelled_clusters(labelled: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Every skill with its cluster id, the cluster's label, holders and mean score.

    The label is the cluster's most-held skill (ties by name) unless ``names``
    supplies ``(cluster_id, cluster_label)`` rows.
    """
    if names is None:
        best = F.min_by(F.col("skill"), F.struct(-F.col("employee_count"), F.col("skill")))
        names = labelled.groupBy("cluster_id").agg(best.alias("cluster_label"))
    out = labelled.join(names, "cluster_id", "left")
    return out.select(
        F.col("cluster_id").cast("int").alias("skill_cluster_id"),
        F.col("skill").alias("skill_name"),
        "cluster_label",
        F.col("employee_count").cast("long").alias("employee_count"),
        "avg_proficiency",
    )
