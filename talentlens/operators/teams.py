"""Small teams whose members together hold the skills a request asks for.

Members are picked one at a time, always the employee who covers most of the
skills still open. Each pick compares all open requests of a scope with all its
employees, block by block: a task holds one block of either and returns its best
employee for every request. Requests that ask the same are answered once.

Only employees who are the best at some set of skills can be picked. There are far
fewer of them than employees, so the others are left out first.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.claims import clean_label
from talentlens.session import checkpointed

EVERYONE = "all"

# Rows of one block of employees and of one block of requests.
EMPLOYEES, REQUESTS = 10_000, 2_000

# Employees with more of the requested skills than this always take part, as each has 2 ** skills sets.
MOST_SKILLS = 12

# Employees compared at once within a task.
_CHUNK = 1024


def requested_teams(requests: DataFrame) -> DataFrame:
    """``request_id, scope, skills``: the cleaned distinct skills in order, and whom to choose from."""
    skills = F.sort_array(F.array_distinct(F.transform(F.array_compact("skill_categories"), clean_label)))
    return requests.select("request_id", F.coalesce("department", F.lit(EVERYONE)).alias("scope"),
                           skills.alias("skills")).where(F.size("skills") > 0)


def held_skills(claims: DataFrame, teams: DataFrame) -> DataFrame:
    """``scope, employee_id, skills, scores``: the requested skills of each employee.

    Every employee is in the scope of everyone, and in those of the departments
    their claims name with the skills claimed there.
    """
    wanted = teams.select(F.explode("skills").alias("skill")).distinct()
    scopes = F.array_distinct(F.array_compact(F.array(F.lit(EVERYONE), "department")))
    return (claims.join(wanted, "skill", "left_semi")
            .select("employee_id", "skill", "proficiency_score", F.explode(scopes).alias("scope"))
            .groupBy("scope", "employee_id").agg(F.collect_list(F.struct("skill", "proficiency_score")).alias("held"))
            .select("scope", "employee_id", "held.skill", "held.proficiency_score")
            .toDF("scope", "employee_id", "skills", "scores"))


def contenders(held: DataFrame, most_skills: int = MOST_SKILLS) -> DataFrame:
    """The rows of ``held`` (see :func:`held_skills`) that can be the best choice for any request.

    Whoever is picked has the highest sum of scores in the skills they cover, and the
    smallest id among equals, of all who hold these skills: others who cover as many
    would come first otherwise.
    """
    columns = ["scope", "employee_id", "skills", "scores"]
    claims = F.array_sort(F.arrays_zip("skills", "scores"))
    few = held.where(F.size("skills") <= most_skills).groupBy("scope", claims.alias("claims")).agg(F.min("employee_id").alias("employee_id"))
    sets = few.withColumn("chosen", F.explode(F.expr("sequence(1, shiftleft(1, size(claims)) - 1)")))
    sets = sets.withColumn("part", F.expr("filter(claims, (claim, place) -> getbit(chosen, place) = 1)"))
    best = sets.groupBy("scope", F.col("part.skills").alias("part")).agg(F.min(F.struct(
        F.expr("-aggregate(part.scores, 0L, (total, score) -> total + score)").alias("total"), "employee_id", "claims")).alias("best"))
    best = best.select("scope", "best.employee_id", "best.claims.skills", "best.claims.scores").distinct()
    return best.unionByName(held.where(F.size("skills") > most_skills).select(*columns))


def best_members(requests: pd.DataFrame, employees: pd.DataFrame) -> pd.DataFrame:
    """For each request (``team, open``) the employee who covers most open skills.

    Ties go to the higher sum of scores in these skills, then to the smaller id.
    Requests without a match are left out.
    """
    names = pd.Index(np.concatenate([[], *requests["open"]]).astype(object)).unique()
    asked = np.zeros((len(names), len(requests)))
    for column, skills in enumerate(requests["open"]):
        asked[names.get_indexer(skills), column] = 1
    employees = employees.sort_values("employee_id", ignore_index=True)
    # One covered skill outweighs any sum of scores.
    weight = 1 + len(names) * max((max(scores) for scores in employees["scores"]), default=0)
    best, member = np.zeros(len(requests)), np.zeros(len(requests), int)
    for start in range(0, len(employees), _CHUNK):
        part = employees.iloc[start:start + _CHUNK]
        value = np.zeros((len(part), len(names)))
        column = names.get_indexer(np.concatenate([*part["skills"]]))
        row, score = np.repeat(np.arange(len(part)), part["skills"].map(len)), np.concatenate([*part["scores"]])
        known = column >= 0
        value[row[known], column[known]] = weight + score[known]
        total = value @ asked
        first = total.argmax(axis=0)
        top = total[first, np.arange(len(requests))]
        member = np.where(top > best, start + first, member)
        best = np.maximum(best, top)
    rows = []
    for team, open_skills, total, at in zip(requests["team"], requests["open"], best, member):
        if total:
            held = dict(zip(employees["skills"][at], employees["scores"][at]))
            covers = sorted(set(open_skills) & set(held))
            rows.append((team, len(covers), int(sum(held[s] for s in covers)), employees["employee_id"][at], covers))
    return pd.DataFrame(rows, columns=["team", "n", "total", "employee_id", "covers"])


def form_teams(claims: DataFrame, requests: DataFrame, employee_block: int = EMPLOYEES,
               request_block: int = REQUESTS) -> DataFrame:
    """``request_id, pick, employee_id, covers``, one row per request and member.

    ``claims`` has one row per employee and skill with ``department`` and
    ``proficiency_score``. Picking ends when nobody covers a further skill, so a
    skill that no row names has no holder. There are at most as many picks as a
    request has skills.
    """
    asked = checkpointed(requested_teams(requests).withColumn("team", F.sha2(F.to_json(F.struct("scope", "skills")), 256)))
    held = held_skills(claims, asked).join(asked.select("scope").distinct(), "scope", "left_semi")
    held = checkpointed(contenders(held))
    teams = asked.select("team", "scope", F.col("skills").alias("open")).distinct()
    employee_blocks = -(-held.count() // employee_block) or 1
    request_blocks = -(-teams.count() // request_block) or 1

    def blocks(df: DataFrame, key: str, own: int, name: str, others: int, other_name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(own))).withColumn(
            other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ["scope", "employees", "requests"]
    employees = blocks(held, "employee_id", employee_blocks, "employees", request_blocks, "requests").groupBy(*keys)
    picks, pick = [], 0
    while True:
        pick += 1
        best = (blocks(teams, "team", request_blocks, "requests", employee_blocks, "employees").groupBy(*keys)
                .cogroup(employees).applyInPandas(
                    best_members, "team string, n int, total long, employee_id string, covers array<string>")
                .groupBy("team").agg(F.min(F.struct((-F.col("n")).alias("n"), (-F.col("total")).alias("total"),
                                                    "employee_id", "covers")).alias("best")))
        found = checkpointed(teams.join(best, "team").select(
            "team", "scope", "open", F.lit(pick).alias("pick"), "best.employee_id", "best.covers"))
        picks.append(found.select("team", "pick", "employee_id", "covers"))
        teams = found.select("team", "scope", F.array_except("open", "covers").alias("open")).where(F.size("open") > 0)
        if teams.isEmpty():
            break
    return asked.select("request_id", "team").join(reduce(DataFrame.unionByName, picks), "team").drop("team")
