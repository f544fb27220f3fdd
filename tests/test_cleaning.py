from talentlens.operators.cleaning import clean_scores, clean_skills, prepare_claims
from talentlens.operators.profiles import (
    department_skill_profile,
    filter_department,
    skill_profile,
    skill_profile_rows,
)
from talentlens.plans.skill_reports import preview
from talentlens.schemas import RAW_CSV_SCHEMA

# Made-up raw claims that exercise each cleaning rule.
RAW_ROWS = [
    ("emp_1", "Ann", " Sales ", " rust ", "Beginner", "2"),
    ("emp_1", "Ann", "Sales", "RUST", "expert ", "5"),
    ("emp_2", "Bo", "Ops", None, "Expert", "3"),
    (None, "Cy", "Ops", "Go", "Expert", "3"),
    ("emp_3", "Di", "Ops", "   ", "guru", " 7 "),
    ("emp_4", "Ed", None, "straße", None, "3.7"),
    ("emp_5", "Fi", "Ops", "go ", "ADVANCED", "-2.9"),
    ("emp_6", "Gu", "Ops", "go", "intermediate", "abc"),
    ("emp_7", "Ha", "Ops", "go", "Beginner", "1e2"),
    ("emp_8", "Io", "Ops", "go", "Beginner", "99999999999"),
    ("EMP_1", "Ann", "Sales", "rust", "Advanced", "５"),
]


def raw_df(spark, rows=RAW_ROWS):
    return spark.createDataFrame(rows, RAW_CSV_SCHEMA)


def test_clean_rules(spark):
    out = {(r.employee_id, r.skill): r for r in clean_skills(raw_df(spark)).collect()}
    # Upper-cased, trimmed skill; one survivor per key, the highest score.
    assert out[("emp_1", "RUST")].proficiency_score == 4
    assert out[("emp_1", "RUST")].years_experience == 5
    assert out[("emp_1", "RUST")].department == "Sales"
    # NULL keys dropped; an all-space skill becomes '' and stays.
    assert ("emp_2", None) not in out and all(k[0] is not None for k in out)
    assert out[("emp_3", "")].proficiency_score == 2
    assert out[("emp_3", "")].years_experience == 7
    # Full Unicode upper-casing; NULL level scores 2 and stays NULL.
    assert out[("emp_4", "STRASSE")].proficiency_score == 2
    assert out[("emp_4", "STRASSE")].proficiency is None
    assert out[("emp_4", "STRASSE")].years_experience == 3
    # A trailing no-break space survives trimming and keeps a separate skill.
    assert out[("emp_5", "GO ")].years_experience == -2
    assert out[("emp_6", "GO")].years_experience is None
    assert out[("emp_7", "GO")].years_experience is None
    assert out[("emp_8", "GO")].years_experience is None
    # Ids are compared exactly; full-width digits are junk.
    assert out[("EMP_1", "RUST")].years_experience is None
    assert out[("EMP_1", "RUST")].proficiency_score == 3


def test_cleaning_is_idempotent(spark):
    once = clean_skills(raw_df(spark))
    twice = clean_skills(once)
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_keys_unique_and_order_independent(spark):
    df = raw_df(spark)
    a = clean_skills(df.repartition(1))
    b = clean_skills(df.repartition(5, "name"))
    assert a.groupBy("employee_id", "skill").count().where("count > 1").count() == 0
    assert sorted(a.collect()) == sorted(b.collect())


def test_profile_counts_people_or_rows(spark):
    rows = [("e1", "n", "d", "SQL", "Expert", "2"), ("e1", "n", "d", "SQL", "Beginner", "4")]
    prepared = prepare_claims(raw_df(spark, rows))
    distinct = skill_profile(prepared).first()
    by_rows = skill_profile_rows(prepared).first()
    assert distinct.employee_count == 1
    assert by_rows.employee_count == 2
    assert by_rows.avg_proficiency == 2.5
    assert by_rows.avg_experience == 3.0


def test_profile_keeps_empty_skill_and_null_years(spark):
    rows = [("e1", "n", "d", " ", "Expert", "n/a"), ("e2", "n", "d", "", "Expert", None)]
    prof = skill_profile(clean_skills(raw_df(spark, rows)), keys_unique=True).collect()
    assert len(prof) == 1 and prof[0].skill == "" and prof[0].employee_count == 2
    assert prof[0].avg_experience is None


def test_cleaning_plan_is_jvm_only_with_pushed_filters(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/skill_records.parquet")
    plan = clean_skills(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(employee_id)" in plan and "IsNotNull(skill)" in plan


def test_score_only_path_prunes_and_hash_aggregates(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/skill_records.parquet")
    plan = skill_profile(clean_scores(raw), keys_unique=True)._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan and "source_file" not in plan and "department" not in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_department_filter_rules(spark):
    rows = [("e1", "n", "Ops", "go", "Expert", "1"), ("e2", "n", "ops", "go", "Expert", "1"),
            ("e3", "n", None, "go", "Expert", "1")]
    claims = clean_skills(raw_df(spark, rows))
    assert filter_department(claims, "all").count() == 3
    assert filter_department(claims, None).count() == 3
    assert [r.employee_id for r in filter_department(claims, "Ops").collect()] == ["e1"]
    profile = department_skill_profile(claims, "Ops", keys_unique=True).collect()
    assert [(r.skill, r.employee_count) for r in profile] == [("GO", 1)]


def test_years_that_end_in_a_line_break_are_junk(spark):
    from talentlens.functions.claims import years_as_int

    typed = spark.createDataFrame([("7",), ("7\n",), ("7.5",), ("7.5\n",)], "y string")
    assert [r[0] for r in typed.select(years_as_int("y")).collect()] == [7, None, 7, None]


def sorts_before_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(employee_id" in plan
    return "Sort" in plan.rsplit("Exchange hashpartitioning(employee_id", 1)[1]


def test_uploads_are_not_sorted_before_the_shuffle(spark, small_dir):
    assert not sorts_before_shuffle(clean_skills(spark.read.parquet(f"{small_dir}/skill_records.parquet")))


def test_preview_sorts_only_its_share_of_the_claims(spark, small_dir):
    assert not sorts_before_shuffle(preview(spark, small_dir))
