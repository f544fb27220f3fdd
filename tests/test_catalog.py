from talentlens.plans import assessment_reports, catalog, skill_reports


def test_registered_views_answer_sql(spark, small_dir):
    names = catalog.register_tables(spark, small_dir)
    assert {"skills_data", "employee_skills", "skill_records"} <= set(names)
    by_sql = catalog.sql_query(spark, """
        SELECT skill, COUNT(DISTINCT employee_id) AS employee_count,
               AVG(proficiency_score) AS avg_proficiency, AVG(years_experience) AS avg_experience
        FROM skills_data GROUP BY skill""")
    assert sorted(by_sql.collect()) == sorted(skill_reports.skill_profile(spark, small_dir).collect())
    dept = catalog.sql_query(spark, """
        SELECT department, COUNT(DISTINCT employee_id) AS employee_count
        FROM employee_skills WHERE department = :d GROUP BY department""",
                             {"d": "Platform Engineering"}).collect()
    expected = [r for r in assessment_reports.department_skill_averages(spark, small_dir).collect()
                if r.department == "Platform Engineering"]
    assert [(r.department, r.employee_count) for r in dept] == [(r.department, r.employee_count) for r in expected]
