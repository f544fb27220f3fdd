from talentlens.operators import assessments, matrix

# Made-up scores of four employees.
SCORES = [("e1", "Ops", 1, 4, 2), ("e2", "Ops", 2, None, 2), ("e3", "Lab", 4, 4, 5), ("e4", "Ops", 2, 1, 2)]
COLUMNS = ["korva_score", "tesseldb_score", "go_score"]


def scores(spark):
    return spark.createDataFrame(SCORES, "employee_id string, department string, korva_score int, "
                                         "tesseldb_score int, go_score int")


def test_reports_take_any_list_of_skills(spark):
    averages = assessments.department_skill_averages(scores(spark), COLUMNS)
    assert averages.columns == ["department", "employee_count", "avg_korva", "avg_tesseldb", "avg_go"]
    assert [tuple(r) for r in averages.collect()] == [("Ops", 3, 5 / 3, 2.5, 2.0), ("Lab", 1, 4.0, 4.0, 5.0)]
    heatmap = assessments.department_heatmap(scores(spark), ["korva_score", "go_score"])
    assert heatmap.columns == ["department", "korva", "go", "employees"]
    assert [tuple(r) for r in heatmap.collect()] == [("Ops", 1.67, 2.0, 3), ("Lab", 4.0, 5.0, 1)]
    labelled = scores(spark).selectExpr("*", "IF(department = 'Ops', 0, 1) AS cluster_id")
    profile = assessments.employee_cluster_profile(labelled, ["tesseldb_score"])
    assert profile.columns == ["cluster_id", "employee_count", "avg_tesseldb"]
    assert [tuple(r) for r in profile.collect()] == [(0, 3, 2.5), (1, 1, 4.0)]


def test_reports_on_skills_from_claims(spark):
    claims = spark.createDataFrame([("e1", "Ops", "GO", 4), ("e1", "Ops", "C++", 1), ("e2", "Ops", "GO", 1)],
                                   "employee_id string, department string, skill string, proficiency_score int")
    wide = matrix.employee_skill_matrix(claims, ["GO"])
    assert [tuple(r) for r in assessments.department_skill_averages(wide, ["go_score"]).collect()] == [("Ops", 2, 2.5)]
