"""Learning paths from dated snapshots, and recommendations drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import learning, snapshots
from talentlens.plans.etl import raw_claims
from talentlens.plans.snapshot_reports import SNAPSHOT_CLAIMS_SQL
from talentlens.session import checkpointed, scratch_path

LEARNING_PATH_RECOMMENDATIONS_SQL = f"""
WITH spans AS (
  SELECT employee_id, skill, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
  FROM ({SNAPSHOT_CLAIMS_SQL}) c GROUP BY employee_id, skill),
paths AS (
  SELECT *, row_number() OVER (PARTITION BY skill ORDER BY learners DESC, next_skill) AS place
  FROM (SELECT a.skill, b.skill AS next_skill, count(*) AS learners
        FROM spans a JOIN spans b ON a.employee_id = b.employee_id AND b.first_date > a.first_date
        GROUP BY a.skill, b.skill)),
led_to AS (
  SELECT c.employee_id, p.next_skill AS recommended_skill, p.skill AS because_of, p.learners,
         row_number() OVER (PARTITION BY c.employee_id, p.next_skill ORDER BY p.learners DESC, p.skill) AS best
  FROM spans c JOIN paths p ON p.skill = c.skill AND p.place <= 3
  WHERE c.last_date = (SELECT max(last_date) FROM spans))
SELECT employee_id, recommended_skill, because_of, learners FROM led_to
WHERE best = 1 AND NOT EXISTS (
  SELECT 1 FROM spans s WHERE s.employee_id = led_to.employee_id AND s.skill = led_to.recommended_skill)
"""


def run_learning_paths(raw: DataFrame, paths_output: str) -> DataFrame:
    """Write the learning paths (skill, next skill, learners) and return the recommendations."""
    claims = snapshots.dated_claims(raw.select("employee_id", "skill", "proficiency", "source_file"))
    spans = checkpointed(learning.claim_spans(claims))
    learning.learning_paths(spans).write.mode("overwrite").parquet(paths_output)
    return learning.recommend_skills(spans, raw.sparkSession.read.parquet(paths_output))


def learning_path_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills for each current employee that holders of their skills most often went on to learn."""
    return run_learning_paths(raw_claims(spark, tables_dir), scratch_path(spark, "learning_paths"))
