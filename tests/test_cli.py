from talentlens import cli
from talentlens.session import scratch_path


def test_etl_job_from_the_command_line(spark, small_dir, capsys):
    out = scratch_path(spark, "cli_etl")
    assert cli.main(["etl", "--input", f"{small_dir}/skill_records.parquet", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.groupBy("employee_id", "skill").count().where("count > 1").count() == 0
    assert f"wrote {written.count()} cleaned claims" in capsys.readouterr().out
