"""Command-line entry points for the scheduled jobs.

Run with ``spark-submit talentlens/cli.py <job> ...`` or
``python -m talentlens.cli <job> ...``; the session takes its master and
settings from the launcher. Jobs:

* ``etl``: clean raw uploads (Parquet or CSV) into the cleaned claims table.
* ``cluster``: cluster skills from the cleaned claims and store the results.
* ``train``: train and save the skill clustering bundle from cleaned or raw CSV.
* ``score``: label skills of a tables folder with a saved bundle.
* ``dashboard``: write the dashboard's headline, cluster cards and gap table.
* ``stream-load``: merge newly landed upload files into the claims table.
"""

from __future__ import annotations

import argparse
import sys

from talentlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="talentlens", description="Workforce skills jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    etl = jobs.add_parser("etl", help="clean raw uploads into the cleaned claims table")
    etl.add_argument("--input", required=True, help="upload files or folder")
    etl.add_argument("--output", required=True, help="cleaned table folder (replaced)")
    etl.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    etl.add_argument("--keep-extra", action="store_true", help="pass further columns of the uploads through")

    cluster = jobs.add_parser("cluster", help="cluster skills and store clusters, statistics, summary")
    cluster.add_argument("--claims", required=True, help="cleaned claims Parquet folder")
    cluster.add_argument("--output", required=True, help="results folder")

    train = jobs.add_parser("train", help="train and save the skill clustering bundle")
    train.add_argument("--data-path", required=True, help="claims as headed CSV, cleaned or raw")
    train.add_argument("--output-path", required=True, help="bundle folder")

    score = jobs.add_parser("score", help="label the skills of cleaned claims with a saved bundle")
    score.add_argument("--bundle", required=True)
    score.add_argument("--claims", required=True, help="cleaned claims Parquet folder")
    score.add_argument("--output", required=True)

    dash = jobs.add_parser("dashboard", help="write headline metrics, cluster cards and gaps")
    dash.add_argument("--claims", required=True, help="cleaned claims Parquet folder")
    dash.add_argument("--targets", required=True, help="staffing targets Parquet")
    dash.add_argument("--output", required=True)

    stream = jobs.add_parser("stream-load", help="merge newly landed uploads into the claims table")
    stream.add_argument("--landing", required=True, help="glob of landed upload folders")
    stream.add_argument("--table", required=True, help="merged claims table folder")
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"talentlens-{args.job}")
    if args.job == "etl":
        from talentlens.plans.etl import run_skills_etl
        result = run_skills_etl(spark, args.input, args.output, fmt=args.format, keep_extra=args.keep_extra)
        print(f"wrote {result.rows_written} cleaned claims to {result.output_path}")
    elif args.job == "cluster":
        from talentlens.plans.skill_model import run_skill_clustering
        run = run_skill_clustering(spark, spark.read.parquet(args.claims), args.output)
        print(f"run {run.tag}: k={run.k}, silhouette={run.silhouette:.4f}")
    elif args.job == "train":
        from talentlens.plans.skill_model import run_training
        centers = run_training(spark, args.data_path, args.output_path)
        print(f"saved a {centers.count()}-cluster bundle to {args.output_path}")
    elif args.job == "score":
        from talentlens.operators.profiles import skill_profile_rows
        from talentlens.plans.skill_model import load_bundle, score_skills
        labels = score_skills(load_bundle(spark, args.bundle), skill_profile_rows(spark.read.parquet(args.claims)))
        labels.write.mode("overwrite").parquet(args.output)
    elif args.job == "dashboard":
        from talentlens.operators.cleaning import survivor_scores
        from talentlens.plans.exports import refresh_dashboard
        claims = survivor_scores(spark.read.parquet(args.claims))
        refresh_dashboard(spark, claims, spark.read.parquet(args.targets), args.output).headline.show()
    elif args.job == "stream-load":
        from talentlens.streaming.claims_stream import run_incremental_load
        table = run_incremental_load(spark, args.landing, args.table, args.checkpoint, args.max_files_per_trigger)
        print(f"claims table now holds {table.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
