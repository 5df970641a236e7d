"""Run one job over a folder of feed tables: ``python -m courtline JOB TABLES_DIR [--out DIR]``.

With ``spark-submit``, ship the package with ``--py-files`` and pass the same
arguments. Jobs that write use ``--out`` (default: a fresh folder under
``spark.checkpoint.dir``); the others write their result as Parquet to
``--out`` when it is given, else print a sample. ``clean_delivery`` takes a folder
of raw CSV files and workbooks, and the path of the team lookup with ``--lookup``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from courtline.plans import audits, cleaning, feeds, insights, published, refresh, reports, season, star, styles

JOBS = {
    "clean_team_games": cleaning.clean_team_games_job,
    "clean_player_games": cleaning.clean_player_games_job,
    "clean_delivery": cleaning.clean_delivery_job,
    "team_season_features": season.team_season_features_job,
    "team_season_features_by_side": season.team_season_features_by_side,
    "export_team_season_csv": season.export_team_season_csv,
    "cluster_team_styles": styles.cluster_team_styles,
    "label_new_season_styles": styles.label_new_season_styles,
    "select_k": styles.select_k,
    "style_labels": styles.style_labels_report,
    "insights_report": insights.insights_report,
    "team_metric_trends": insights.team_metric_trends,
    "trend_leaders": insights.trend_leaders_report,
    "zscore_outliers": insights.zscore_outliers,
    "cluster_profile": insights.cluster_profile,
    "publish_star_schema": star.publish_star_schema,
    "star_season_summary": star.star_season_summary,
    "referential_integrity": star.referential_integrity,
    "head_to_head_records": reports.head_to_head_records,
    "season_standings": reports.season_standings,
    "player_season_totals": reports.player_season_totals,
    "player_season_leaders": reports.player_season_leaders,
    "late_rows_report": reports.late_rows_report,
    "team_rest_days": reports.team_rest_days,
    "team_back_to_backs": reports.team_back_to_backs,
    "home_away_splits": reports.home_away_splits,
    "player_team_stints": reports.player_team_stints,
    "season_win_streaks": reports.season_win_streaks,
    "refresh_published_tables": published.refresh_published_tables,
    "reconcile_box_scores": audits.reconcile_box_scores,
    "correction_log": audits.correction_log,
    "refresh_if_stale": refresh.files_to_read,
    "resolve_team_codes": feeds.resolve_team_codes,
    "unknown_teams": feeds.unknown_teams,
    "verify_advanced_stats": feeds.verify_advanced_stats_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", default=None)
    parser.add_argument("--lookup", default=None, help="Parquet table of team names and codes, for clean_delivery")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"courtline-{args.job}").getOrCreate()
    job = JOBS[args.job]
    takes = inspect.signature(job).parameters
    writes = "out_dir" in takes
    if "lookup_path" in takes and not args.lookup:
        parser.error(f"{args.job} needs --lookup")
    options = {"out_dir": args.out, "lookup_path": args.lookup}
    result = job(spark, args.tables_dir, **{name: value for name, value in options.items() if name in takes})
    if args.out and not writes:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
