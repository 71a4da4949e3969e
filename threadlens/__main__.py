"""Command line: run one job over a folder of tables and store its result as Parquet.

    python -m threadlens <job> <tables-folder> <output-folder> [name=value ...] [--master local[8]]

``<job>`` is one of ``JOBS`` (for example ``top_commenters`` or
``yearly_score_quartiles``).  Parameters of the job follow as ``name=value``,
where a value is JSON or else plain text: ``year=2020``, ``years=[2019,2020]``,
``out=/data/summary``.  Without ``out`` the job's own sinks go under the
session's shared folder; its returned rows go to the output folder.
"""

from __future__ import annotations

import argparse
import inspect
import json

from threadlens.config import tuned_builder
from threadlens.plans import activity, analysis, communities, ingest, models, records, reports, snapshots

JOBS = (
    activity.yearly_author_counts, activity.top_commenters, activity.author_month_activity,
    activity.month_activity_totals, activity.top_author_comments, activity.top_commenters_by_community,
    activity.author_first_seen, activity.community_newcomer_share, activity.influential_authors,
    reports.comment_post_join, reports.quarterly_controversy, reports.monthly_mean_score,
    reports.yearly_score_quartiles, reports.approx_yearly_quartiles, reports.score_histogram,
    reports.created_time_parts, reports.self_post_score, reports.self_post_score_by_community,
    reports.standout_authors, reports.hourly_weekday_activity, reports.community_year_overview,
    reports.score_timeline, reports.score_timeline_monthly, reports.monthly_controversy_rate,
    reports.comment_delay_buckets, reports.thread_reply_depth, reports.discussion_threads,
    reports.troublemakers, reports.discussion_coverage, communities.shared_authors, communities.community_keywords,
    records.clean_study_records, records.honour_deletions,
    ingest.extract_communities, ingest.consolidate_extracts, ingest.extract_yearly_dumps, ingest.merge_gzip_json, ingest.compact_json_folders, ingest.parse_dump_records,
    ingest.year_from_folder, ingest.list_gzip_part_lines, ingest.quarantine_bad_lines,
    snapshots.latest_comment_snapshots, snapshots.latest_submission_snapshots,
    analysis.invalid_comment_rows, analysis.community_tukey_hsd, analysis.controversy_trend,
    analysis.controversy_trend_by_run, analysis.controversy_fitted_series, analysis.controversy_residual_bins,
    analysis.author_seasonality, analysis.community_score_report, analysis.author_month_ols,
    analysis.author_month_ols_fit, analysis.author_month_ols_diagnostics, analysis.score_factor_tests,
    analysis.seasonality_rank_test, analysis.self_vs_link_rank_test,
    models.training_features, models.features_csv_round_trip, models.append_training_years, models.community_codes,
    models.train_valid_split, models.min_max_scaled_features, models.knn_score_classes, models.naive_bayes_scores,
    models.random_forest_scores, models.compare_classifiers, models.predict_next_year_scores,
)


def find_job(name: str):
    """The job of a name."""
    for job in JOBS:
        if job.__name__ == name:
            return job
    raise SystemExit(f"no job named {name!r}")


def job_settings(job, given: list[str]) -> dict:
    """Parameters from ``name=value`` texts, checked against the job's own."""
    known = list(inspect.signature(job).parameters)[2:]
    settings = {}
    for text in given:
        name, found, value = text.partition("=")
        if not found or name not in known:
            raise SystemExit(f"{job.__name__} takes {', '.join(known) or 'no parameters'}; got {text!r}")
        try:
            settings[name] = json.loads(value)
        except ValueError:
            settings[name] = value
    return settings


def main() -> None:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("settings", nargs="*", metavar="name=value", help="parameters of the job")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args()
    job = find_job(args.job)
    settings = job_settings(job, args.settings)
    spark = tuned_builder(args.master, args.shuffle_partitions).getOrCreate()
    job(spark, args.tables, **settings).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
