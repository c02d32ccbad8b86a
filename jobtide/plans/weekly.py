"""Weekly refresh pipeline, triggered by a scheduler once the week's pages have landed."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, desc, equal_null, lit, when

from jobtide.operators.cleaning import DEFAULT_LABELLING, Labelling
from jobtide.operators.reports import compute_target_scores
from jobtide.plans.ingest import ingest_pages
from jobtide.plans.publishing import publish_reports
from jobtide.sources.folders import Folder
from jobtide.sources.history import History, in_runs
from jobtide.sources.scratch import materialize
from jobtide.sources.sites import SITES, Site

# In-progress marker in the reports directory. Records the runs stored before the cycle started.
_PENDING_CYCLE = "_open_cycle"


def weekly_refresh(
    spark: SparkSession,
    pages_path: str,
    history_path: str,
    snapshot_dir: str,
    output_dir: str,
    sites: Sequence[Site] = SITES,
    labelling: Labelling = DEFAULT_LABELLING,
) -> DataFrame:
    """Ingest new runs, republish the reports, and return the changes to the internship shortlist.

    Rerunning after an interruption resumes the cycle and gives the same result as a clean run.
    """
    history = History(spark, history_path)
    output = Folder(spark, output_dir)
    if not (output / _PENDING_CYCLE).exists():
        with output.staging() as staged:
            staged.write_note({"earlier_runs": history.run_ids()})
            output.install(staged, _PENDING_CYCLE)

    ingest_pages(spark, pages_path, history_path, snapshot_dir, sites, labelling)
    reports = publish_reports(spark, history_path, output_dir)
    added_runs = set(history.run_ids()).difference(
        (output / _PENDING_CYCLE).note()["earlier_runs"]
    )
    changes = materialize(
        compute_shortlist_changes(
            reports["internship_targets"], history.read(), added_runs
        )
    )
    output.supersede(_PENDING_CYCLE)
    return changes.orderBy(desc("internship_target_score"), "company")


def compute_shortlist_changes(
    shortlist: DataFrame,
    jobs: DataFrame,
    added_runs: Collection[int],
    min_roles: int = 2,
) -> DataFrame:
    """Add each shortlisted company's `added_roles` and its score excluding `added_runs`."""
    companies = broadcast(shortlist.select(col("company").alias("name")))
    previous_jobs = jobs.where(~in_runs(added_runs)).join(
        companies, equal_null("company", "name"), "semi"
    )
    score = when(col("total_roles") >= min_roles, col("internship_target_score"))
    previous_scores = compute_target_scores(previous_jobs, min_roles=1).select(
        col("company").alias("name"),
        col("total_roles").alias("earlier_roles"),
        score.alias("previous_score"),
    )
    added_roles = col("total_roles") - coalesce("earlier_roles", lit(0))
    joined = shortlist.join(
        broadcast(previous_scores), equal_null("company", "name"), "left"
    )
    return joined.select(
        *shortlist.columns, added_roles.alias("added_roles"), "previous_score"
    )
