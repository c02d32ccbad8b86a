"""Derived tables that must be kept in sync with the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from jobtide import schemas
from jobtide.operators.cleaning import (
    DEFAULT_LABELLING,
    Labelling,
    label_changes,
    relabel,
)
from jobtide.operators.vacancies import VACANCY_KEY, to_vacancy_rows, merge_vacancies
from jobtide.sources.history import HISTORY, History, in_runs
from jobtide.sources.results import MergeOnReadTable

RELABELLED_HISTORY = schemas.build_schema(HISTORY, previous_labels=schemas.LABELS)


def relabel_history(
    jobs: DataFrame, target_path: str, labelling: Labelling = DEFAULT_LABELLING
) -> DataFrame:
    """Write a copy of the history relabelled with the current rules, and return the change log.

    The target is a standalone history table. Each row is stored with its previous labels, so the
    log is always consistent with the table. A rerun writes only the runs that are missing from the
    target or were labelled with different rules.
    """
    target = History(jobs.sparkSession, target_path, RELABELLED_HISTORY)
    fingerprint = labelling.fingerprint()
    up_to_date_runs = [
        run_id
        for run_id, metadata in target.notes().items()
        if metadata.get("rules") == fingerprint
    ]
    stale_jobs = jobs.where(isnull("run_id") | ~in_runs(up_to_date_runs)).hint(
        "rebalance", "run_id"
    )
    target.put(relabel(stale_jobs, labelling), rules=fingerprint)
    return label_changes(target.read())


class VacancyTable(MergeOnReadTable):
    """Table with one current row per vacancy. Merges are order-independent and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, VACANCY_KEY, merge_vacancies)

    def add_history(self, jobs: DataFrame) -> None:
        """Merge sightings from the history. Used for the initial load."""
        self.merge(to_vacancy_rows(jobs, new=False))

    def upsert(self, listings: DataFrame) -> None:
        """Upsert a cleaned feed: insert new vacancies and update existing ones."""
        self.merge(to_vacancy_rows(listings, new=True))

    def vacancies(self) -> DataFrame:
        """Return the current rows, without the internal merge-ordering columns."""
        output_cols = (
            "first_seen",
            "last_seen",
            "location",
            "salary_clean",
            "url",
            "seen_in",
        )
        return self.read().select(*VACANCY_KEY, *output_cols)
