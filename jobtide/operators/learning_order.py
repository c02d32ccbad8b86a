"""Compute the order in which to learn skills to qualify for the most internships soonest.

Listings are aggregated into requirements: distinct skill sets with their counts. The algorithm is
greedy, so each step runs one aggregation over them and collects only the best skill to the driver.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, desc, explode, lit, size

from jobtide.functions.labels import is_internship
from jobtide.functions.measures import total
from jobtide.operators.skills import count_by_skill_list
from jobtide.schemas import INT, LONG, TEXT, build_schema
from jobtide.sources.scratch import Workspace
from jobtide.sources.tables import literal_table

_STEPS_SCHEMA = build_schema(step=INT, skill=TEXT, newly_reached=LONG)
# Checkpoint the requirements at this interval, removing learned skills to shrink them.
_STEPS_PER_CHECKPOINT = 16


def skill_learning_order(jobs: DataFrame) -> DataFrame:
    """Return one row per step with the skill that covers the most additional internships.

    A listing is covered once all its skills are learned. Ties go to the skill in more listings,
    then to the first by name.
    """
    steps, recent_skills = [], []
    with Workspace(jobs.sparkSession) as workspace:
        requirements = workspace.store(count_by_skill_list(jobs.where(is_internship())))
        while best := _find_best_skill(
            _remove_learned_skills(requirements, recent_skills)
        ):
            steps.append((len(steps) + 1, best.skill, best.gain))
            recent_skills.append(best.skill)
            if len(recent_skills) == _STEPS_PER_CHECKPOINT:
                grouped = _remove_learned_skills(requirements, recent_skills).groupBy(
                    "skills"
                )
                merged = grouped.agg(F.sum("listings").alias("listings"))
                requirements, recent_skills = (
                    workspace.replace(requirements, merged),
                    [],
                )

    cumulative_gain = F.sum("newly_reached").over(Window.orderBy("step"))
    return literal_table(jobs.sparkSession, steps, _STEPS_SCHEMA).withColumns(
        {
            "reached": cumulative_gain,
            "reached_share": cumulative_gain / sum(gain for *_, gain in steps),
        }
    )


def _remove_learned_skills(
    requirements: DataFrame, learned_skills: list[str]
) -> DataFrame:
    missing_skills = array_except("skills", lit(learned_skills).cast("array<string>"))
    return requirements.withColumn("skills", missing_skills)


def _find_best_skill(requirements: DataFrame) -> Row | None:
    """Return the `skill` with the highest `gain`: the number of listings missing only that skill."""
    return (
        requirements.withColumn("skill", explode("skills"))
        .groupBy("skill")
        .agg(
            total("listings", where=size("skills") == 1).alias("gain"),
            F.sum("listings").alias("popularity"),
        )
        .orderBy(desc("gain"), desc("popularity"), "skill")
        .first()
    )
