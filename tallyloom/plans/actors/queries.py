"""Actor jobs and reports, each run end to end on a source directory. Tables are written to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, to_date

from tallyloom.plans.actors import jobs, model, reports
from tallyloom.plans.periods import FIRST_YEAR, LAST_YEAR
from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Warehouse


def _read_films(spark: SparkSession, sources: str) -> DataFrame:
    return read_source(spark, sources, "actor_films")


def cumulative_backfill(
    spark: SparkSession, sources: str, through: int = LAST_YEAR
) -> DataFrame:
    """Backfill and return ``actors``: films to date, activity flag and quality class for each actor and year."""
    return jobs.actors_loader(
        Warehouse.scratch(spark), _read_films(spark, sources)
    ).backfill(through)


def cumulative_increment(
    spark: SparkSession, sources: str, year: int = LAST_YEAR
) -> DataFrame:
    """Seed the previous year's snapshot, incrementally load the credits for ``year``, and return the new snapshot."""
    loader = jobs.actors_loader(Warehouse.scratch(spark), _read_films(spark, sources))
    loader.seed(year - 1)
    return loader.advance(year)


def history_backfill(
    spark: SparkSession, sources: str, through: int = LAST_YEAR - 1
) -> DataFrame:
    """Backfill and return the SCD2 history: one row per period of unchanged quality class and activity flag."""
    return jobs.history_loader(
        Warehouse.scratch(spark), _read_films(spark, sources)
    ).backfill(through)


def collapsed_history_backfill(
    spark: SparkSession, sources: str, through: int = LAST_YEAR - 1
) -> DataFrame:
    """Backfill and return the collapsed history. Its ranges overlap when an actor returns to an earlier state."""
    history = model.collapse_history(
        model.career_spans(_read_films(spark, sources), through), through
    )
    return Warehouse.scratch(spark).write(model.COLLAPSED_HISTORY, history)


def history_increment(
    spark: SparkSession, sources: str, year: int = LAST_YEAR
) -> DataFrame:
    """Write the history as of the previous year, merge the snapshot for ``year`` into it, and return the result."""
    return jobs.history_loader(
        Warehouse.scratch(spark), _read_films(spark, sources)
    ).merge_afresh(year)


def late_restatement(
    spark: SparkSession, sources: str, through: int = LAST_YEAR - 1
) -> DataFrame:
    """Backfill the history as known at the end of ``through``, apply late-arriving credits, and return the changes."""
    warehouse = Warehouse.scratch(spark)
    films = _read_films(spark, sources)
    is_late = to_date("loaded_at") > date(through, 12, 31)
    jobs.history_loader(warehouse, films.filter(~is_late)).backfill(through)
    return jobs.restate_history(warehouse, films, films.filter(is_late))


def yearly_refresh(
    spark: SparkSession, sources: str, target_year: int = LAST_YEAR, years: int = 3
) -> DataFrame:
    """Backfill, then run ``years`` incremental loads, interrupting the job between two writes and restarting it.

    Returns the stored snapshots since the backfill, each joined to the history range that contains it.
    """
    warehouse = Warehouse.scratch(spark)
    backfill_year = target_year - years
    job_args = (spark, sources, warehouse.folder.path, target_year, backfill_year)
    jobs.refresh_actors(*job_args, stop_after=(model.ACTORS.name, target_year - 1))
    jobs.refresh_actors(*job_args)
    film_count = size("films").alias("film_count")
    stored = jobs.history_loader(
        warehouse, _read_films(spark, sources)
    ).snapshots_in_ranges(backfill_year, film_count)
    columns = [
        "actorid",
        "current_year",
        "film_count",
        "quality_class",
        "is_active",
        "start_date",
        "end_date",
    ]
    return stored.select(columns)


def yearly_quality(spark: SparkSession, sources: str) -> DataFrame:
    """Return the film count, mean rating and quality class for each actor and film year."""
    return model.aggregate_yearly_credits(_read_films(spark, sources)).drop("films")


def roster(spark: SparkSession, sources: str, through: int = LAST_YEAR) -> DataFrame:
    """Return the activity flag for each actor and year in the cumulative table, sorted by name."""
    return reports.roster(
        model.CAREER_SPEC.snapshots(
            model.active_years(_read_films(spark, sources)), through
        )
    )


def history_lookup(
    spark: SparkSession,
    sources: str,
    name: str | None = None,
    through: int = LAST_YEAR - 1,
) -> DataFrame:
    """Return the collapsed history for an actor name, defaulting to the name with the most credits."""
    films = _read_films(spark, sources)
    return reports.get_history_by_name(
        films, reports.most_credited_name(films) if name is None else name, through
    )


def class_transitions(
    spark: SparkSession, sources: str, through: int = LAST_YEAR
) -> DataFrame:
    """Count actors' year-over-year transitions in quality class and activity flag."""
    return reports.class_transitions(
        model.career_spans(_read_films(spark, sources), through)
    )


def cast_standing(
    spark: SparkSession, sources: str, through: int = LAST_YEAR
) -> DataFrame:
    """Count each film's cast by their state in the year before release, using a point-in-time join to the history."""
    films = _read_films(spark, sources).filter(
        col("film_year").between(FIRST_YEAR, through)
    )
    return reports.cast_quality_breakdown(
        films,
        model.UNLABELLED_HISTORY_SPEC.backfill(model.career_spans(films, through)),
    )


def overlap_audit(
    spark: SparkSession, sources: str, through: int = LAST_YEAR - 1
) -> DataFrame:
    """Find the overlapping ranges caused by collapsing the history by quality class and activity flag."""
    spans = model.career_spans(_read_films(spark, sources), through)
    return reports.find_overlapping_ranges(
        model.UNLABELLED_HISTORY_SPEC.collapse(spans)
    )
