"""Runnable jobs: each takes a session and a catalog folder and returns a DataFrame.

The catalog folder holds one Parquet table per name (title_basics,
title_ratings, title_crew, name_basics, dump_lines). Jobs that write results
put them under the shared checkpoint folder (see reelframe.session) and return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.plans import (
    analytics,
    charts,
    cleaning,
    documents,
    loading,
    model,
    network,
    refresh,
    reports,
    series,
    similarity,
    sketches,
    steps,
    teams,
    typos,
)
from reelframe.session import job_dir, shared_dir
from reelframe.sources import dumps
from reelframe.sources.catalog import Catalog
from reelframe.sources.tables import CommittedSet, CommittedTable


def _cat(spark: SparkSession, catalog_dir: str) -> Catalog:
    return Catalog(spark, catalog_dir)


# --- reports --------------------------------------------------------------


def genre_growth(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.genre_growth(_cat(spark, catalog_dir).title_basics)


def genre_period_delta(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.genre_period_delta(_cat(spark, catalog_dir).title_basics)


def genre_growth_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return reports.genre_growth_by_type(_cat(spark, catalog_dir).title_basics)


def genre_ratings_by_decade(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.genre_ratings_by_decade(c.title_basics, c.title_ratings)


def genre_ratings_by_decade_nested(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per decade with its ranked list of (genre, weighted_rating)."""
    c = _cat(spark, catalog_dir)
    return reports.nest_by_decade(reports.genre_ratings_by_decade(c.title_basics, c.title_ratings))


def decade_genre_weighted_rating(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.decade_genre_weighted_rating(c.title_basics, c.title_ratings)


def top_directors(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.top_directors(c.name_basics, c.title_ratings, c.title_crew)


def top_writers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.top_writers(c.name_basics, c.title_ratings, c.title_crew)


def director_rating_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.director_rating_stats(c.title_ratings, c.title_crew)


def top_directors_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.top_directors_by_genre(c.title_basics, c.name_basics, c.title_ratings, c.title_crew)


def prolific_crew(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.prolific_crew(c.title_basics, c.name_basics, c.title_crew)


def person_title_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.person_title_counts(c.title_basics, c.title_crew)


def prolific_crew_by_period(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return reports.prolific_crew_by_period(c.title_basics, c.name_basics, c.title_crew)


def _catalog_job_dir(spark: SparkSession, job: str, catalog_dir: str) -> str:
    """The folder where every run of a job for one catalog folder continues."""
    return job_dir(spark, job, hashlib.sha256(catalog_dir.encode()).hexdigest()[:16])


# --- loading, quarantine, export and merge --------------------------------


def _dump_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _cat(spark, catalog_dir).dump_lines


def _load(spark: SparkSession, catalog_dir: str, table: str) -> DataFrame:
    out = job_dir(spark, "load")
    return loading.load_table(spark, _dump_lines(spark, catalog_dir), table, out, mode="quarantine")


def load_title_basics(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _load(spark, catalog_dir, "title_basics")


def load_title_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _load(spark, catalog_dir, "title_ratings")


def load_title_crew(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _load(spark, catalog_dir, "title_crew")


def load_name_basics(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _load(spark, catalog_dir, "name_basics")


def quarantine_dump_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return loading.quarantine(spark, _dump_lines(spark, catalog_dir), job_dir(spark, "load"))


def dump_verdict_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return dumps.verdict_counts(_dump_lines(spark, catalog_dir))


def _merge(spark: SparkSession, catalog_dir: str, table: str) -> DataFrame:
    """Merge the dump lines into what earlier runs for the same catalog folder published."""
    c = _cat(spark, catalog_dir)
    return loading.merge_job(spark, c.table(table), c.dump_lines, table, _catalog_job_dir(spark, f"merge_{table}", catalog_dir))


def merge_title_basics(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _merge(spark, catalog_dir, "title_basics")


def merge_title_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _merge(spark, catalog_dir, "title_ratings")


def merge_title_crew(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _merge(spark, catalog_dir, "title_crew")


def merge_name_basics(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _merge(spark, catalog_dir, "name_basics")


def title_changes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return loading.title_changes(c.title_basics, c.dump_lines)


def rating_history(spark: SparkSession, catalog_dir: str) -> DataFrame:
    table = CommittedTable(spark, job_dir(spark, "history", "rating_history"))
    table.replace(loading.rating_history(_dump_lines(spark, catalog_dir)))
    return table.read()


def export_catalog_tsv(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Write the catalog as dump lines; the rows are the lines as written, line breaks inside values included."""
    c = _cat(spark, catalog_dir)
    lines = loading.export_lines({t: c.table(t) for t in schemas.CATALOG})
    out = f"{job_dir(spark, 'export')}/run={uuid.uuid4().hex}"
    loading.write_export(lines, out)
    return lines


def reports_from_text_files(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The four reports from text files, here the catalog's own export; invalid lines are left out."""
    c = _cat(spark, catalog_dir)
    out = job_dir(spark, "text_reports", uuid.uuid4().hex)
    loading.write_export(loading.export_lines({t: c.table(t) for t in schemas.CATALOG}), f"{out}/dumps")
    files = {t: f"{out}/dumps/source={schemas.SOURCE_OF_TABLE[t]}" for t in schemas.CATALOG}
    return refresh.reports_from_text_files(spark, files, f"{out}/reports", mode="quarantine")


# --- cleaning and denormalizing -------------------------------------------


def _published(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """The rows as the job's result table, read back."""
    table = CommittedTable(spark, job_dir(spark, job))
    table.replace(rows)
    return table.read()


def standardize_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _published(spark, "standard_titles", cleaning.standardize_titles(_cat(spark, catalog_dir).title_basics))


def publish_clean_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Publish the four cleaned tables as one set and return their rows in one table."""
    c = _cat(spark, catalog_dir)
    release = CommittedSet(spark, job_dir(spark, "clean_catalog"))
    cleaned = cleaning.clean_catalog({t: c.table(t) for t in schemas.CATALOG})
    rows = cleaning.as_one_table({t: release.stage(t, table) for t, table in cleaned.items()})
    release.commit()
    return rows


def title_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    found = documents.title_documents(c.title_basics, c.title_ratings, c.title_crew, c.name_basics)
    return _published(spark, "title_documents", found)


def weekly_vote_gainers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return charts.weekly_vote_gainers(c.title_basics, c.title_ratings, c.dump_lines)


# --- analytics ------------------------------------------------------------


def namesake_groups(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.namesake_groups(_cat(spark, catalog_dir).name_basics)


def dual_role_people(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.dual_role_people(_cat(spark, catalog_dir).title_crew)


def profession_cohorts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.profession_cohorts(_cat(spark, catalog_dir).name_basics)


def person_career_span(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.person_career_span(c.title_basics, c.title_crew)


def directors_by_decade_top(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.directors_by_decade_top(c.title_basics, c.title_crew)


def director_writer_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.director_writer_pairs(_cat(spark, catalog_dir).title_crew)


def genre_cooccurrence(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.genre_cooccurrence(_cat(spark, catalog_dir).title_basics)


def genre_decade_trend(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.genre_decade_trend(_cat(spark, catalog_dir).title_basics)


def decade_type_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.decade_type_counts(_cat(spark, catalog_dir).title_basics)


def runtime_by_decade(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.runtime_by_decade(_cat(spark, catalog_dir).title_basics)


def genre_vote_share(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.genre_vote_share(c.title_basics, c.title_ratings)


def genre_rating_rollup(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.genre_rating_rollup(c.title_basics, c.title_ratings)


def rating_percentile_in_decade(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.rating_percentile_in_decade(c.title_basics, c.title_ratings)


def rating_histogram(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.rating_histogram(c.title_basics, c.title_ratings)


def unrated_titles_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.unrated_titles_by_type(c.title_basics, c.title_ratings)


def top_titles_per_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.top_titles_per_genre(c.title_basics, c.title_ratings)


def title_genre_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.title_genre_pairs(_cat(spark, catalog_dir).title_basics)


def title_credits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return analytics.title_credits(_cat(spark, catalog_dir).title_crew)


def rated_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.rated_titles(c.title_basics, c.title_ratings)


def orphan_crew_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.orphan_crew_ids(c.title_crew, c.name_basics)


def orphan_title_refs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.orphan_title_refs(c.title_basics, c.title_ratings, c.title_crew, c.name_basics)


def duplicate_rows_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return analytics.duplicate_rows_report({t: c.table(t) for t in schemas.CATALOG})


def similar_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ten most similar titles of every title, by genres and people."""
    c = _cat(spark, catalog_dir)
    return similarity.similar_titles(c.title_basics, c.title_crew)


def misspelled_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Titles that were probably entered twice, their names one typo apart."""
    c = _cat(spark, catalog_dir)
    return typos.misspelled_titles(c.title_basics, c.title_crew)


def concurrent_series(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The three most voted rivals of every series."""
    c = _cat(spark, catalog_dir)
    return series.concurrent_series(c.title_basics, c.title_ratings)


# --- approximate ----------------------------------------------------------


def approx_person_title_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return sketches.approx_person_title_counts(_cat(spark, catalog_dir).title_crew)


def approx_distinct_people_by_decade(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return sketches.approx_distinct_people_by_decade(c.title_basics, c.title_crew)


def approx_rating_quantiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return sketches.approx_rating_quantiles(c.title_basics, c.title_ratings)


# --- network --------------------------------------------------------------


def collaboration_components(spark: SparkSession, catalog_dir: str) -> DataFrame:
    shared_dir(spark)
    return network.collaboration_components(_cat(spark, catalog_dir).title_crew)


def separation_degrees(spark: SparkSession, catalog_dir: str) -> DataFrame:
    shared_dir(spark)
    return network.separation_degrees(_cat(spark, catalog_dir).title_crew)


def person_rank(spark: SparkSession, catalog_dir: str) -> DataFrame:
    shared_dir(spark)
    return network.person_rank(_cat(spark, catalog_dir).title_crew)


def person_rank_top(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The hundred most central people, with their names."""
    shared_dir(spark)
    c = _cat(spark, catalog_dir)
    return network.person_rank_top(network.person_rank(c.title_crew), c.name_basics)


def crew_cores(spark: SparkSession, catalog_dir: str) -> DataFrame:
    shared_dir(spark)
    return network.crew_cores(_cat(spark, catalog_dir).title_crew)


def crew_teams(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The hundred teams of three or more people with most common titles."""
    return teams.crew_teams(_cat(spark, catalog_dir).title_crew)


# --- model ----------------------------------------------------------------


def predict_title_rating(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return model.predict_title_rating(c.title_basics, c.title_ratings)


# --- batch entry points ---------------------------------------------------


def run_reports(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return refresh.run_reports(spark, {t: c.table(t) for t in schemas.CATALOG}, job_dir(spark, "reports"))


def daily_refresh(spark: SparkSession, catalog_dir: str, day: dt.date | None = None) -> DataFrame:
    """Merge the dump lines up to a day into the refreshed catalog and recompute the reports.

    Without `day` it takes the last day on which lines arrived. Runs for the
    same catalog folder continue from each other, with the lines of any days
    between them; the first one merges everything up to its day.
    """
    c = _cat(spark, catalog_dir)
    tables = {t: c.table(t) for t in schemas.CATALOG}
    out = _catalog_job_dir(spark, "refresh", catalog_dir)
    if day is None:
        newest = c.dump_lines.agg(F.max(F.unix_seconds("received_at"))).first()[0]
        day = dt.date(1970, 1, 1) + dt.timedelta(seconds=newest or 0)
    return refresh.daily_refresh(spark, tables, c.dump_lines, out, day)


# --- report steps over whole tables ---------------------------------------


def filter_title_types(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.filter_title_types(_cat(spark, catalog_dir).title_basics)


def filter_year_range(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.filter_year_range(_cat(spark, catalog_dir).title_basics)


def filter_year_periods(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.filter_year_periods(_cat(spark, catalog_dir).title_basics)


def filter_high_rated(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.filter_high_rated(_cat(spark, catalog_dir).title_ratings)


def filter_not_null(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Crew rows that list directors."""
    return steps.filter_not_null(_cat(spark, catalog_dir).title_crew, "directors")


def project_columns(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """People narrowed to (nconst, director) as the director report uses them."""
    return steps.project_columns(_cat(spark, catalog_dir).name_basics, {"nconst": "nconst", "director": "primaryName"})


def explode_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.explode_genres(_cat(spark, catalog_dir).title_basics)


def explode_directors(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.explode_directors(_cat(spark, catalog_dir).title_crew)


def union_crew_roles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.union_crew_roles(_cat(spark, catalog_dir).title_crew)


def join_title_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return steps.join_title_ratings(c.title_basics, c.title_ratings)


def join_director_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    c = _cat(spark, catalog_dir)
    return steps.join_director_ratings(c.title_ratings, c.title_crew)


def join_person_names(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per-person in-period title counts with names (null names as '')."""
    c = _cat(spark, catalog_dir)
    counts = reports.person_title_counts(c.title_basics, c.title_crew)
    return steps.join_person_names(counts, c.name_basics, "name", "")


def semi_join_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ratings of titles from 1900-2029 that have genres."""
    c = _cat(spark, catalog_dir)
    scope = steps.filter_not_null(steps.filter_year_range(c.title_basics), "genres")
    return steps.semi_join_ratings(c.title_ratings, scope)


def semi_join_crew(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Crew rows of titles from the three crew periods."""
    c = _cat(spark, catalog_dir)
    return steps.semi_join_crew(c.title_crew, steps.filter_year_periods(c.title_basics))


def distinct_credits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.distinct_credits(_cat(spark, catalog_dir).title_crew)


def min_support(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Decade and genre groups with at least five rated contributions."""
    c = _cat(spark, catalog_dir)
    return steps.min_support(reports.decade_genre_weighted_rating(c.title_basics, c.title_ratings), 5)


def decade_bucket(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.decade_bucket(_cat(spark, catalog_dir).title_basics)


def period_weight(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.period_weight(_cat(spark, catalog_dir).title_basics)


def coalesce_scalars(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.coalesce_scalars(_cat(spark, catalog_dir).name_basics)


def coalesce_arrays(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.coalesce_arrays(_cat(spark, catalog_dir).title_crew)


def null_marker_columns(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.dump_fields(_cat(spark, catalog_dir).dump_lines)


def validate_records(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steps.validate_records(_cat(spark, catalog_dir).dump_lines)
