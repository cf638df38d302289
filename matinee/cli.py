"""The command line: ``python -m matinee JOB --source-dir ...``. A job's parameters are its options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from matinee.approximate import distinct, frequent, percentiles
from matinee.approximate.keywords import approx_film_keywords
from matinee.customers import favourites, history, lifecycle, tiers, timeline
from matinee.films import audiences, keywords, rankings
from matinee.incremental import keywords as keyword_upkeep
from matinee.incremental import lifecycle as lifecycle_upkeep
from matinee.incremental import rankings as ranking_upkeep
from matinee.incremental import recommendations as recommendation_upkeep
from matinee.incremental import tiers as tier_upkeep
from matinee.learning import lapse, segments, similarity, value, weights
from matinee.learning.categories import predicted_film_category
from matinee.learning.recommendations import learned_film_recommendations
from matinee.plans import build, catalog, publishing, refresh
from matinee.quality.audits import source_checks
from matinee.quality.checks import CheckFailed
from matinee.recommendations import coverage, evaluation, lists, similar, winback
from matinee.reports import categories, cohorts, payments, stores
from matinee.session import build_session
from matinee.sources import database, exports, feed
from matinee.sources.history import rental_history, rentals_as_of
from matinee.storage.warehouse import compact_table, read_table
from matinee.streaming.run import stream

JOBS: tuple[Callable[..., DataFrame], ...] = (
    exports.load_exports,
    database.extract_database,
    source_checks,
    feed.rental_feed_validation,
    feed.rental_feed_merge,
    rental_history,
    rentals_as_of,
    build.build_models,
    build.build_all_models,
    refresh.refresh_models,
    refresh.refresh_all_models,
    publishing.publish_names,
    publishing.models_by_name,
    publishing.check_models,
    catalog.model_catalog,
    catalog.describe_models,
    catalog.check_table,
    read_table,
    compact_table,
    categories.category_film_rentals,
    categories.category_top_films,
    categories.category_top_films_monthly,
    stores.customer_monthly_value,
    stores.customer_spend_bands,
    stores.store_value_core,
    stores.store_value_outliers,
    payments.payment_reconciliation,
    cohorts.tier_cohort_retention,
    history.customer_base_information,
    history.customer_watched_films,
    favourites.customer_favourites,
    favourites.customer_category_counts,
    favourites.customer_actor_counts,
    lifecycle.customer_lifecycle,
    lifecycle.customer_payment_ledger,
    lifecycle.customer_top_actors,
    tiers.customer_value_tiers,
    tiers.value_tier_cuts,
    timeline.customer_rental_timeline,
    rankings.film_totals,
    rankings.film_metrics,
    rankings.film_rankings,
    rankings.ranked_film_credits,
    keywords.film_keywords,
    keywords.film_keyword_index,
    keywords.film_keyword_families,
    audiences.film_shared_audience,
    audiences.next_film_transitions,
    audiences.film_flow_rank,
    lists.film_recommendations,
    lists.recommendation_reasons,
    lists.recommendations_weighted,
    lists.recommendations_all_customers,
    coverage.recommendation_candidate_counts,
    similar.customer_keyword_matches,
    similar.customer_keyword_reach,
    evaluation.recommendation_exposure,
    evaluation.recommendation_backtest,
    winback.lapsed_customer_offers,
    lifecycle_upkeep.refresh_lifecycle,
    lifecycle_upkeep.customer_lifecycle_incremental,
    lifecycle_upkeep.lifecycle_incremental_late_rows,
    lifecycle_upkeep.lifecycle_changed_customers,
    lifecycle_upkeep.lifecycle_after_corrections,
    tier_upkeep.refresh_value_tiers,
    tier_upkeep.value_tiers_incremental,
    ranking_upkeep.refresh_film_rankings,
    ranking_upkeep.film_rankings_incremental,
    keyword_upkeep.refresh_film_keywords,
    keyword_upkeep.film_keywords_incremental,
    recommendation_upkeep.refresh_recommendations,
    recommendation_upkeep.recommendation_changes,
    stream,
    percentiles.approx_value_tiers,
    percentiles.approx_store_spend_percentiles,
    distinct.approx_film_totals,
    distinct.approx_category_reach,
    frequent.approx_category_top_films,
    approx_film_keywords,
    weights.learned_match_weights,
    learned_film_recommendations,
    similarity.learned_film_similarity,
    predicted_film_category,
    value.predicted_customer_value,
    lapse.predicted_customer_lapse,
    segments.customer_taste_segments,
)


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter, get_type_hints(job)[parameter.name])
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to show (default: %(default)s)",
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    value_type = (*get_args(annotation), annotation)[0]
    if value_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        converter = datetime.fromisoformat if value_type is datetime else value_type
        parser.add_argument(
            flag,
            type=converter,
            nargs="*" if get_origin(annotation) is Sequence else None,
            **kwargs
        )


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> int:
    """Run one job. The exit status is 1 if a table fails its data quality checks."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    rows_to_show = options.pop("show")
    try:
        result = job(build_session(), **options)
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(rows_to_show, truncate=80)
    is_check_job = job in (catalog.check_table, publishing.check_models)
    return 1 if is_check_job and not result.where(~result.passed).isEmpty() else 0
