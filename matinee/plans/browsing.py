"""Batch processing of the site's lookup, search and listing requests."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import accounts, catalogue, search
from matinee.operators.joins import filter_by_keys
from matinee.operators.requests import distinct_requests
from matinee.plans.common import SEED
from matinee.sources.parquet import read_table
from matinee.tables import MOVIES, USERS, WEB_REQUESTS

TITLE_SEARCH_LIMIT = 10
DISCOVERY_CARD_COUNT = 30

_PAGED_SEARCH_COLUMNS = ("search_text", "page", "per_page")


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full movie card for each detail request that matches a catalogue movie."""
    requests = _read_requests(spark, data_dir, "detail", "movie_id")
    return catalogue.with_cards(requests, read_table(spark, data_dir, MOVIES))


def signed_in_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public record of each account that made an authenticated request."""
    account_ids = read_table(spark, data_dir, WEB_REQUESTS).selectExpr(
        "account_id AS id"
    )
    return filter_by_keys(read_table(spark, data_dir, USERS), "id", account_ids)


def accounts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the email of every login request to an account's public record."""
    logins = _read_requests(spark, data_dir, "login", "search_text").toDF(
        "request_id", "email"
    )
    return accounts.find_accounts_by_email(logins, read_table(spark, data_dir, USERS))


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of title or genre matches, with totals, per admin catalogue search."""
    return _search_movie_pages(spark, data_dir, "movie_search", search.MOVIE_FIELDS)


def browse_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of movies, with totals, per genre request."""
    return _search_movie_pages(spark, data_dir, "genre_browse", ("genres",))


def search_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of username or email matches, with totals, per admin account search."""
    requests = _read_requests(spark, data_dir, "account_search", *_PAGED_SEARCH_COLUMNS)
    users = read_table(spark, data_dir, USERS).select("id", *search.ACCOUNT_FIELDS)
    return search.paged_matches(requests, users, search.ACCOUNT_FIELDS)


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matching movies for each viewer title search."""
    requests = _read_requests(spark, data_dir, "title_search", "search_text")
    cards = catalogue.movie_cards(read_table(spark, data_dir, MOVIES))
    candidates = cards.select("id", "title", "poster_url")
    matches = search.first_matches(requests, candidates, ["title"], TITLE_SEARCH_LIMIT)
    return matches.withColumnRenamed("id", "movie_id")


def random_movies(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 30 random movie cards for the home page's discovery row."""
    return catalogue.sample_movies(
        read_table(spark, data_dir, MOVIES), DISCOVERY_CARD_COUNT, seed
    )


def catalogue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every movie's display fields."""
    return catalogue.catalogue_listing(read_table(spark, data_dir, MOVIES))


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all accounts for the admin list."""
    return accounts.paginate_accounts(read_table(spark, data_dir, USERS))


def _read_requests(
    spark: SparkSession, data_dir: str, route: str, *columns: str
) -> DataFrame:
    return distinct_requests(
        read_table(spark, data_dir, WEB_REQUESTS), [route], *columns
    )


def _search_movie_pages(
    spark: SparkSession, data_dir: str, route: str, search_fields: tuple[str, ...]
) -> DataFrame:
    movies = read_table(spark, data_dir, MOVIES).select("id", *search.MOVIE_FIELDS)
    pages = search.paged_matches(
        _read_requests(spark, data_dir, route, *_PAGED_SEARCH_COLUMNS),
        movies,
        search_fields,
    )
    return pages.withColumnRenamed("id", "movie_id").drop("genres")
