"""Job thresholds, model settings and their defaults."""

from dataclasses import dataclass

# Rating counts that a user must exceed to be active, and a movie to be popular.
ACTIVE_USER_THRESHOLD = 20
POPULAR_MOVIE_THRESHOLD = 10

# A movie is recent if it was released after this year.
RECENT_YEAR_CUTOFF = 2015

# The number of recommendations per list, and the minimum rating that counts as "liked".
DEFAULT_TOP_K = 20
MIN_LIKED_RATING = 4.0


@dataclass(frozen=True)
class GenreRule:
    """Filter for movies that have all of `with_genres` and none of `without_genres`."""

    with_genres: tuple[str, ...] = ()
    without_genres: tuple[str, ...] = ()


ACTION_GENRE_RULE = GenreRule(
    with_genres=("action",), without_genres=("comedy", "animation")
)


@dataclass(frozen=True)
class CurationRules(GenreRule):
    """Selection criteria for the movies and users in a curated dataset.

    Movies in `exempt_ids` keep their stored year, regardless of the year in their title.
    """

    without_genres: tuple[str, ...] = ("documentary", "animation")
    after_year: int = RECENT_YEAR_CUTOFF
    catalog_size: int = 500
    active_over: int = ACTIVE_USER_THRESHOLD
    questionnaire_size: int = 50
    exempt_ids: tuple[int, ...] = ()


@dataclass(frozen=True)
class RatingScale:
    """Valid ratings: multiples of `rating_step` from `lowest_rating` to `highest_rating`."""

    lowest_rating: float = 0.5
    highest_rating: float = 5.0
    rating_step: float = 0.5

    def __post_init__(self) -> None:
        if self.rating_step <= 0 or self.lowest_rating > self.highest_rating:
            raise ValueError("The rating scale must rise, in positive steps")


@dataclass(frozen=True)
class ListRules(RatingScale):
    """Validation rules for a preference list: at least `least_rated` ratings, all on the scale."""

    least_rated: int = 10


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split that holds out about `test_share` of the user-movie pairs."""

    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(f"test_share must be from 0 to 1, not {self.test_share}")


@dataclass(frozen=True)
class ModelSettings:
    """Matrix factorization hyperparameters."""

    rank: int = 100
    iterations: int = 30
    regularization: float = 0.1
    start_seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")


@dataclass(frozen=True)
class Shortlists:
    """Approximate top-k search settings. Increasing either factor trades speed for accuracy.

    The number of user clusters is `leader_factor` times the square root of the number of users.
    Each cluster gets `shortlist_factor` times k candidates, where k is the requested list length.
    """

    leader_factor: int = 1
    shortlist_factor: int = 10


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger settings for a stream.

    Without `poll_interval`, the stream processes the files available at startup and then stops.
    With an interval such as "1 minute", it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None
