"""Training, evaluation and inference jobs for the rating model.

Models are trained on active users' non-null ratings of catalog movies. Test rows are never used
for training, and predictions aren't clamped to the rating scale.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from tastemill.functions.vectors import unit_vector
from tastemill.operators.examples import catalog_examples, union_train_test
from tastemill.operators.explanations import explain_scores
from tastemill.operators.factorization import Factorization, fit, fit_movies, fold_in
from tastemill.operators.model import RatingModel, error_metrics, with_dense_keys
from tastemill.operators.preferences import (
    Preferences,
    load_preferences,
    resolved_ratings,
    valid_lists,
)
from tastemill.operators.ranking import global_top_n
from tastemill.operators.rating_tiles import RatingTiles
from tastemill.operators.recommend import rank_unlisted_by_model, model_lists
from tastemill.operators.top_scores import TOP, top_scores
from tastemill.plans.training_data import load_train_test_split
from tastemill.settings import (
    ACTIVE_USER_THRESHOLD,
    MIN_LIKED_RATING,
    DEFAULT_TOP_K,
    ListRules,
    ModelSettings,
    SplitSettings,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Fit the model on the training set, save it, and return its factors keyed by original id.

    Writes `user_factors`, `movie_factors` and `id_keys` in one transaction. `id_keys` holds dense
    indices so a serving system can store the factors as matrices. Load with `RatingModel.load`.
    """
    train, _ = load_train_test_split(spark, data_dir, split, active_over)
    store = TableStore(spark, output_dir)
    with store.transaction():
        model = fit(train, settings).save(store)
        factors = model.factors().withColumnRenamed("rows_count", "train_rows")
        store.replace("id_keys", with_dense_keys(factors.drop("factors")))
    return factors


def training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Return the training RMSE at each iteration, for checking convergence."""
    train, _ = load_train_test_split(spark, data_dir, split, active_over)
    with RatingTiles(train) as tiles:
        factorization = Factorization(tiles, settings)
        iterations = range(1, settings.iterations + 1)
        errors = [
            factorization.iterate_until(iteration).squared_error()
            for iteration in iterations
        ]
    # Conflicting ratings for the same user-movie pair add irreducible error.
    rmse = sqrt((col("error") + col("within_pairs")) / col("train_rows"))
    return (
        train.groupBy("user_id", "movie_id")
        .agg(count("*").alias("rows"), (count("*") * var_pop("rating")).alias("within"))
        .agg(F.sum("rows").alias("train_rows"), F.sum("within").alias("within_pairs"))
        .where(col("train_rows") > 0)
        .select("*", posexplode(lit(errors)).alias("index", "error"))
        .select(
            (col("index") + 1).alias("iteration"),
            "train_rows",
            rmse.alias("train_rmse"),
        )
    )


def score_held_out(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Score the test set. Cold-start rows (user or movie unseen in training) get a null score."""
    train, test = load_train_test_split(spark, data_dir, split, active_over)
    scored = fit(train, settings).score(test)
    return scored.select(
        *test.columns, (col("status") != "scored").alias("is_cold"), "score"
    )


def evaluate_rating_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Report RMSE, R squared and the number of unscored rows on the test set."""
    train, test = load_train_test_split(spark, data_dir, split, active_over)
    train_rows = lit(train.count()).cast("long").alias("train_rows")
    scored = fit(train, settings).score(test)
    metrics = scored.agg(train_rows, count("*").alias("test_rows"), *error_metrics())
    return metrics.drop("scored_rows")


def score_requested_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Score each requested pair with the model in `model_dir`, or train one if none is given."""
    if model_dir is None:
        model = fit(
            load_train_test_split(spark, data_dir, split, active_over)[0], settings
        )
    else:
        model = RatingModel.load(TableStore(spark, model_dir))
    return model.score(
        read_table(spark, data_dir, "score_requests").drop("requested_at")
    )


def tune_rating_model(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: tuple[int, ...] = (10, 100),
    iteration_counts: tuple[int, ...] = (20, 30),
    regularization: float = ModelSettings.regularization,
    split: SplitSettings = SplitSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Grid search ranks and iteration counts on one split, and flag the lowest test RMSE as best.

    Each rank is fitted once and evaluated at each iteration count. Ties are broken by lower rank,
    then fewer iterations.
    """
    train, test = load_train_test_split(spark, data_dir, split, active_over)
    trials = []
    with RatingTiles(train) as tiles:
        for rank in sorted(set(ranks)):
            factorization = Factorization(
                tiles, ModelSettings(rank, regularization=regularization)
            )
            for iterations in sorted(set(iteration_counts)):
                model = factorization.iterate_until(iterations).model()
                param_cols = lit(rank).alias("model_rank"), lit(iterations).alias(
                    "iterations"
                )
                trials.append(
                    _train_and_test_errors(model, train, test).select(*param_cols, "*")
                )
    order = [asc_nulls_last("test_rmse"), "model_rank", "iterations"]
    ranked = global_top_n(reduce(DataFrame.unionByName, trials), order, len(trials))
    return materialize(ranked.withColumn("is_best", col("place") == 1).drop("place"))


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = DEFAULT_TOP_K,
    liked_from: float = MIN_LIKED_RATING,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Compute precision@k and recall@k per user, treating liked test-set movies as relevant."""
    train, test = load_train_test_split(spark, data_dir, split, active_over)
    model = fit(train, settings)
    liked = (
        test.where(col("rating") >= liked_from).select("user_id", "movie_id").distinct()
    )
    liked_counts = liked.groupBy("user_id").agg(count("*").alias("liked_count"))
    users = materialize(model.users.join(liked_counts, "user_id"))
    user_hits = (
        model_lists(RatingModel(users, model.movies), train, list_length, TOP)
        .join(liked.withColumn("is_hit", lit(True)), ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            _collect_by_rank("movie_id").alias("recommended"),
            count("is_hit").alias("hits"),
        )
    )
    hits = coalesce("hits", lit(0)).cast("int")
    return users.join(user_hits, "user_id", "left").select(
        "user_id",
        "liked_count",
        coalesce("recommended", array()).alias("recommended"),
        hits.alias("hits"),
        (hits / list_length).alias(f"precision_at_{list_length}"),
        (hits / col("liked_count")).alias(f"recall_at_{list_length}"),
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preferences: Preferences | None = None,
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Compute user factors for each valid preference list, holding the movie factors fixed.

    Reads `movie_factors` from `output_dir`, first fitting them on all examples if the table is
    missing. Writes the user factors to `newcomer_factors`, and returns user and movie factors.
    """
    valid_prefs = valid_lists(
        load_preferences(spark, data_dir, preferences), list_rules
    )
    store = TableStore(spark, output_dir)
    return _fold_in_lists(store, data_dir, valid_prefs, settings, active_over).factors()


def recommend_for_newcomers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preferences: Preferences | None = None,
    list_length: int = DEFAULT_TOP_K,
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Return each new user's top and bottom movies from folded-in factors, without retraining.

    Uses `output_dir` as `fold_in_new_users` does, and also writes `newcomer_recommendations`.
    """
    valid_prefs = valid_lists(
        load_preferences(spark, data_dir, preferences), list_rules
    )
    store = TableStore(spark, output_dir)
    model = _fold_in_lists(store, data_dir, valid_prefs, settings, active_over)
    ranked = rank_unlisted_by_model(
        model, valid_prefs, read_table(spark, data_dir, "movie_catalog"), list_length
    )
    return store.replace("newcomer_recommendations", ranked)


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preferences: Preferences | None = None,
    list_length: int = DEFAULT_TOP_K,
    reasons: int = 3,
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Identify which of a new user's ratings contribute most to each recommendation's score.

    `contributions` and `other_contribution` sum to the score and may be negative. Uses
    `output_dir` as `fold_in_new_users` does, and also writes `explanations`.
    """
    valid_prefs = valid_lists(
        load_preferences(spark, data_dir, preferences), list_rules
    )
    store = TableStore(spark, output_dir)
    catalog = read_table(spark, data_dir, "movie_catalog")
    model = _fold_in_lists(store, data_dir, valid_prefs, settings, active_over)
    top_movies = rank_unlisted_by_model(model, valid_prefs, catalog, list_length).where(
        col("side") == "top"
    )
    user_ratings = resolved_ratings(valid_prefs, catalog)
    explanations = explain_scores(
        top_movies, user_ratings, model.movies, settings.regularization, reasons
    )
    return store.replace("explanations", explanations)


def similar_movies_by_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = DEFAULT_TOP_K,
    settings: ModelSettings = ModelSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Find each movie's nearest neighbors by cosine similarity of their factor vectors."""
    movies = fit_movies(_all_examples(spark, data_dir, active_over), settings)
    movie_id = col("movie_id")
    unit_factors = unit_vector("factors").alias("factors")
    neighbors = top_scores(
        movies.select(movie_id.alias("query_id"), unit_factors),
        movies.select(
            movie_id.alias("target_id"), unit_factors, lit(0).alias("priority")
        ),
        movies.select(movie_id.alias("query_id"), movie_id.alias("target_id")),
        list_length,
    )
    neighbor_lists = neighbors.groupBy(col("query_id").alias("movie_id")).agg(
        _collect_by_rank("target_id").alias("neighbor_ids"),
        _collect_by_rank("score").alias("similarities"),
    )
    return movies.join(neighbor_lists, "movie_id", "left").withColumns(
        {name: coalesce(name, array()) for name in ("neighbor_ids", "similarities")}
    )


def _all_examples(spark: SparkSession, data_dir: str, active_over: int) -> DataFrame:
    return catalog_examples(
        *read_tables(spark, data_dir, "ratings", "movie_catalog"), active_over
    )


def _fold_in_lists(
    store: TableStore,
    data_dir: str,
    valid_prefs: DataFrame,
    settings: ModelSettings,
    active_over: int,
) -> RatingModel:
    def fit_movie_factors() -> DataFrame:
        return fit_movies(_all_examples(store.spark, data_dir, active_over), settings)

    movie_factors = store.read_or_create("movie_factors", fit_movie_factors)
    user_ratings = resolved_ratings(
        valid_prefs, read_table(store.spark, data_dir, "movie_catalog")
    )
    user_factors = fold_in(user_ratings, movie_factors, settings.regularization)
    return RatingModel(store.replace("newcomer_factors", user_factors), movie_factors)


def _train_and_test_errors(
    model: RatingModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    is_test = col("is_test")
    squared_error = F.pow(col("rating") - col("score"), 2)
    return model.score(union_train_test(train, test)).agg(
        count_if(~is_test).alias("train_rows"),
        count(when(is_test, squared_error)).alias("scored_rows"),
        sqrt(avg(when(~is_test, squared_error))).alias("train_rmse"),
        sqrt(avg(when(is_test, squared_error))).alias("test_rmse"),
    )


def _collect_by_rank(col_name: str) -> Column:
    """Collect a group's `col_name` values into an array in rank order. Assumes small groups."""
    return sort_array(collect_list(struct("place", col_name)))[col_name]
