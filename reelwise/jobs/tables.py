"""Names of the tables shared between jobs."""

RAW_RATINGS = "raw_ratings"
RAW_MOVIES = "raw_movies"
RAW_USERS = "raw_users"

CLEAN_RATINGS = "clean_ratings"
CLEAN_MOVIES = "clean_movies"
CLEAN_USERS = "clean_users"

GOLD = "gold_recommendations"
GOLD_AMENDMENTS = "gold_amendments"

RAW_TABLES = {"ratings": RAW_RATINGS, "movies": RAW_MOVIES, "users": RAW_USERS}
CLEAN_TABLES = {"ratings": CLEAN_RATINGS, "movies": CLEAN_MOVIES, "users": CLEAN_USERS}
