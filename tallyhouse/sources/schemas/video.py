"""Video subscription service schema: twelve tables covering users, titles, watch history and ratings."""

from tallyhouse.sources.table import Table, optional, required

SUBSCRIPTION_PLANS = Table(
    "subscription_plans",
    required("plan_id", "bigint"),
    optional("plan_name", "string", width=20),
    optional("monthly_fee", "int"),
    optional("max_devices", "int"),
    optional("max_quality", "string", width=10),
)

USERS = Table(
    "users",
    required("user_id", "bigint"),
    optional("user_name", "string", width=20),
    optional("gender", "string", width=1),
    optional("age", "int"),
    optional("city", "string", width=20),
    optional("joined_date", "date"),
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    required("subscription_id", "bigint"),
    optional("user_id", "bigint", parent="users"),
    optional("plan_id", "bigint", parent="subscription_plans"),
    optional("start_date", "date"),
    optional("status", "string", width=10),
)

GENRES = Table(
    "genres",
    required("genre_id", "bigint"),
    optional("genre_name", "string", width=20),
)

CONTENTS = Table(
    "contents",
    required("content_id", "bigint"),
    optional("title", "string", width=60),
    optional("content_type", "string", width=10),
    optional("release_year", "int"),
    optional("age_rating", "string", width=5),
    optional("critic_score", "int"),
)

CONTENT_GENRES = Table(
    "content_genres",
    required("id", "bigint"),
    optional("content_id", "bigint", parent="contents"),
    optional("genre_id", "bigint", parent="genres"),
)

EPISODES = Table(
    "episodes",
    required("episode_id", "bigint"),
    optional("content_id", "bigint", parent="contents"),
    optional("season", "int"),
    optional("episode_no", "int"),
    optional("runtime_min", "int"),
)

ACTORS = Table(
    "actors",
    required("actor_id", "bigint"),
    optional("actor_name", "string", width=20),
)

CONTENT_ACTORS = Table(
    "content_actors",
    required("id", "bigint"),
    optional("content_id", "bigint", parent="contents"),
    optional("actor_id", "bigint", parent="actors"),
    optional("role_type", "string", width=10),
)

DEVICES = Table(
    "devices",
    required("device_id", "bigint"),
    optional("device_type", "string", width=10),
)

WATCH_HISTORY = Table(
    "watch_history",
    required("watch_id", "bigint"),
    optional("user_id", "bigint", parent="users"),
    optional("content_id", "bigint", parent="contents"),
    optional("device_id", "bigint", parent="devices"),
    optional("watch_date", "date"),
    optional("watch_minutes", "int"),
    optional("completion_pct", "int"),
)

RATINGS = Table(
    "ratings",
    required("rating_id", "bigint"),
    optional("user_id", "bigint", parent="users"),
    optional("content_id", "bigint", parent="contents"),
    optional("score", "int"),
    optional("rated_date", "date"),
)

TABLES = (
    SUBSCRIPTION_PLANS,
    USERS,
    SUBSCRIPTIONS,
    GENRES,
    CONTENTS,
    CONTENT_GENRES,
    EPISODES,
    ACTORS,
    CONTENT_ACTORS,
    DEVICES,
    WATCH_HISTORY,
    RATINGS,
)
