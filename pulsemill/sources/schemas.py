"""Schemas for the source tables, star schema, marts and streaming tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# User attributes on each log row. Ties between rows with equal timestamps are broken in this order.
PROFILE_COLUMNS = ("gender", "age", "source", "os", "city", "country")
USER_ATTRIBUTES = (*PROFILE_COLUMNS, "exp_group")

_LOGGED_ATTRIBUTES = {
    "gender": INT,
    "age": INT,
    "os": STRING,
    "source": STRING,
    "country": STRING,
    "city": STRING,
    "exp_group": INT,
}

FEED_ACTIONS = _table(
    user_id=BIGINT, post_id=BIGINT, action=STRING, time=TIMESTAMP, **_LOGGED_ATTRIBUTES
)
MESSAGE_ACTIONS = _table(
    user_id=BIGINT, receiver_id=BIGINT, time=TIMESTAMP, **_LOGGED_ATTRIBUTES
)
EXPERIMENTS = _table(
    experiment=STRING,
    phase=STRING,
    control_group=INT,
    test_group=INT,
    start_date=DATE,
    end_date=DATE,
)
SPECIAL_DAYS = _table(kind=STRING, start_date=DATE, end_date=DATE)

FACT_DAILY_FEED = _table(
    date=DATE,
    user_id=BIGINT,
    first_view_time=TIMESTAMP,
    first_like_time=TIMESTAMP,
    last_view_time=TIMESTAMP,
    last_like_time=TIMESTAMP,
    posts=BIGINT,
    views=BIGINT,
    likes=BIGINT,
    avg_time_between_views=DOUBLE,
    avg_time_between_likes=DOUBLE,
    avg_view_to_like_seconds=DOUBLE,
)
FACT_DAILY_POSTS = _table(
    date=DATE,
    post_id=BIGINT,
    first_action_time=TIMESTAMP,
    last_action_time=TIMESTAMP,
    views=BIGINT,
    likes=BIGINT,
    unique_viewers=BIGINT,
    unique_likers=BIGINT,
    avg_time_between_views=DOUBLE,
    avg_time_between_likes=DOUBLE,
    avg_view_to_like_seconds=DOUBLE,
)
FACT_DAILY_MESSENGER = _table(
    date=DATE,
    user_id=BIGINT,
    first_sent_time=TIMESTAMP,
    last_sent_time=TIMESTAMP,
    users_sent=BIGINT,
    messages_sent=BIGINT,
    avg_time_between_messages_sent=DOUBLE,
    first_received_time=TIMESTAMP,
    last_received_time=TIMESTAMP,
    users_received=BIGINT,
    messages_received=BIGINT,
    avg_time_between_messages_received=DOUBLE,
)
FACT_USER_CONNECTIONS = _table(
    date=DATE, sender_id=BIGINT, receiver_id=BIGINT, messages_count=BIGINT
)

_STORED_ATTRIBUTES = {name: _LOGGED_ATTRIBUTES[name] for name in USER_ATTRIBUTES}

DIM_USERS = _table(user_id=BIGINT, **_STORED_ATTRIBUTES, version=DATE)
LIVE_USERS = _table(
    user_id=BIGINT, **_STORED_ATTRIBUTES, last_seen=TIMESTAMP, version=DATE
)
DIM_DATES = _table(
    date=DATE,
    day_of_week=INT,
    day_name=STRING,
    month=INT,
    month_name=STRING,
    quarter=INT,
    year=INT,
    is_weekend=BOOLEAN,
    week_number=INT,
)


def _mart_schema(*count_columns: str, **extra_columns: DataType) -> StructType:
    grain = {name: _LOGGED_ATTRIBUTES[name] for name in PROFILE_COLUMNS}
    return _table(
        date=DATE, **grain, **dict.fromkeys(count_columns, BIGINT), **extra_columns
    )


MART_APP_DAILY = _mart_schema(
    "total_users",
    "feed_only_users",
    "messenger_only_users",
    "both_services_users",
    "messenger_users",
    "new_users_lifetime_0",
    "users_lifetime_7d",
    "new_users_7_days_ago",
    "views",
    "likes",
    "messages_sent",
)
MART_FEED_DAILY = _mart_schema(
    "views",
    "likes",
    "posts",
    avg_view_to_like_seconds=DOUBLE,
    feed_users=BIGINT,
    feed_new_users_lifetime_0=BIGINT,
    feed_users_lifetime_7d=BIGINT,
    feed_new_users_7_days_ago=BIGINT,
    like_delay_sum=DOUBLE,
    like_delay_users=BIGINT,
)
MART_MESSENGER_DAILY = _mart_schema(
    "total_senders",
    "total_receivers",
    "all_receivers",
    "new_users_lifetime_0",
    "users_lifetime_7d",
    "new_messenger_users_7_days_ago",
    "messages_sent",
    avg_time_between_messages_sent=DOUBLE,
    message_gap_sum=DOUBLE,
    message_gap_users=BIGINT,
)

SLOT_METRICS = _table(
    slot_start=TIMESTAMP,
    users_feed=BIGINT,
    users_messenger=BIGINT,
    views=BIGINT,
    likes=BIGINT,
    ctr=DOUBLE,
    messages=BIGINT,
)
SLOT_ALERTS = _table(
    slot_start=TIMESTAMP,
    metric=STRING,
    value=DOUBLE,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
    direction=STRING,
)
