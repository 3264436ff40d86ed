"""Schemas of the rating logs and the fixed genre vocabulary."""

from pyspark.sql import types as T

RATINGS_DDL = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
TAGS_DDL = "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT"
MOVIES_DDL = "movie_id BIGINT, raw_title STRING, genres STRING"
MESSAGE_DDL = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"

# Columns of a message topic as the Kafka source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The column that it adds when headers are asked for.
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))

SNAPSHOT_COLUMNS = ["row_key", "snapshot_ms", "movie_id", "mean_rating", "time"]
SNAPSHOT_PARTITIONS = ["snapshot_date", "run_id", "batch_id"]

# The eighteen catalog genres, exactly as the catalog spells them.
GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]
