"""Identity resolution for accounts linked by shared session IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import join_lookup


def find_linked_user_groups(channels: DataFrame) -> DataFrame:
    """Return each user with their group ID (the group's minimum user ID) and group size.

    A session's users are linked to its minimum user ID rather than pairwise, so the number of edges stays linear in
    the number of users, even for a widely shared session.
    """
    shared_sessions = (
        channels.groupBy("session_id")
        .agg(
            F.min("user_id").alias("least_user"),
            F.max("user_id").alias("greatest_user"),
        )
        .filter(col("least_user") < col("greatest_user"))
    )
    edges = join_lookup(channels, shared_sessions, ["session_id"]).select(
        "user_id", "least_user"
    )
    components = find_connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )

    users = channels.select("user_id").distinct().join(components, "user_id", "left")
    user_groups = users.withColumn("group_id", coalesce("group_id", "user_id"))
    with_sizes = join_lookup(user_groups, group_sizes, ["group_id"], "left")
    return with_sizes.select(
        "user_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
