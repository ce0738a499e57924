"""Identity resolution: users who are linked by shared devices, such as a household or a public terminal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyloom.operators.graph.components import label_components, star_edges
from tallyloom.operators.graph.edges import assign_group_ids
from tallyloom.sources.scratch import materialize


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Return each user with their group ID (the group's minimum user ID) and its user and device counts."""
    links = materialize(
        events.select(col("user_id").alias("vertex"), "device_id")
        .dropna(subset="vertex")
        .distinct()
    )
    device_links = links.dropna(subset="device_id")
    # All users of a device are in the same group, so assign the device to its minimum user ID to count it once.
    min_user_per_device = device_links.groupBy("device_id").agg(
        F.min("vertex").alias("vertex")
    )
    users = (
        links.select("vertex")
        .unionByName(min_user_per_device, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(count("device_id").alias("devices"))
    )
    components = label_components(users, star_edges(device_links, ["device_id"]))
    groups = assign_group_ids(components, F.sum("devices").alias("devices"))
    return groups.toDF("user_id", "group_id", "group_users", "group_devices")
