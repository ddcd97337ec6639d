"""Groups of people connected through shared flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.operators.components import connected_components
from rosterspan.operators.groups import join_groups
from rosterspan.storage import stage


def find_connected_crews(worked_legs: DataFrame) -> DataFrame:
    """Return the minimum person id and the size of each person's connected component, per bid period.

    Everyone on a flight is linked to a single crew member. This yields the same components as
    linking all pairs, with only one edge per person on each flight.
    """
    flight_keys = ["bid_period", "flight_leg_id"]
    crew_legs = stage(worked_legs.select(*flight_keys, "person_id"), "aboard")
    flight_crews = crew_legs.where("flight_leg_id IS NOT NULL")
    hubs = flight_crews.groupBy(*flight_keys).agg(F.min("person_id").alias("peer"))
    edges = join_groups(flight_crews, hubs, flight_keys).withColumnRenamed(
        "person_id", "node"
    )
    components = connected_components(edges, ["bid_period"]).withColumnRenamed(
        "node", "person_id"
    )

    group_keys = ["bid_period", "component"]
    members = (
        crew_legs.select("bid_period", "person_id")
        .distinct()
        .join(components, ["bid_period", "person_id"], "left")
        .withColumn("component", F.coalesce("component", "person_id"))
    )
    groups = members.groupBy(*group_keys).agg(
        F.min("person_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_groups(members, groups, group_keys).drop("component")
