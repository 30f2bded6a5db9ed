"""Listing entity resolution: listing ids that describe the same property.

The same home is listed under several ids: re-scrapes, other feeds, an
address upper-cased or double-spaced. Two ids are linked when rows of each
share a normalised address key (see ``functions.keys.address_key``); links
are transitive, so entities are the connected components of the id-address
graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.keys import address_key
from homescope.operators.components import connected_components


def listing_entity_resolution(listing: DataFrame, checkpoint: bool = True) -> DataFrame:
    """(listing_id, entity_id, group_size): entity_id is the group's smallest id.

    Group sizes come from a group-by joined back on entity_id rather than a
    window, so one very large entity is counted with partial aggregation
    instead of being gathered into a single task.
    """
    edges = listing.select("listing_id",
                           address_key("streetAddress", "zipcode").alias("address_key"))
    comps = connected_components(edges, "listing_id", "address_key", checkpoint=checkpoint)
    ids = listing.select("listing_id").distinct()
    labelled = ids.join(comps, "listing_id", "left").select(
        "listing_id", F.coalesce("component", "listing_id").alias("entity_id"))
    sizes = labelled.groupBy("entity_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "entity_id").select("listing_id", "entity_id", "group_size")
