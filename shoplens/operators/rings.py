"""Rings of devices that claim coupons with shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.sources.scratch import stored

# Devices and accounts are the two kinds of vertices; devices sort first, so a ring is named by one.
DEVICE, ACCOUNT = "0", "1"


def abuse_rings(alerts: DataFrame) -> DataFrame:
    """(mid, ring_id, ring_devices, ring_accounts) for each device of ``alerts`` (mid, uids).

    Devices are in one ring if a chain of shared accounts joins them, however long.  ``ring_id`` is the
    least device id in the ring.  An account that very many devices share is only ever a key of
    partial aggregates, so its devices are never gathered."""
    pairs = stored(alerts.where("mid IS NOT NULL").select("mid", F.explode_outer("uids").alias("uid")).distinct(), "claims")
    device, account = F.concat(F.lit(DEVICE), "mid"), F.concat(F.lit(ACCOUNT), "uid")
    found = connected_components(pairs.where("uid IS NOT NULL").select(device.alias("a"), account.alias("b")))
    vertices = pairs.select(device.alias("id")).union(pairs.where("uid IS NOT NULL").select(account.alias("id"))).distinct()
    rings = stored(vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("ring")), "rings")
    is_device = F.col("id").startswith(DEVICE)
    sizes = rings.groupBy("ring").agg(F.count_if(is_device).alias("ring_devices"), F.count_if(~is_device).alias("ring_accounts"))
    return rings.where(is_device).join(sizes, "ring").select(
        F.substr("id", F.lit(2)).alias("mid"), F.substr("ring", F.lit(2)).alias("ring_id"), "ring_devices", "ring_accounts")
