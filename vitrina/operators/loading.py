"""Loading records into a collection with success and failure tallies."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrina.sources.collections import Store, append_collection


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    succeeded: int
    failed: int
    collection: str | None = None
    rejects: str | None = None


def load_tallied(records: DataFrame, store: Store, name: str, fields: list[str],
                 loaded: str = "loaded", rejects_store: Store | None = None,
                 reject_fields: list[str] | None = None) -> LoadResult:
    """Append rows where ``loaded`` holds to collection ``name``.

    Succeeded and failed counts are observed on the way to the write, so the
    load itself is one pass over ``records``.  Failed rows, read in a second
    pass, go to an optional ``<name>_rejects`` collection with the fields needed
    to follow them up.  ``<name>_loads`` gets a row with the load's id, time and
    counts.
    A rerun appends again; nothing is deduplicated.
    """
    tally = Observation(f"load_{name}")
    observed = records.observe(
        tally,
        F.count_if(F.col(loaded)).alias("succeeded"),
        F.count_if(~F.col(loaded)).alias("failed"))
    append_collection(observed.filter(F.col(loaded)).select(*fields), store, name)
    metrics = tally.get
    append_collection(records.sparkSession.createDataFrame(
        [(uuid.uuid4().hex, datetime.now(timezone.utc), metrics["succeeded"], metrics["failed"])],
        "load_id string, loaded_at timestamp, succeeded bigint, failed bigint"), store, f"{name}_loads")
    rejects_name = None
    if rejects_store is not None and metrics["failed"]:
        rejects_name = f"{name}_rejects"
        append_collection(records.filter(~F.col(loaded)).select(*(reject_fields or records.columns)),
                          rejects_store, rejects_name)
    log.info("load into %s: %d succeeded, %d failed", name, metrics["succeeded"], metrics["failed"])
    return LoadResult(int(metrics["succeeded"]), int(metrics["failed"]),
                      store.location(name), rejects_store.location(rejects_name)
                      if rejects_name and rejects_store else None)
