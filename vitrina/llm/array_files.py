"""Sorted arrays in files that workers map into memory."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina import worker_cache
from vitrina.llm.stored import store

Shards = dict[int, str]
#: Rows held in a worker for one summary.
SUMMARY_ROWS = 500_000


def local_path(path: str) -> str:
    """The path under which every machine mounts a shared folder."""
    scheme, found, rest = path.partition(":")
    if found and scheme != "file":
        raise ValueError(f"memory mapping needs a mounted folder, not {path}")
    return "/" + (rest if found else path).lstrip("/")


def write_arrays(rows: DataFrame, kinds: dict[str, str], folder: str,
                 summary: Callable[[dict[str, np.ndarray]], pa.RecordBatch] | None = None, schema: str = "") -> tuple[Shards, DataFrame]:
    """Write the columns ``kinds`` of ``rows``, one file a column and ``shard``.

    Rows must lie together by ``shard`` and be sorted in it.  ``kinds`` gives
    each column's numpy type.  Files grow batch by batch, so a shard may exceed
    memory.  Returns the path stem of each shard and, of every SUMMARY_ROWS
    rows, what ``summary`` makes of them.  A repeated task writes new files.
    """
    names = ["shard", *kinds]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = pa.RecordBatch.from_pylist([], summarised) if summary else None

        def told(shard: int | None, stem: str | None, part: pa.RecordBatch | None) -> pa.RecordBatch:
            part = empty if part is None else part
            size = part.num_rows if part is not None else 0
            lead = size + (stem is not None)
            columns = [pa.array([None] * size + [shard] * (lead - size), pa.int32()), pa.array([None] * size + [stem] * (lead - size), pa.string())]
            if summary:
                columns += [pa.concat_arrays([column, pa.nulls(lead - size, column.type)]) for column in part.columns]
            return pa.RecordBatch.from_arrays(columns, ["file_shard", "stem", *(summarised.names if summary else [])])

        files, last, held, count = {}, None, [], 0
        for batch in batches:
            columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
            cuts = np.flatnonzero(np.diff(columns["shard"])) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if high == low:
                    continue
                if (shard := int(columns["shard"][low])) != last:
                    for file in files.values():
                        file.close()
                    last, stem = shard, f"{folder}/{uuid.uuid4().hex}"
                    files = {name: open(f"{stem}.{name}", "wb") for name in kinds}
                    yield told(shard, stem, None)
                for name, kind in kinds.items():
                    files[name].write(columns[name][low:high].astype(kind).tobytes())
            if summary:
                held.append({name: columns[name] for name in kinds})
                count += batch.num_rows
                if count > SUMMARY_ROWS:
                    yield told(None, None, summary(_joined(held)))
                    held, count = [], 0
        for file in files.values():
            file.close()
        if held:
            yield told(None, None, summary(_joined(held)))

    summarised = pa.schema([(part.split()[0], {"bigint": pa.int64()}[part.split()[1]]) for part in schema.split(", ")]) if summary else None
    os.makedirs(folder, exist_ok=True)
    written = store(rows.select(*names).mapInArrow(write, "file_shard int, stem string" + (f", {schema}" if schema else "")), "array-files")
    stems = {row.file_shard: row.stem for row in written.where("stem is not null").select("file_shard", "stem").collect()}
    return stems, written.where("stem is null").drop("file_shard", "stem")


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


@worker_cache(10_000)
def mapped(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


def find(stems: Shards, shards: np.ndarray, keys: np.ndarray, name: str) -> np.ndarray:
    """The position of each key in its shard's sorted column, or -1."""
    out = np.full(len(keys), -1, np.int64)
    order = np.lexsort((keys, shards))
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for part in np.split(order, cuts):
        if len(part) and (stem := stems.get(int(shards[part[0]]))):
            column, wanted = mapped(f"{stem}.{name}", "i8"), keys[part]
            at = np.minimum(np.searchsorted(column, wanted), len(column) - 1)
            out[part] = np.where(column[at] == wanted, at, -1)
    return out


def take(stems: Shards, shards: np.ndarray, places: np.ndarray, name: str, kind: str) -> np.ndarray:
    """The values of a column at ``places`` in their shards; 0 at -1."""
    out = np.zeros(len(places), kind)
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for part in np.split(order, cuts):
        part = part[places[part] >= 0]
        if len(part):
            out[part] = mapped(f"{stems[int(shards[part[0]])]}.{name}", kind)[places[part]]
    return out
