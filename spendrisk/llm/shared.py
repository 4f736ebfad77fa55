"""Which hashed parts of texts occur more than once in a whole collection.

Sending every part through a shuffle as a row would cost many times the text. Here a
task sends, for some megabytes of text, one row to each bucket with 4-byte prints
packed together. The bucket's task finds the prints that occur again and answers in one
row, and the answers of all buckets are added up for each text. Two
different parts may share a print, in about one of two thousand cases when a bucket
gets two million of them: a part called shared need not be, a part that is shared is
never missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendrisk.llm.tokens import Texts, text_slices
from spendrisk.session import shuffle_partitions


def find_shared(texts: DataFrame, parts: Callable[[Texts], tuple[np.ndarray, np.ndarray]], places: bool = False, frequent: int = 1 << 30) -> DataFrame:
    """``row, n_parts, n_shared`` of each text that has parts, and on request ``places``.

    ``texts`` has ``row`` (a unique number) and ``text``. ``parts`` gives the hashes of
    some texts' parts and the bounds of each text's. ``places`` lists the shared
    parts of a text by their number in it; number ``k`` stands as ``-1 - k`` where the
    part occurs over ``frequent`` times.
    """
    buckets = min(shuffle_partitions(texts.sparkSession), 1 << 16)

    def send(batches):
        for batch in batches:
            for row, some in text_slices(batch.column("text")):
                hashes, bounds = parts(some)
                count = np.diff(bounds)
                bucket = (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                prints = hashes.astype(np.uint32)[order]
                owner = np.repeat(np.arange(len(count)), count)[order]
                place = (order - bounds[owner]).astype(np.int32)
                rows = batch.column("row").slice(row, len(count)).to_numpy()
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                found = []
                for b in np.flatnonzero(np.diff(ends)).tolist():
                    part = slice(ends[b], ends[b + 1])
                    first = np.flatnonzero(np.diff(owner[part], prepend=-1))
                    found.append((
                        b, int(rows[0]), rows[owner[part][first]].tobytes(), np.diff(first, append=ends[b + 1] - ends[b]).astype(np.int32).tobytes(),
                        prints[part].tobytes(), place[part].tobytes() if places else b"",
                    ))
                columns = list(zip(*found, strict=True)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, pa.int64()) for c in columns[:2]], *[pa.array(c, pa.binary()) for c in columns[2:]]],
                    ["bucket", "sender", "rows", "counts", "prints", "places"],
                )

    def whole(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def compare(table: pa.Table) -> pa.Table:
        counts, prints = whole(table, "counts", np.int32), whole(table, "prints", np.uint32)
        order = np.argsort(prints)
        same = prints[order[1:]] == prints[order[:-1]]
        shared = np.zeros(len(prints), np.int32)
        shared[order[1:][same]] = shared[order[:-1][same]] = 1
        n_shared = np.add.reduceat(shared, np.cumsum(counts) - counts).astype(np.int32)
        parts = lambda values, sizes: pa.array([v.tobytes() for v in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())
        texts_sent = [len(x) // 8 for x in table.column("rows").to_pylist()]
        prints_sent = np.array([len(x) // 4 for x in table.column("prints").to_pylist()])
        out = {"sender": table.column("sender"), "rows": table.column("rows"), "counts": table.column("counts")}
        out |= {"shared": parts(n_shared, texts_sent), "places": table.column("places")}
        if places:
            ends = np.cumsum(prints_sent)
            found = np.diff(np.append(0, np.cumsum(shared))[np.append(0, ends)])
            first = np.flatnonzero(np.append(True, ~same))
            often = np.zeros(len(prints), bool)
            often[order] = np.repeat(np.diff(first, append=len(prints)) > frequent, np.diff(first, append=len(prints)))
            place = whole(table, "places", np.int32)
            out["places"] = parts(np.where(often, -1 - place, place)[shared > 0], found)
        return pa.table(out)

    def add_up(table: pa.Table) -> pa.Table:
        rows, place = np.unique(whole(table, "rows", np.int64), return_inverse=True)
        shared = whole(table, "shared", np.int32)
        total = lambda values: pa.array(np.bincount(place, weights=values, minlength=len(rows)).astype(np.int64))
        out = {"row": pa.array(rows), "n_parts": total(whole(table, "counts", np.int32)), "n_shared": total(shared)}
        if places:
            owner, found = np.repeat(place, shared), whole(table, "places", np.int32)
            bounds = np.append(0, np.cumsum(out["n_shared"].to_numpy())).astype(np.int32)
            out["places"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found[np.lexsort((found, owner))]))
        return pa.table(out)

    sent = texts.select("row", "text").mapInArrow(
        send, "bucket long, sender long, rows binary, counts binary, prints binary, places binary"
    )
    answers = sent.groupBy("bucket").applyInArrow(
        compare, "sender long, rows binary, counts binary, shared binary, places binary"
    )
    schema = "row long, n_parts long, n_shared long" + ", places array<int>" * places
    return answers.groupBy("sender").applyInArrow(add_up, schema)
