"""Reading tables and passing whole texts through tasks in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendrisk.llm.tokens import Texts, text_slices
from spendrisk.session import output_dir

# Tables that grow with the data are broadcast up to this size, and shuffled beyond.
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder of the run, for values that depend on how the input is split.

    Spark splits files by the cores it has at the time, so numbers taken from partitions
    can differ from one job to the next. Read from here they are the same in all.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcast if its rows of about ``row_bytes`` stay below the limit.

    ``df`` should be checkpointed, as it is counted first.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def map_texts(docs: DataFrame, measure: Callable[[Texts], dict], fields: str, keep: Sequence[str] = ("*",), column: str | None = None) -> DataFrame:
    """Add what ``measure`` finds in each whole text.

    ``measure`` takes some megabytes of texts and returns one array per new
    column, each with one value per text; ``fields`` declares these columns. The
    columns named in ``keep`` come back inside the struct ``doc``, so that names
    cannot clash. ``measure`` also gets the values of ``column``, if one is named.
    """
    packed = docs.select(F.struct(*keep).alias("doc"), "text", *([F.col(column).alias("value")] if column else []))
    schema = StructType([packed.schema["doc"], *StructType.fromDDL(fields)])
    names = schema.names[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                n = len(texts.offsets) - 1
                found = measure(texts, *([batch.column("value").slice(row, n).to_numpy()] if column else []))
                doc = batch.column("doc").slice(row, n)
                yield pa.RecordBatch.from_arrays([doc, *[pa.array(found[n]) for n in names]], ["doc", *names])

    return packed.mapInArrow(run, schema)
