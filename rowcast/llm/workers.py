"""Run NumPy code on text columns inside Spark tasks, in size-bounded chunks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rowcast
from rowcast.functions.sqltext import quoted
from rowcast.session import get_shared_folder
from rowcast.sources.storage import Storage

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**20
# Keep Arrow batches small, since several copies of each are held off-heap and in Python.
BATCH_BYTES = 2 * CHUNK_BYTES

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship rowcast to the executors once per SparkContext, so it need not be installed there.

    Also limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    package = Path(rowcast.__file__).parent
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        # Executors may be added at any time, so store the archive outside any scratch directory.
        storage = Storage(spark, get_shared_folder(spark))
        name = f"rowcast-{uuid.uuid4().hex}.zip"
        storage.write(name, zip_buffer.getvalue())
        sc.addPyFile(storage.uri(name))
    _prepared_contexts.add(sc)


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))
    )


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``max_bytes`` of ``texts`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_idx = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_idx, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], max_bytes):
            yield batch[rows]


def make_batch_builder(schema: str) -> Callable[[dict], pa.RecordBatch]:
    """Return a function for tasks to convert a column dict to a batch with this DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and return its output columns as a DataFrame."""
    prepare_workers(docs.sparkSession)
    build_batch = make_batch_builder(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (build_batch(func(chunk)) for chunk in iter_text_chunks(batches))

    return docs.withColumn("text", sanitise_text()).mapInArrow(map_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per text."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitise_text(column))
