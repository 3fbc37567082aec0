"""Run NumPy code on full text values in the executors' Python workers."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

import evenkeel
from evenkeel.sources.filesystem import SharedPath
from evenkeel.sources.workspace import scratch_path

# Chunking bounds the size of temporary arrays, regardless of Spark's Arrow batch size.
_CHUNK_BYTES = 400_000
_CHUNK_ROWS = 256


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[str]], object],
    result_type: pa.DataType,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF.

    ``batch_fn`` receives a list of strings and must return one value per string. Texts are never
    split or truncated. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_package(SparkSession.active().sparkContext)

    @arrow_udf(from_arrow_type(result_type))
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(chunk), result_type) for chunk in _iter_chunks(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    text = col(text) if isinstance(text, str) else text
    return map_texts_udf(text.cast("string").cast("binary"))


@functools.lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Zip this package and ship it to the workers, unless it was imported from an archive."""
    package_dir = Path(evenkeel.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    zip_path = f"{scratch_path(spark)}.zip"
    SharedPath(spark, zip_path).publish(buffer.getvalue())
    context.addPyFile(zip_path)


def _iter_chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, n_bytes = [], 0
    for value in texts:
        raw = value.as_py() or b""
        chunk.append(raw.decode(errors="replace"))
        n_bytes += len(raw)
        if n_bytes >= _CHUNK_BYTES or len(chunk) == _CHUNK_ROWS:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
