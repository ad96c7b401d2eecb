"""Run vectorised functions over a text column inside Spark tasks, in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tradeloom.llm.texts import TextBatch
from tradeloom.session import make_scratch_path
from tradeloom.sources.filesystem import Location

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array]


def sanitize_text(column: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_by_size(
    rows: pa.Array, sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total size, excluding the first row, is below ``limit``."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(rows)]
    ):
        yield rows[start:end]


def iter_text_batches(
    strings: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield batches of about ``limit`` bytes without splitting any individual text."""
    return map(TextBatch, slice_by_size(strings, pc.binary_length(strings), limit))


def annotate_documents(
    documents: DataFrame,
    text_col: str,
    analyse: Callable[[TextBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``analyse`` to each batch of texts.

    Only the text column is sent to Python, results are streamed back per batch, and there is no
    shuffle.
    """
    ship_library(documents.sparkSession)
    limit_arrow_batch_size(documents.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for texts in iter_text_batches(strings):
                yield _to_struct_array(analyse(texts), fields)
        # Workers are reused, so allocators would otherwise retain peak memory into the next stage.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return with_struct_fields(
        documents, analyse_texts(sanitize_text(text_col)), result_type.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: list[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    Catalyst would inline a plain expression into every filter on its result. It does not inline
    generators, so wrapping the struct in one ensures it is evaluated only once.
    """
    other_cols = [_quote_identifier(name) for name in df.drop(*field_names).columns]
    return df.select(*other_cols, F.inline(F.array(struct)))


def filter_documents(
    documents: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    text_col: str = "text",
) -> DataFrame:
    """Return the rows ``transform`` marks as ``kept``, unchanged even if column names collide."""
    wrapped = documents.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text")
    )
    return transform(wrapped).where("kept").select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is already set explicitly.

    Several copies of each batch are held outside the JVM heap, where Spark does not track them.
    The 64 MB default suits narrow rows, which never reach the limit, but document batches do.
    """
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY, spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    )


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip archive in the shared scratch directory.

    Does nothing when running from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{make_scratch_path(spark, package_dir.name)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _to_struct_array(columns: Columns, fields: list[pa.Field]) -> pa.StructArray:
    batch = pa.record_batch(dict(columns)).select([field.name for field in fields])
    return batch.cast(pa.schema(fields)).to_struct_array()
