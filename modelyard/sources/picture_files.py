"""Read and write image files. An image row has ``path``, ``height``, ``width``, ``channels`` and ``pixels``."""

import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.tensors import limit_arrow_batch_size
from modelyard.runtime import (
    materialize,
    scratch_path,
    small_table,
    shuffle_partition_count,
)
from modelyard.sources.filesystem import path_depth, make_dir

Encoder = Callable[[np.ndarray], bytes]
Decoder = Callable[[bytes], np.ndarray]

IMAGE_COLUMNS = ("height", "width", "channels", "pixels")
# The PNG signature, and the PNG colour types for greyscale, RGB and RGBA images, keyed by channel count.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_COLOUR_TYPES = {1: 0, 3: 2, 4: 6}
# Paths that Spark treats as hidden files or in-progress copies.
HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"


def encode_png(picture: np.ndarray) -> bytes:
    """Encode a height x width x channels array as a lossless 8-bit PNG."""
    height, width, channels = picture.shape
    unfiltered_rows = np.pad(
        picture.reshape(height, -1).astype(np.uint8), ((0, 0), (1, 0))
    )
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB", width, height, 8, PNG_COLOUR_TYPES[channels], 0, 0, 0
        ),
        b"IDAT" + zlib.compress(unfiltered_rows.tobytes()),
        b"IEND",
    ]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return PNG_SIGNATURE + b"".join(framed_chunks)


def encode_images(images_df: DataFrame, encoder: Encoder = encode_png) -> DataFrame:
    """Encode image rows, returning ``path`` and binary ``content`` columns."""
    limit_arrow_batch_size(images_df.sparkSession)

    def encode(
        heights: pa.Array, widths: pa.Array, channels: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        shapes = zip(heights.to_pylist(), widths.to_pylist(), channels.to_pylist())
        arrays = (
            values.values.to_numpy().astype(np.uint8).reshape(shape)
            for shape, values in zip(shapes, pixels)
        )
        return pa.array([encoder(array) for array in arrays], pa.binary())

    return images_df.select(
        "path", arrow_udf(encode, "binary")(*IMAGE_COLUMNS).alias("content")
    )


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under a directory shared by all executors.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    root = make_dir(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for batch in batches:
            targets = [
                _safe_join(base_path, path) for path in batch["path"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, targets)):
                filesystem.create_dir(parent)
            for target, content in zip(targets, batch["content"]):
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def write_images(
    images_df: DataFrame, output_dir: str, encoder: Encoder = encode_png
) -> None:
    """Encode each image row and write it to its ``path`` under ``output_dir``."""
    write_files(encode_images(images_df, encoder), output_dir)


def scan_images(
    spark: SparkSession,
    input_dir: str,
    glob: str = "*.png",
    decoder: Decoder | None = None,
) -> DataFrame:
    """Recursively read the files matching ``glob`` as image rows with a ``readable`` flag.

    Spark's image data source decodes the common formats. A custom ``decoder`` replaces it and must return a height x
    width x channels array. Files that fail to decode have null image columns.

    Spark's file scans skip empty and hidden files, so the directory is also listed on the executors. Hidden images
    are staged in the shared scratch directory under non-hidden names and scanned from there.
    """
    scans = [
        _scan_visible(spark, input_dir, glob, decoder).where(
            ~col("path").rlike(HIDDEN_PATH_PATTERN)
        )
    ]
    root = make_dir(spark, input_dir)
    skipped_df = _list_hidden_or_empty_files(spark, root, glob)
    hidden_df = skipped_df.where("size > 0")
    if not hidden_df.isEmpty():
        staging_dir = scratch_path(spark, "hidden")
        visible_path = regexp_replace("path", "([^/]+)", "x$1x")
        write_files(
            hidden_df.select(
                visible_path.alias("path"), _read_content(root, "path").alias("content")
            ),
            staging_dir,
        )
        staged_df = _scan_visible(spark, staging_dir, "*", decoder)
        scans.append(
            staged_df.withColumn("path", regexp_replace("path", "x([^/]+)x", "$1"))
        )
    scans.append(
        skipped_df.where("size = 0").select("path", lit(False).alias("readable"))
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans)


def _list_hidden_or_empty_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Return the ``path`` and ``size`` of matching hidden or empty files, using a breadth-first listing."""
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            rows = []
            for entry in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, directory))
            ):
                path = posixpath.join(directory, entry.base_name)
                is_skipped = fnmatchcase(entry.base_name, glob) and (
                    not entry.size or re.search(HIDDEN_PATH_PATTERN, path)
                )
                if entry.type == fs.FileType.Directory or (
                    entry.is_file and is_skipped
                ):
                    rows.append(
                        {"path": path, "size": entry.size if entry.is_file else None}
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    dirs_df = small_table(spark, [("",)], "path string")
    levels = []
    while num_dirs := dirs_df.count():
        repartitioned_df = dirs_df.repartition(
            min(num_dirs, shuffle_partition_count(spark))
        )
        levels.append(
            materialize(
                repartitioned_df.mapInArrow(list_directories, from_arrow_schema(schema))
            )
        )
        dirs_df = levels[-1].where("size IS NULL")
    return reduce(DataFrame.union, levels).where("size IS NOT NULL")


def _read_content(root: str, path_col: str) -> Column:
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = _resolve_filesystem(root)
        for path in (path for batch in batches for path in batch.to_pylist()):
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                yield pa.array([stream.read()], pa.binary())

    return arrow_udf(read, "binary")(path_col)


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    is_local = urlparse(root).scheme == "file"
    return (
        (fs.LocalFileSystem(), root.removeprefix("file:"))
        if is_local
        else fs.FileSystem.from_uri(root)
    )


def _scan_visible(
    spark: SparkSession, input_dir: str, glob: str, decoder: Decoder | None
) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter=glob)
    # Without coalescing, Spark would launch a task for every few dozen files, however small they are.
    files_df = (
        reader.format("binaryFile" if decoder else "image")
        .load(input_dir)
        .coalesce(shuffle_partition_count(spark))
    )
    decoded_df = (
        _decode_images(files_df, decoder) if decoder else _from_image_source(files_df)
    )
    relative_uri = regexp_replace(
        "uri", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{path_depth(spark, input_dir)}}}/", ""
    )
    path = url_decode(replace(relative_uri, lit("+"), lit("%2B")))
    return decoded_df.select(
        path.alias("path"), col("picture").isNotNull().alias("readable"), "picture.*"
    )


def _from_image_source(files_df: DataFrame) -> DataFrame:
    """Convert the image data source's BGR bytes to a ``picture`` struct in RGB order."""

    def bgr_to_rgb(data: pa.Array, channels: pa.Array) -> pa.Array:
        channel_orders = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
        images = [
            (
                np.frombuffer(content, np.uint8)
                .reshape(-1, count)[:, channel_orders[count]]
                .astype(np.int32)
                .ravel()
                if count in channel_orders
                else None
            )
            for content, count in zip(data.to_pylist(), channels.to_pylist())
        ]
        return pa.array(images, pa.list_(pa.int32()))

    pixels = arrow_udf(bgr_to_rgb, "array<int>")("data", "nChannels")
    image = F.struct(
        "height", "width", col("nChannels").alias("channels"), pixels.alias("pixels")
    )
    image_or_null = when(col("height") > 0, image)
    return files_df.select("image.*").select(
        col("origin").alias("uri"), image_or_null.alias("picture")
    )


def _decode_images(files_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode one image per output batch, since a batch of small files can exceed memory once decoded."""
    fields = zip(
        IMAGE_COLUMNS, [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
    )
    schema = pa.schema({"uri": pa.string(), "picture": pa.struct(fields)})

    def try_decode(content: bytes) -> tuple | None:
        try:
            image = np.atleast_3d(decoder(content))
            return *image.shape, image.astype(np.int32).ravel()
        except Exception:
            # A custom decoder may signal a corrupt file by raising any exception or by returning None.
            return None

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(*batch.columns):
                yield pa.record_batch(
                    [[uri.as_py()], [try_decode(content.as_py())]], schema
                )

    return files_df.select("_metadata.file_path", "content").mapInArrow(
        decode_partition, from_arrow_schema(schema)
    )


def _safe_join(base_path: str, path: str) -> str:
    if any(part in ("", ".", "..") for part in path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path.")
    return f"{base_path}/{path}"
