"""Dataset preparation and segmentation for street images with hand-labelled, 32-class masks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat,
    count,
    format_string,
    lit,
    substr,
    transform,
    when,
)

from modelyard.functions.pixels import ImageShape
from modelyard.functions.strings import file_name, file_number
from modelyard.learning.segmentation import DEPTH, segment, train_segmenter
from modelyard.operators.joins import attach_columns, join_lookup
from modelyard.operators.masks import UNKNOWN, classes_to_colours, mask_to_classes
from modelyard.operators.ordering import with_position
from modelyard.operators.pictures import blend, filter_by_shape, concat_horizontal
from modelyard.operators.sequences import zip_by_rank
from modelyard.plans.scenes.files import to_image_rows, is_png_under, with_training_flag
from modelyard.runtime import (
    materialize,
    small_table,
    ensure_min_partitions,
    run_concurrently,
)
from modelyard.sources.manifests import format_path_line, read_manifest
from modelyard.sources.output import OutputStore

STILLS, MASKS = "street/stills/", "street/masks/"
SHAPE = ImageShape(36, 48)
# RGB mask colours, indexed by class ID (0 to 31).
COLOURS = [
    (64, 128, 64),
    (192, 0, 128),
    (0, 128, 192),
    (0, 128, 64),
    (128, 0, 0),
    (64, 0, 128),
    (64, 0, 192),
    (192, 128, 64),
    (192, 192, 128),
    (64, 64, 128),
    (128, 0, 192),
    (192, 0, 64),
    (128, 128, 64),
    (192, 0, 192),
    (128, 64, 64),
    (64, 192, 128),
    (64, 64, 0),
    (128, 64, 128),
    (128, 128, 192),
    (0, 0, 192),
    (192, 128, 128),
    (128, 128, 128),
    (64, 128, 192),
    (0, 0, 64),
    (0, 64, 64),
    (192, 64, 128),
    (128, 128, 0),
    (192, 128, 192),
    (64, 0, 64),
    (192, 192, 0),
    (0, 0, 0),
    (64, 192, 0),
]
PALETTE = {colour: class_id for class_id, colour in enumerate(COLOURS)}
VOID_CLASS = 30


def convert_masks(
    files: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Convert masks of the expected shape to ``classes``. Unknown colours are counted and mapped to the void class.

    Writes single-channel ``class_masks`` and lists the ``rejected`` files with their dimensions.
    """
    masks = files.filter(is_png_under(MASKS))
    with_classes = ensure_min_partitions(masks).select(
        "path",
        shape.matches().alias("accepted"),
        mask_to_classes(shape.pixels(), PALETTE).alias("found"),
    )
    classes = transform(
        "found",
        lambda class_id: when(class_id == UNKNOWN, VOID_CLASS).otherwise(class_id),
    )
    unknown_count = array_size("found") - array_size(array_remove("found", UNKNOWN))
    converted = materialize(
        with_classes.withColumns(
            {"classes": classes, "unknown_count": unknown_count}
        ).drop("found")
    )
    output.table("rejected", filter_by_shape(masks, shape)[1])
    output.pictures(
        "class_masks",
        to_image_rows(
            converted.filter("accepted"), "classes", shape._replace(channels=1)
        ),
    )
    return converted


def write_pair_manifest(
    files: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Pair the sorted images with the sorted accepted masks by position and write them to ``manifest``.

    A missing file misaligns all later pairs, as flagged by ``names_match``; ``pair_by_name`` avoids this problem.
    """
    images = files.filter(col("path").startswith(STILLS)).select("path")
    masks = files.filter(is_png_under(MASKS) & shape.matches()).select(
        col("path").alias("label_path")
    )
    entries = zip_by_rank(images, materialize(masks), ["path"], ["label_path"]).select(
        "path",
        "position",
        "label_path",
        format_path_line("path", "label_path").alias("line"),
        file_name("path").eqNullSafe(file_name("label_path")).alias("names_match"),
    )
    entries = materialize(entries)
    output.manifest("manifest", entries, "line", ["position"])
    written_entries = read_pair_manifest(files.sparkSession, output.latest("manifest"))
    image_count, mask_count = written_entries.agg(
        count("path"), count("label_path")
    ).first()
    output.report("listing", stills=image_count, masks=mask_count)
    return entries


def read_pair_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``label_path`` of each manifest entry."""
    return read_manifest(spark, path).withColumnRenamed("label", "label_path")


def pair_by_name(files: DataFrame, shape: ImageShape = SHAPE) -> DataFrame:
    """Return ``path``, ``pixels`` and ``mask`` for each valid image that has a valid mask with the same name."""
    images = files.filter(is_png_under(STILLS) & shape.matches()).select(
        "path", "pixels"
    )
    image_path = concat(lit(STILLS), substr("path", lit(len(MASKS) + 1))).alias("path")
    masks = files.filter(is_png_under(MASKS) & shape.matches()).select(
        image_path, col("pixels").alias("mask")
    )
    return attach_columns(images, masks, "path").filter("mask IS NOT NULL")


def overlay_masks(files: DataFrame, shape: ImageShape = SHAPE) -> DataFrame:
    """Blend each image with its mask, both additively (``added``) and with 3:7 weights (``mixed``)."""
    return pair_by_name(files, shape).select(
        "path",
        blend("pixels", "mask").alias("added"),
        blend("pixels", "mask", 3, 7, 10).alias("mixed"),
    )


def build_review_sheets(
    files: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Concatenate the n-th mask and n-th image side by side, ordered by frame number, and write them to ``sheets``."""
    usable = files.filter(is_png_under("street/") & shape.matches())
    paths = materialize(usable.select("path"))

    def select_numbered_paths(folder: str, kind: str) -> DataFrame:
        frame_number = file_number("path", f"{folder}frame_", ".png").alias(
            f"{kind}_no"
        )
        return paths.select(frame_number, col("path").alias(f"{kind}_path")).dropna()

    masks = select_numbered_paths(MASKS, "mask")
    images = select_numbered_paths(STILLS, "still")
    pairs = materialize(
        zip_by_rank(masks, images, ["mask_no", "mask_path"], ["still_no", "still_path"])
    )
    # Exclude unmatched masks from the joins to avoid skew: their null join key would send them all to one task.
    pairs, unmatched = pairs.filter("still_path IS NOT NULL"), pairs.filter(
        "still_path IS NULL"
    )
    for folder, kind in ((MASKS, "mask"), (STILLS, "still")):
        pixels_by_path = usable.filter(is_png_under(folder)).selectExpr(
            f"path AS {kind}_path", f"pixels AS {kind}"
        )
        pairs = attach_columns(pairs, pixels_by_path, f"{kind}_path")
    pairs = pairs.unionByName(unmatched, allowMissingColumns=True)
    pixels = (
        concat_horizontal("mask", "still", shape).cast("array<int>").alias("pixels")
    )
    sheets = materialize(
        pairs.select(
            col("position").alias("sheet_no"), "mask_path", "still_path", pixels
        )
    )
    sheet_shape = shape._replace(width=2 * shape.width)
    output_path = _numbered("sheet", "sheet_no")
    output.pictures(
        "sheets",
        to_image_rows(
            sheets.filter("pixels IS NOT NULL"), "pixels", sheet_shape, output_path
        ),
    )
    return sheets


def train_street_model(
    pairs: DataFrame, output: OutputStore, depth: int = DEPTH, shape: ImageShape = SHAPE
) -> DataFrame | None:
    """Train the segmentation model on the first 90% of the pairs and return the held-out 10%.

    Writes ``checkpoints`` and logs the losses to ``metrics``. Returns None if the training split is empty.
    """
    labelled = pairs.select(
        "path", "pixels", mask_to_classes("mask", PALETTE, VOID_CLASS).alias("classes")
    )
    examples = with_training_flag(materialize(labelled))
    if examples is None:
        return None
    train_segmenter(
        examples,
        shape,
        len(COLOURS),
        output.metric_log(),
        output.path("checkpoints"),
        depth,
    )
    return examples.filter("NOT is_training")


def score_images(
    images: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Predict ``classes`` and ``colours`` for each image using the latest checkpoint.

    Writes each colour-coded prediction and its source image to ``predictions`` with the same file number.
    """
    segmented = segment(
        materialize(with_position(images, ["path"])), shape, output.path("checkpoints")
    )
    scored = materialize(
        segmented.withColumn("colours", classes_to_colours("classes", COLOURS))
    )
    predictions = to_image_rows(
        scored, "colours", shape, _numbered("prediction", "position")
    )
    originals = to_image_rows(scored, "pixels", shape, _numbered("still", "position"))
    output.pictures("predictions", predictions.union(originals))
    return scored.select("path", "classes", "colours")


def segment_streets(
    files: DataFrame, output: OutputStore, depth: int = DEPTH, shape: ImageShape = SHAPE
) -> DataFrame:
    """Train on a dataset's image-mask pairs and segment its held-out images."""
    held_out = train_street_model(pair_by_name(files, shape), output, depth, shape)
    if held_out is None:
        return small_table(
            output.spark, [], "path string, classes array<int>, colours array<int>"
        )
    return score_images(held_out, output, shape)


def run_prepare_streets(
    spark: SparkSession, files_table: str, output_dir: str, shape: ImageShape = SHAPE
) -> None:
    """Write the class masks, training manifest and side-by-side review sheets for a street dataset."""
    files = spark.read.parquet(files_table)
    output = OutputStore(spark, output_dir)
    run_concurrently(
        spark,
        lambda: convert_masks(files, output, shape),
        lambda: write_pair_manifest(files, output, shape),
        lambda: build_review_sheets(files, output, shape),
    )


def run_train_streets(
    spark: SparkSession,
    manifest: str,
    files_table: str,
    output_dir: str,
    depth: int = DEPTH,
    shape: ImageShape = SHAPE,
) -> None:
    """Train the street model on the images and colour masks listed in a manifest."""
    files = spark.read.parquet(files_table).filter(shape.matches())
    masks = files.select(col("path").alias("label_path"), col("pixels").alias("mask"))
    entries = join_lookup(
        read_pair_manifest(spark, manifest).dropDuplicates(["path"]),
        masks,
        ["label_path"],
    )
    pairs = attach_columns(entries, files.select("path", "pixels"), "path").dropna()
    if train_street_model(pairs, OutputStore(spark, output_dir), depth, shape) is None:
        raise ValueError(f"{manifest} lists too few usable pairs to train on.")


def run_score_streets(
    spark: SparkSession,
    manifest: str,
    files_table: str,
    output_dir: str,
    shape: ImageShape = SHAPE,
) -> DataFrame:
    """Segment the images listed in a manifest using the latest checkpoint in the output directory."""
    files = spark.read.parquet(files_table).filter(shape.matches())
    images = files.join(read_pair_manifest(spark, manifest), "path", "left_semi")
    return score_images(images, OutputStore(spark, output_dir), shape)


def _numbered(prefix: str, number_col: str) -> Column:
    return format_string(f"{prefix}_%d.png", number_col)
