"""Dataset preparation and binary segmentation (road or not road) for road images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    lit,
    regexp_replace,
    transform,
    when,
)

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.pixels import ImageShape
from modelyard.functions.strings import extract_full_match_group, file_name, recode
from modelyard.learning.segmentation import DEPTH, segment, train_segmenter
from modelyard.operators.joins import attach_columns, union_tagged
from modelyard.operators.masks import (
    UNKNOWN,
    classes_to_colours,
    error_map,
    mask_to_classes,
    threshold_mask,
)
from modelyard.operators.metrics import (
    add_confusion_counts,
    add_mask_metrics,
    micro_average_mask_metrics,
)
from modelyard.operators.ordering import with_position
from modelyard.operators.pictures import preprocess_pixels
from modelyard.operators.sequences import zip_by_rank
from modelyard.plans.scenes.files import to_image_rows, is_png_under, with_training_flag
from modelyard.runtime import (
    map_concurrently,
    materialize,
    small_table,
    ensure_min_partitions,
)
from modelyard.sources.manifests import format_path_line
from modelyard.sources.output import OutputStore

STILLS = "road/stills/"
MASKS = "road/masks/"
TESTING = "road/testing/"
SHAPE = ImageShape(19, 62)
# Road categories: urban marked (um), urban multiple marked (umm) and urban unmarked (uu).
CATEGORY_PATTERN = "(um|umm|uu)"
ROAD, NOT_ROAD = 0, 1
# PALETTE maps mask colours to class IDs; COLOURS holds the display colour of each class.
PALETTE = {
    (255, 0, 255): ROAD,
    (0, 0, 255): ROAD,
    (255, 0, 0): NOT_ROAD,
    (0, 0, 0): NOT_ROAD,
}
COLOURS = [(255, 0, 255), (255, 0, 0)]
# Per-channel BGR means. Pretrained image networks expect these to be subtracted from their inputs.
BGR_MEANS = (103.939, 116.779, 123.68)
# Placeholder label path for unlabelled images, so that both manifests have two fields.
PLACEHOLDER_LABEL = "road/testing/umm_road_000000.png"
OUTPUT_FOLDERS = {"still": "train", "test": "test", "mask": "class_masks"}


def prepare_dataset(
    files: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Validate the road files and return each file's ``kind`` and ``status``, plus ``classes`` for valid masks.

    Writes accepted files to ``pictures``, in one directory per kind, and lists the rest in ``rejected``.
    """
    kind = (
        when(is_png_under(STILLS), "still")
        .when(is_png_under(TESTING), "test")
        .when(is_png_under(MASKS), "mask")
    )
    road_files = (
        ensure_min_partitions(files.filter(is_png_under("road/")))
        .withColumn("kind", kind)
        .filter("kind IS NOT NULL")
    )
    is_mask = col("kind") == "mask"
    is_ok = col("status") == "ok"
    with_classes = road_files.withColumn(
        "classes", mask_to_classes(when(is_mask, shape.pixels()), PALETTE)
    )
    status = when(~shape.matches(), "wrong_shape").when(
        array_contains("classes", UNKNOWN), "bad_colour"
    )
    validated = with_classes.withColumn("status", status.otherwise("ok"))
    validated = materialize(
        validated.withColumn("classes", when(is_ok, col("classes")))
    )

    output_path = concat_ws("/", recode("kind", OUTPUT_FOLDERS), file_name("path"))
    images = to_image_rows(
        validated.filter(is_ok & ~is_mask), "pixels", shape, output_path
    )
    class_masks = to_image_rows(
        validated.filter(is_ok & is_mask),
        "classes",
        shape._replace(channels=1),
        output_path,
    )
    output.pictures("pictures", images.union(class_masks))
    output.table(
        "rejected",
        validated.filter(~is_ok).select("path", "status", *ImageShape._fields),
    )
    return validated.select("path", "kind", "status", "classes")


def write_manifests(
    files: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Pair images and masks by position within each category, and list the test images.

    Writes ``train_manifest`` and ``test_manifest``.
    """
    paths = materialize(
        files.filter(is_png_under("road/") & shape.matches()).select("path")
    )

    def select_paths_with_category(folder: str, path_col: str) -> DataFrame:
        category = extract_full_match_group(
            "path", f"{folder}{CATEGORY_PATTERN}_.*"
        ).alias("category")
        return paths.select(category, col("path").alias(path_col)).dropna()

    images = select_paths_with_category(STILLS, "path")
    masks = select_paths_with_category(MASKS, "label_path")
    train = zip_by_rank(images, masks, ["path"], ["label_path"], ["category"]).drop(
        "position"
    )
    test = paths.filter(col("path").startswith(TESTING)).withColumn(
        "label_path", lit(PLACEHOLDER_LABEL)
    )
    combined = materialize(union_tagged({"train": train, "test": test}, tag="manifest"))
    entries = materialize(with_position(combined, ["category", "path"], ["manifest"]))

    def write_split_manifest(split: str) -> None:
        split_entries = entries.filter(col("manifest") == split)
        output.manifest(
            f"{split}_manifest",
            split_entries,
            format_path_line("path", "label_path"),
            ["position"],
        )

    map_concurrently(output.spark, write_split_manifest, ["train", "test"])
    return entries.select("path", "manifest", "position", "label_path")


def pair_by_name(files: DataFrame, shape: ImageShape = SHAPE) -> DataFrame:
    """Return each image with its ``mask_path`` and ``status``; only ``ok`` rows have ``pixels`` and ``mask`` set."""
    image_regex = rf"\A{STILLS}{CATEGORY_PATTERN}_[0-9]+\.png\z"
    mask_regex = rf"\A{MASKS}{CATEGORY_PATTERN}_road_([0-9]+\.png)\z"
    images = files.filter(is_png_under(STILLS) & col("path").rlike(image_regex))
    masks = files.filter(is_png_under(MASKS) & col("path").rlike(mask_regex)).select(
        regexp_replace("path", mask_regex, f"{STILLS}$1_$2").alias("path"),
        col("path").alias("mask_path"),
        shape.pixels().alias("mask"),
    )
    joined = attach_columns(
        images.select("path", shape.pixels().alias("pixels")), masks, "path"
    )
    is_ok = col("pixels").isNotNull() & col("mask").isNotNull()
    status = (
        when(col("mask_path").isNull(), "no_mask")
        .when(is_ok, "ok")
        .otherwise("unusable")
    )
    return joined.withColumns(
        {"status": status}
        | {name: when(is_ok, col(name)) for name in ("pixels", "mask")}
    )


def is_road(mask: ColumnLike) -> Column:
    """Return one boolean per pixel, true (road) where the mask's blue channel is non-zero."""
    return when(as_column(mask).isNotNull(), threshold_mask(mask, (0, 0, 1)))


def build_training_pairs(files: DataFrame, shape: ImageShape = SHAPE) -> DataFrame:
    """Build mean-subtracted BGR ``inputs`` and a 0/1 ``road`` mask for each image that has a usable mask."""
    inputs = preprocess_pixels(
        "pixels", shape, channel_order=(2, 1, 0), offsets=BGR_MEANS
    )
    road_mask = is_road("mask").cast("array<int>")
    return pair_by_name(files, shape).select(
        "path", "mask_path", "status", inputs.alias("inputs"), road_mask.alias("road")
    )


def score_predictions(
    pairs: DataFrame, output: OutputStore, shape: ImageShape = SHAPE
) -> DataFrame:
    """Evaluate each pair's boolean ``predicted`` mask against the ground truth and draw an error map on its ``pixels``.

    Writes ``error_maps`` and ``pooled_scores``, the metrics micro-averaged over all pixels.
    """
    with_counts = add_confusion_counts(
        pairs.withColumn("truth", is_road("mask")), "truth", "predicted"
    )
    error_maps = with_counts.select(
        "path",
        "tp",
        "fp",
        "fn",
        error_map("pixels", "truth", "predicted").alias("pixels"),
    )
    scored = materialize(add_mask_metrics(error_maps))
    output.pictures("error_maps", to_image_rows(scored, "pixels", shape))
    output.report(
        "pooled_scores", **micro_average_mask_metrics(scored).first().asDict()
    )
    return scored


def segment_roads(
    files: DataFrame, output: OutputStore, depth: int = DEPTH, shape: ImageShape = SHAPE
) -> DataFrame:
    """Train the road segmentation model and predict ``classes`` for the held-out and unlabelled images.

    Writes ``stills_without_mask``, ``checkpoints``, ``metrics``, colour-coded ``predictions`` and ``error_maps``
    for the held-out images.
    """
    all_pairs = materialize(pair_by_name(files, shape))
    output.table(
        "stills_without_mask", all_pairs.filter("status = 'no_mask'").select("path")
    )
    examples = with_training_flag(all_pairs.filter("status = 'ok'"))
    if examples is None:
        return small_table(
            output.spark, [], "path string, role string, classes array<int>"
        )
    ground_truth = transform(
        is_road("mask"),
        lambda is_road_pixel: when(is_road_pixel, ROAD).otherwise(NOT_ROAD),
    )
    metric_log = output.metric_log()
    checkpoint_dir = output.path("checkpoints")
    train_segmenter(
        examples.withColumn("classes", ground_truth),
        shape,
        len(COLOURS),
        metric_log,
        checkpoint_dir,
        depth,
    )

    held_out = examples.filter("NOT is_training").select("path", "pixels", "mask")
    unlabelled = files.filter(is_png_under(TESTING) & shape.matches()).select(
        "path", "pixels"
    )
    images = union_tagged({"valid": held_out, "test": unlabelled}, tag="role")
    scored = materialize(segment(images, shape, checkpoint_dir))
    output_path = concat_ws("/", "role", file_name("path"))
    output.pictures(
        "predictions",
        to_image_rows(
            scored, classes_to_colours("classes", COLOURS), shape, output_path
        ),
    )

    predicted_mask = transform("classes", lambda class_id: class_id == ROAD)
    score_predictions(
        scored.filter("role = 'valid'").withColumn("predicted", predicted_mask),
        output,
        shape,
    )
    pooled_scores = output.read_report("pooled_scores")
    metric_log.append(
        (1, "valid", metric, pooled_scores[metric])
        for metric in ("precision", "recall", "f1")
    )
    return scored.select("path", "role", "classes")


def run_prepare_roads(
    spark: SparkSession, files_table: str, output_dir: str, shape: ImageShape = SHAPE
) -> None:
    """Write the accepted images, class masks, and training and test manifests for a road dataset."""
    files = spark.read.parquet(files_table)
    output = OutputStore(spark, output_dir)
    prepare_dataset(files, output, shape)
    write_manifests(files, output, shape)


def run_segment_roads(
    spark: SparkSession,
    files_table: str,
    output_dir: str,
    depth: int = DEPTH,
    shape: ImageShape = SHAPE,
) -> DataFrame:
    """Train the road model and segment the held-out and unlabelled images in a road dataset."""
    return segment_roads(
        spark.read.parquet(files_table), OutputStore(spark, output_dir), depth, shape
    )
