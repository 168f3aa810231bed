"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_type_hints

from modelyard.functions.pixels import ImageShape
from modelyard.plans.accounts import chain
from modelyard.plans.accounts import models as accounts
from modelyard.plans.clicks import attribution, streams
from modelyard.plans.clicks.ingest import ingest_clicks
from modelyard.plans.files.ingest import ingest_csv
from modelyard.plans.frames import lanes, motion
from modelyard.plans.households import poverty
from modelyard.plans.listings import models as listings
from modelyard.plans.listings.ingest import ingest_listings
from modelyard.plans.parcels.queries import run_exploration
from modelyard.plans.passengers import survival
from modelyard.plans.pictures import classification, datasets, generation
from modelyard.plans.scenes import files, road, street
from modelyard.plans.steering import logs
from modelyard.plans.steering import models as steering
from modelyard.plans.stopping.curves import run_learning_curves
from modelyard.runtime import own_scratch
from modelyard.session import build_session

COMMANDS: dict[str, Callable] = {
    "csv-ingest": ingest_csv,
    "clicks-ingest": ingest_clicks,
    "clicks-attribution": attribution.run_attribution,
    "clicks-stream-hour-counts": streams.maintain_hour_counts,
    "clicks-stream-gaps": streams.emit_next_gaps,
    "listings-ingest": ingest_listings,
    "listings-features": listings.run_feature_matrix,
    "listings-bundles": listings.run_term_bundles,
    "listings-baseline": listings.run_baseline_model,
    "listings-deals": listings.run_deal_model,
    "learning-curves": run_learning_curves,
    "households-poverty": poverty.run_poverty_model,
    "households-rounds": poverty.run_round_comparison,
    "households-search": poverty.run_poverty_search,
    "passengers-survival": survival.run_survival_model,
    "accounts-baseline": accounts.run_baseline_model,
    "accounts-blend": accounts.run_blend_model,
    "accounts-stack": accounts.run_stacked_model,
    "accounts-fit": chain.run_fit_chain,
    "accounts-score": chain.run_score_accounts,
    "parcels-explore": run_exploration,
    "pictures-prepare": datasets.run_prepare_pictures,
    "pictures-digits": classification.run_digit_recognition,
    "pictures-dense-network": classification.run_dense_network,
    "pictures-softmax": classification.run_softmax_descent,
    "pictures-objects": classification.run_object_classifier,
    "pictures-autoencoder": generation.run_digit_autoencoder,
    "pictures-generator": generation.run_picture_generator,
    "scenes-decode": files.run_decode_folder,
    "street-prepare": street.run_prepare_streets,
    "street-train": street.run_train_streets,
    "street-score": street.run_score_streets,
    "road-prepare": road.run_prepare_roads,
    "road-segment": road.run_segment_roads,
    "steering-manifests": logs.run_angle_manifests,
    "steering-wheel-dataset": logs.run_wheel_dataset,
    "steering-split-frames": logs.run_frame_split,
    "steering-train": steering.run_train_steering,
    "steering-score": steering.run_score_steering,
    "steering-score-frames": steering.run_score_frames,
    "steering-transfer": steering.run_transfer_head,
    "steering-stream-smoothing": logs.emit_smoothed_angles,
    "frames-lanes": lanes.run_lane_detection,
    "frames-motion": motion.run_motion_pictures,
    "frames-camera-path": motion.run_camera_paths,
    "frames-stream-paint": lanes.emit_lane_paint,
    "frames-stream-changes": motion.emit_frame_changes,
}


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, program: str = "modelyard"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "modelyard",
) -> None:
    arguments = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    spark = build_session()
    with own_scratch(spark):
        jobs[arguments.pop("command")](spark, **arguments)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        hint = hints[parameter.name]
        option = "--" + parameter.name.replace("_", "-")
        arg_type = get_args(hint)[0] if get_args(hint) else hint
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif arg_type is ImageShape:
            parser.add_argument(
                option,
                type=ImageShape.parse,
                default=parameter.default,
                metavar="HEIGHTxWIDTH",
            )
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
