"""Run one of the end-to-end jobs from the command line and print its reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallymap.functions.splits import SEED
from tallymap.jobs import maps, survival, videos
from tallymap.jobs.output import JobOutput

MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, whose arguments are named like the job's parameters."""
    parser = argparse.ArgumentParser(prog="tallymap", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(job: Callable[..., JobOutput], *inputs: str) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(job.__name__.replace("_", "-"), help=summary)
        for name in inputs:
            command.add_argument(name)
        command.add_argument(
            "--output", dest="output_folder", help="a new folder for the results"
        )
        command.set_defaults(job=job)
        return command

    for command in (
        add(videos.recommend_videos, "count_files", "feature_files"),
        add(videos.classify_hot_videos, "counts", "features"),
        add(survival.classify_survival, "passenger_files"),
    ):
        command.add_argument(
            "--seed", type=int, default=SEED, help="seed of the random split"
        )
    add(maps.points_in_polygons, "polygon_folder", "point_folder")
    add(maps.summarise_polygons, "polygon_folder", "point_folder")
    add(maps.point_envelope, "point_folder")
    close_points = add(maps.close_points, "first_folder", "second_folder")
    close_points.add_argument("--radius", type=float, default=argparse.SUPPRESS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in the session that ``spark-submit`` configured, or else in a local one."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallymap").setLevel(logging.INFO)
    job = arguments.pop("job")
    output = job(SparkSession.builder.appName("tallymap").getOrCreate(), **arguments)
    for name, report in sorted(output.reports.items()):
        print(name)
        report.orderBy(*report.columns).show(MAX_DISPLAY_ROWS, truncate=40)
    print(f"All tables and reports are in {output.folder}")


if __name__ == "__main__":
    main()
