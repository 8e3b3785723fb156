"""Run a job from the command line: ``python -m tilewright JOB SOURCE OUTPUT [options]``.

``python -m tilewright query NAME SOURCE OUTPUT`` writes the result of a built-in query.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tilewright import plans
from tilewright.jobs import (
    chips,
    export,
    ingest,
    overviews,
    projected_labels,
    supervised,
    tile_model,
    unsupervised,
)
from tilewright.ml.classifier import decision_tree, logistic_regression, random_forest
from tilewright.operators.catalog import COLLECTION_BANDS
from tilewright.schemas import LAYERS
from tilewright.session import build_session
from tilewright.sinks.tables import write_table
from tilewright.streaming import runners

JOBS = (
    ingest.ingest_scenes,
    ingest.validate_labels,
    projected_labels.recover_labels,
    ingest.update_catalog,
    supervised.classify_land_cover,
    tile_model.classify_tiles,
    supervised.train_model,
    supervised.score_imagery,
    unsupervised.cluster_land_cover,
    overviews.scene_overviews,
    overviews.render_composites,
    chips.build_chip_dataset,
    export.export_scenes,
    export.export_projected,
    export.export_tiles,
    runners.follow_files,
    runners.follow_ready_scenes,
    runners.follow_best_scenes,
    runners.follow_land_cover,
    runners.follow_clear_cells,
    runners.follow_cells,
)
CLASSIFIERS = {
    "tree": decision_tree,
    "forest": random_forest,
    "logistic": logistic_regression,
}


def size_in_cells(text: str) -> tuple[int, int]:
    """Parse a size such as 256x256 into (columns, rows)."""
    cols, rows = map(int, text.split("x"))
    return cols, rows


# Each job exposes only the options that match its function's parameters.
OPTIONS = {
    "band": {"help": "the band to use"},
    "bins": {"type": int, "help": "the number of histogram bins"},
    "classes": {"type": int, "nargs": "+", "help": "the IGBP classes of the sites"},
    "classifier": {"choices": CLASSIFIERS},
    "collection": {"choices": COLLECTION_BANDS},
    "crs": {"help": "an EPSG code or PROJ4 text"},
    "dims": {"type": size_in_cells, "help": "the size of each raster, such as 256x256"},
    "every": {"help": "keep running and take a batch this often, such as '5 minutes'"},
    "k": {"type": int, "help": "the number of clusters"},
    "label_crs": {"help": "the EPSG code or PROJ4 text that the labels were drawn in"},
    "layers": {"nargs": "+", "choices": LAYERS},
    "mask_clouds": {
        "action": "store_true",
        "help": "leave cloudy cells without a class",
    },
    "merge": {"action": "store_true", "help": "put all scenes into one raster"},
    "shrink": {"type": int, "help": "divide the sides of the maps by this"},
    "size": {"type": size_in_cells, "help": "the size of a chip, such as 50x50"},
    "tile_size": {"type": int, "help": "the side of a tile in cells"},
    "trained": {"help": "the output location of train-model"},
}


def discover_queries() -> Iterator[Callable]:
    """Yield the public functions in :mod:`tilewright.plans` that take ``(spark, folder, ...)``."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, query in vars(importlib.import_module(module_info.name)).items():
            is_public = inspect.isfunction(query) and not name.startswith("_")
            if is_public and list(inspect.signature(query).parameters)[:2] == [
                "spark",
                "folder",
            ]:
                yield query


def _store_query(
    query: Callable, spark: SparkSession, source: str, output: str
) -> None:
    """Write a query's result table to ``output``, alongside any files and reports it produces."""
    takes_output = "output" in inspect.signature(query).parameters
    write_table(
        query(spark, source, output) if takes_output else query(spark, source), output
    )


def _add_command(subparsers, function: Callable, job: Callable) -> None:
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=docstring.splitlines()[0].replace("%", "%%"),
        description=docstring,
        argument_default=argparse.SUPPRESS,
    )
    command.set_defaults(job=job)
    command.add_argument("source", help="the folder of the archive")
    command.add_argument("output", help="the folder to write to")
    command.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    for name in inspect.signature(function).parameters:
        if name in OPTIONS:
            command.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per query under ``query``."""
    parser = argparse.ArgumentParser(prog="tilewright")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job, job)
    query_parser = subparsers.add_parser(
        "query", help="Store the result of a ready-made query."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for query in discover_queries():
        _add_command(query_subparsers, query, partial(_store_query, query))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tilewright").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(pair.split("=", 1) for pair in options.pop("conf"))
    )
    if "classifier" in options:
        options["classifier"] = CLASSIFIERS[options["classifier"]]()
    options.pop("job")(spark, **options)
