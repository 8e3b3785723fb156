"""Scene validation, the first step of every job that reads band files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tilewright.functions.crs import is_utm
from tilewright.runtime import materialize_with_metrics
from tilewright.schemas import WINDOW
from tilewright.sinks.tables import write_table
from tilewright.sources.imagery import WHOLE, Imagery

_log = logging.getLogger(__name__)


def filter_usable_scenes(
    imagery: Imagery,
    scenes: DataFrame,
    bands: Sequence[str],
    report_path: str,
    utm_only: bool = False,
) -> DataFrame:
    """Return the scenes whose ``bands`` pass validation, with their grids and band file ``paths``.

    Rejected scenes do not fail the job. They are written to the table at ``report_path`` with a
    rejection reason.
    """
    rejection_reason = when(col("status") != WHOLE, col("status"))
    if utm_only:
        rejection_reason = rejection_reason.when(~is_utm("crs"), "not_utm")
    audited_scenes, n_scenes, n_rejected = materialize_with_metrics(
        imagery.audit(scenes, bands).withColumn("reason", rejection_reason),
        count("*"),
        count("reason"),
    )
    _log.info(
        "%d of %d scenes cannot be used; %s says why", n_rejected, n_scenes, report_path
    )
    rejected_scenes = audited_scenes.filter(col("reason").isNotNull())
    write_table(
        rejected_scenes.select("scene_id", "paths", "reason", "problems"), report_path
    )
    return audited_scenes.filter(col("reason").isNull()).select(
        "scene_id", "paths", *WINDOW
    )
