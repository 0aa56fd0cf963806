"""Stage completion markers that let a long-running job resume after an interruption."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shoptrail.settings import Settings
from shoptrail.sources import files
from shoptrail.sources.tables import compute_file_metadata_digest

log = logging.getLogger(__name__)


class StageRunner:
    """Runs a job's stages in order and skips those completed by an earlier run.

    A marker file, written when a stage completes, records the stage's dependencies: its settings and the run
    ID of the previous stage. A stage is rerun if it was interrupted, if one of its own settings or the input
    files have changed, or if an upstream stage was rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_paths: Sequence[str],
        settings: Settings,
    ) -> None:
        self._spark = spark
        self._folder = f"{output_dir}/_stages"
        self._settings = settings
        self._previous = compute_file_metadata_digest(spark, input_paths)

    def run(
        self, name: str, build: Callable[[], object], uses: Sequence[str] = ()
    ) -> None:
        """Call ``build`` to overwrite the stage's outputs, unless they are up to date.

        ``uses`` names the settings that the stage depends on.
        """
        marker_path = f"{self._folder}/{name}"
        fingerprint = json.dumps(
            {
                "after": self._previous,
                **{key: getattr(self._settings, key) for key in uses},
            }
        )
        run_id, _, stored_fingerprint = (
            files.read_text(self._spark, marker_path) or ""
        ).partition(" ")
        if stored_fingerprint == fingerprint:
            log.info("stage %s is already finished", name)
        else:
            log.info("stage %s starts", name)
            files.write_text(self._spark, marker_path, "unfinished")
            build()
            run_id = uuid.uuid4().hex
            files.write_text(self._spark, marker_path, f"{run_id} {fingerprint}")
        self._previous = run_id

    def add_input(self, path: str) -> None:
        """Add the files at ``path`` as a dependency of all subsequent stages."""
        self._previous += compute_file_metadata_digest(self._spark, [path])
