"""Read and write submission files: CSV with the header ``session_type,session,candidates``."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.events import OBJECTIVES
from shoptrail.functions.id_lists import count_tokens
from shoptrail.runtime import materialize
from shoptrail.sources import files
from shoptrail.sources.session_files import with_line_numbers

SUBMISSION = "submission"

# The log preserves rows exactly as submitted, including whitespace, line breaks, and null vs. empty strings.
_LOG_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# These characters are percent-encoded in the log so that each row stays on one line, which keeps files
# splittable, and no value collides with the null marker.
_LOG_ESCAPES = [(character, quote(character)) for character in "%\\\n\r\0"]


class SubmissionError(ValueError):
    """Raised when rows violate the submission format."""


def check_submission(df: DataFrame, k: int = 20) -> None:
    """Raise :class:`SubmissionError` unless each session has one row per objective, with at most ``k`` ids."""
    is_valid = (F.count("*") == len(OBJECTIVES)) & (
        F.max(count_tokens(F.col("candidates"))) <= k
    )
    for objective in OBJECTIVES:
        is_valid &= F.count_if(F.col("session_type") == objective) == 1
    invalid_row = (
        df.groupBy("session")
        .agg(is_valid.alias("is_sound"))
        .filter(~F.col("is_sound"))
        .first()
    )
    if invalid_row:
        raise SubmissionError(
            f"session {invalid_row.session} needs one row of at most {k} ids for each objective"
        )


def write_submission(df: DataFrame, output_dir: str, k: int = 20) -> DataFrame:
    """Validate the rows, overwrite the job's ``submission`` folder, and return the rows read back from it.

    Each task writes its own file with a header, so no task has to hold the whole submission.
    """
    df = materialize(df.select("session_type", "session", "candidates"))
    check_submission(df, k)
    path = files.claim_output_path(df.sparkSession, output_dir, SUBMISSION)
    df.write.csv(path, mode="overwrite", header=True)
    return read_submission(df.sparkSession, path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schemas.SUBMISSION, header=True, enforceSchema=False)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read one submission from a CSV file or a folder of CSV files. A header mismatch fails the job."""
    return _scan(spark, path).fillna("", ["candidates"])


def read_submission_as_log(spark: SparkSession, path: str, run_name: str) -> DataFrame:
    """Read one submission as submission log rows, adding ``run_name`` and a ``line_no`` in file order."""
    return with_line_numbers(_scan(spark, path)).withColumn("run_name", F.lit(run_name))


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        name: F.col(name) for name in ("run_name", "session_type", "candidates")
    }
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def write_submission_log(df: DataFrame, path: str) -> None:
    """Write the numbered rows of several submissions to a new CSV folder, escaped so every value round-trips."""
    df = df.select("line_no", "run_name", "session_type", "session", "candidates")
    _replace_in_string_columns(df, _LOG_ESCAPES).write.csv(path, **_LOG_CSV_OPTIONS)


def read_submission_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no, run_name, session_type, session, candidates`` from CSV files with that header."""
    df = spark.read.csv(
        path, schemas.SUBMISSION_LOG, enforceSchema=False, **_LOG_CSV_OPTIONS
    )
    return _replace_in_string_columns(
        df, ((encoded, character) for character, encoded in reversed(_LOG_ESCAPES))
    )
