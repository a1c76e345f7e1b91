"""High watermarks that track how far each incremental job has read its source.

Watermarks are stored in an append-only commit table. For each name, the commit with the highest
``batch_id`` is current, so a watermark can be rewound or reset without losing its history.
"""

import hashlib
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, max_by, struct

from ledgerflow.schemas import WATERMARK_COMMIT_SCHEMA
from ledgerflow.sources.row_log import RowLog, entry_name

DEFAULT_WATERMARK_NAME = "step_hwm"
DEFAULT_WATERMARK_COLUMN = "step"

_COMMIT_ENTRY_PREFIX = "commit-"


class WatermarkConflictError(RuntimeError):
    """Raised when two runs started from the same watermark position."""

    def __init__(self, name: str, batch_id: int):
        super().__init__(
            f"Another run has committed batch {batch_id} of the mark {name!r}"
        )


class WatermarkColumnError(ValueError):
    """Raised when a watermark's stored value is for a different column than the one it tracks."""


class WatermarkPosition(NamedTuple):
    """The starting point of the next run: the batch ID to commit and the exclusive lower bound."""

    batch_id: int
    value: str | None


def open_commit_table(spark: SparkSession, path: str) -> RowLog:
    """Return the commit table at ``path``. The table is created on the first commit."""
    return RowLog(spark, path, WATERMARK_COMMIT_SCHEMA)


def get_current_watermarks(commits_df: DataFrame) -> DataFrame:
    """Return the latest commit for each watermark name."""
    commit = struct("batch_id", "expression", "value_type", "value")
    latest_df = commits_df.groupBy("name").agg(
        max_by(commit, "batch_id").alias("commit")
    )
    return latest_df.select("name", "commit.*")


@dataclass(frozen=True)
class Watermark:
    """A named watermark and the source column it tracks. Run only one job per name at a time.

    A value stored for a different column is rejected, as filtering on it would silently skip rows.
    ``takes_any_value`` disables this check for watermarks that name their column differently.
    """

    commits: RowLog
    name: str = DEFAULT_WATERMARK_NAME
    column: str = DEFAULT_WATERMARK_COLUMN
    takes_any_value: bool = False

    def position(self) -> WatermarkPosition:
        """Read the stored position. It changes only on commit, so failed runs do not affect it."""
        # Only the last log entry or a bulk-loaded commit can be current.
        last_entry = self.commits.last_name(self._entry_prefix)
        is_candidate = (entry_name() == last_entry) | ~entry_name().startswith(
            _COMMIT_ENTRY_PREFIX
        )
        commits_df = self.commits.read_entries(is_candidate).filter(
            col("name") == self.name
        )
        latest = (
            commits_df.select("batch_id", "expression", "value")
            .orderBy(desc("batch_id"))
            .first()
        )
        if latest is None:
            return WatermarkPosition(0, None)
        if (
            latest.value is not None
            and latest.expression != self.column
            and not self.takes_any_value
        ):
            raise WatermarkColumnError(
                f"The mark {self.name!r} holds a value of {latest.expression}, not of {self.column}. "
                "Reset it with 'mark --reset', set it with 'mark --set', or use another name."
            )
        return WatermarkPosition(max(latest.batch_id + 1, 0), latest.value)

    def check_open(self, batch_id: int) -> None:
        """Fail if another run has committed this batch since the position was read."""
        if self.commits.has(self._entry(batch_id)):
            raise WatermarkConflictError(self.name, batch_id)

    def commit(
        self, batch_id: int, value: str | None, value_type: str | None = None
    ) -> None:
        """Record that batch ``batch_id`` has loaded everything up to ``value``."""
        try:
            self.commits.add(
                self._entry(batch_id),
                name=self.name,
                batch_id=batch_id,
                expression=self.column,
                value_type=value_type,
                value=value,
            )
        except FileExistsError as error:
            raise WatermarkConflictError(self.name, batch_id) from error

    def move_to(self, value: str | None) -> None:
        """Set the watermark manually; ``None`` makes the next run read from the beginning."""
        self.commit(replace(self, takes_any_value=True).position().batch_id, value)

    def _entry(self, batch_id: int) -> str:
        return f"{self._entry_prefix}{batch_id:020}"

    @property
    def _entry_prefix(self) -> str:
        # Hash the name so that it is safe on any file system, including case-insensitive ones.
        return f"{_COMMIT_ENTRY_PREFIX}{hashlib.sha256(self.name.encode()).hexdigest()[:16]}-"
