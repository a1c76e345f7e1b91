"""A log that supports concurrent single-row appends, such as commits and run events."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.sources import filesystem
from ledgerflow.sources.literals import create_empty_df
from ledgerflow.sources.tables import ParquetTable

_SUFFIX = ".parquet"


def entry_name() -> Column:
    """Return the name of each row's log entry, for filtering in ``RowLog.read_entries``."""
    return substring_index("_metadata.file_name", _SUFFIX, 1)


class RowLog(ParquetTable):
    """A Parquet table whose *entries* are named single-row files.

    Unlike a Spark append, adding an entry is safe with concurrent writers. It also runs entirely
    on the driver, so it can still record executor failures.
    """

    def add(self, name: str, /, **values: object) -> None:
        """Add an entry; raise ``FileExistsError`` if the name already exists."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist([values], to_arrow_schema(self.schema)), buffer
        )
        filesystem.write_new_file(
            self.spark, self._file(name), buffer.getvalue().to_pybytes()
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return filesystem.exists(self.spark, self._file(name))

    def last_name(self, prefix: str) -> str | None:
        """Return the last entry name, in sort order, that starts with ``prefix``."""
        path = filesystem.get_last_glob_match(self.spark, self._file(f"{prefix}*"))
        return path and path.rpartition("/")[2].removesuffix(_SUFFIX)

    def read_entries(self, condition: Column) -> DataFrame:
        """Read the rows whose ``entry_name`` satisfies ``condition``. Other files are not opened."""
        if filesystem.exists(self.spark, self.path):
            return self.read().where(condition)
        return create_empty_df(self.spark, self.schema)

    def _file(self, name: str) -> str:
        return f"{self.path}/{name}{_SUFFIX}"
