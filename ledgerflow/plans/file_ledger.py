"""Ingest CSV files, using a file ledger to skip duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ledgerflow.operators.joins import lookup_join
from ledgerflow.schemas import BIGINT, INT, LOADED_TRANSACTION_SCHEMA, STRING, columns
from ledgerflow.sources.csv_files import compute_file_digests, read_by_header
from ledgerflow.sources.hidden_files import prepare_input_paths
from ledgerflow.sources.tables import BatchTable
from ledgerflow.workspace import materialize, scratch_folder

LOADED = "loaded"
DUPLICATE = "duplicate"
EMPTY = "empty"

_LEDGER_ENTRY_SCHEMA = columns(
    delivery_no=INT,
    file_name=STRING,
    status=STRING,
    original_delivery_no=INT,
    original_file_name=STRING,
    rows_loaded=BIGINT,
    digest=STRING,
)


class LedgeredSource:
    """A source table and a ledger of every file delivered to it, stored under one directory.

    Files are duplicates if they have the same non-blank lines in the same order, regardless of
    name. The ledger stores each file's digest, so earlier deliveries are never reread.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = columns(LOADED_TRANSACTION_SCHEMA, file_name=STRING)
        self.transactions = BatchTable(spark, f"{folder}/transactions", schema)
        self._entries = BatchTable(spark, f"{folder}/ledger", _LEDGER_ENTRY_SCHEMA)

    def ingest(self, input_path: str, delivery_no: int) -> None:
        """Ingest a delivery's new files as load ``delivery_no``, mapping columns by header name.

        Deliveries must arrive in order. The ledger is written last, so retrying an interrupted run
        overwrites its rows, and rerunning a completed delivery is a no-op.
        """
        committed_ids = self._entries.batch_ids()
        if delivery_no in committed_ids:
            return
        if self.transactions.batch_ids(before=delivery_no) != committed_ids:
            raise ValueError(
                f"Delivery {delivery_no} is out of order; finished are {committed_ids}"
            )

        paths = prepare_input_paths(self._spark, input_path)
        with scratch_folder(self._spark) as scratch_dir:
            files = compute_file_digests(self._spark, paths).withColumn(
                "delivery_no", lit(delivery_no)
            )
            entries = materialize(
                self._judged(materialize(files, scratch_dir), scratch_dir), scratch_dir
            )
            new_files = entries.filter(col("status") == LOADED).select("file_path")
            txns = lookup_join(
                read_by_header(self._spark, paths), new_files, "file_path"
            )
            txns = txns.withColumn("load_no", lit(delivery_no))
            self.transactions.write_batch(txns.drop("file_path"), delivery_no)
            self._entries.write_batch(
                entries.select(*_LEDGER_ENTRY_SCHEMA.names), delivery_no
            )

    def ledger(self) -> DataFrame:
        """Return one row per delivery and file with its status and, for duplicates, the original."""
        return self._entries.read().drop("digest")

    def _judged(self, files: DataFrame, scratch_dir: str) -> DataFrame:
        """Build ledger entries, marking the first file per digest (by delivery, name) as loaded."""
        file_key = struct("delivery_no", "file_name", "file_path")
        loaded_files = self._entries.read().filter(col("status") == LOADED)
        originals = (
            files.filter("lines > 1")
            .unionByName(loaded_files, allowMissingColumns=True)
            .groupBy("digest")
            .agg(F.min(file_key).alias("original"))
        )
        is_empty = col("original").isNull()
        is_original = col("original") == file_key
        duplicate_of = when(~is_original, col("original"))
        return lookup_join(
            files, materialize(originals, scratch_dir), "digest", "left"
        ).withColumns(
            {
                "status": when(is_empty, EMPTY)
                .when(is_original, LOADED)
                .otherwise(DUPLICATE),
                "original_delivery_no": duplicate_of["delivery_no"],
                "original_file_name": duplicate_of["file_name"],
                "rows_loaded": when(is_original, col("lines") - 1).otherwise(0),
            }
        )
