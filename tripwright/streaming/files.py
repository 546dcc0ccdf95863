"""Stream monthly trip files that differ in their columns, some of them broken.

A stream of Parquet rows needs one schema for all files. Here the stream carries only the
paths of new files; each micro-batch opens its files with their own schemas, as a batch
load does, and refreshes the stored tables with them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import to_datetime
from tripwright.plans.jobs import store_file_status
from tripwright.plans.refresh import refresh_loads
from tripwright.sinks.tables import LOAD_COLUMN, Warehouse
from tripwright.sources.monthly import MonthlyFile, monthly_file_status, open_files, store_sound_files

MONTHLY_NAME = re.compile(r"(yellow|green)_tripdata_(\d{4})-(\d\d)[^/]*\.parquet.*")
#: Files that one micro-batch opens at most; their paths are all that the driver holds.
FILES_PER_BATCH = 200


def load_paths(wh: Warehouse, paths: list[str], batch: str, start, end) -> None:
    """Load the files at the given paths; note those that cannot be read and go on.

    A file is known by its path from its monthly name on, which covers files that were
    written as a folder of parts. Paths without a monthly name are ignored.
    """
    files = []
    for path in sorted(paths):
        found = MONTHLY_NAME.search(path)
        if found:
            month = dt.date(int(found[2]), int(found[3]), 1)
            files.append((path, MonthlyFile(found[0], found[1], month, "missing")))
    loads = [file.name for _, file in files]
    if not loads:
        return
    opened = store_sound_files(
        wh.spark, open_files(wh.spark, files),
        lambda rows: refresh_loads(wh, rows.withColumnRenamed("file_name", LOAD_COLUMN), loads, batch, start, end))
    last = to_datetime(end) - dt.timedelta(microseconds=1)
    store_file_status(wh, monthly_file_status(wh.spark, opened, start, last))


def stream_monthly_files(wh: Warehouse, folder: str, checkpoint: str, start, end,
                         files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load every file that is new in ``folder`` since the last run, then stop.

    Raw trips take all rows of a file; staged trips and the report cover the window
    [start, end). The checkpoint remembers the files, and a micro-batch that is repeated
    after a stop replaces what it had stored.
    """
    def load(batch: DataFrame, number: int) -> None:
        paths = [r.path for r in batch.select("path").collect()]  # at most files_per_batch
        load_paths(wh, paths, f"{checkpoint} {number}", start, end)

    # Only the path is selected, so no file is opened by the stream itself.
    (wh.spark.readStream.format("binaryFile")
     .schema("path string, modificationTime timestamp, length long, content binary")
     .option("maxFilesPerTrigger", files_per_batch)
     .load(f"{folder.rstrip('/')}/*_tripdata_*").select(F.col("path"))
     .writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(load).trigger(availableNow=True).start().awaitTermination())
