"""Inputs and outputs of the version inventory: host lists, collected libraries, CSV export."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.operators.inventory import INVENTORY_COLUMNS
from driftkit.sources import store

# Header of the inventory export, in the order of the inventory columns.
EXPORT_HEADER = (
    "ComputerName", "FileVersion", "ProductVersion", "OriginalName",
    "FilePath", "FileDescription", "ProductName", "Status",
)

BYTES_AT_ONCE = 16_000_000
FILES_AT_ONCE = 1000
TASKS_PER_CORE = 4


def read_host_list(spark: SparkSession, source: str | Iterable[str]) -> DataFrame:
    """Hosts to inventory: a list of names, or a text file with one name per line.

    Blank lines and surrounding spaces are ignored.
    """
    if isinstance(source, str):
        df = spark.read.text(source).select(F.trim("value").alias("host"))
    else:
        df = spark.createDataFrame([(h,) for h in source], "host string").select(F.trim("host").alias("host"))
    return df.where(F.col("host") != "")


def _scan(spark: SparkSession, root: str, extension: str, skipped: bool) -> DataFrame:
    """The libraries below ``root`` that Spark's own readers skip, or the others.

    Neither the files nor their names pass through Spark's driver: one task
    lists the host folders, and each host's files are listed and read in the
    task that gets the host.
    """
    base = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", store.full_path(spark, root)))

    def hosts(batches):
        import pandas as pd
        from pyarrow import fs

        for _ in batches:
            storage, folder = fs.FileSystem.from_uri(base)
            found = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
            yield pd.DataFrame({"host": [f.base_name for f in found if f.type == fs.FileType.Directory]}, dtype=object)

    def read(batches):
        import pandas as pd
        from pyarrow import fs

        storage, folder = fs.FileSystem.from_uri(base)
        columns = ["host", "directory", "file_name", "content"]
        rows, size = [], 0
        for batch in batches:
            for host in batch["host"]:
                for found in storage.get_file_info(fs.FileSelector(f"{folder}/{host}", recursive=True)):
                    below = found.path[len(folder.rstrip("/")) + 1 :]
                    hidden = found.size == 0 or any(part[0] in "_." for part in below.split("/"))
                    if found.is_file and hidden == skipped and below.lower().endswith(f".{extension.lower()}"):
                        directory, _, name = below[len(host) + 1 :].rpartition("/")
                        with storage.open_input_stream(found.path) as file:
                            rows.append((host, directory, name, file.read()))
                        size += found.size
                        if size > BYTES_AT_ONCE or len(rows) >= FILES_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listed = spark.range(1, numPartitions=1).mapInPandas(hosts, "host string").repartition(tasks)
    return listed.mapInPandas(read, "host string, directory string, file_name string, content binary")


def scan_binaries(spark: SparkSession, root: str, extension: str = "dll") -> DataFrame:
    """Libraries collected below ``root`` as ``<root>/<host>/<drive>/<folders>/<file>``.

    Returns ``host``, ``directory`` (from the drive letter on, ``/``-separated),
    ``file_name`` and ``content``.  The extension matches in any case.  Empty
    files and names starting with ``_`` or ``.``, which Spark's readers skip,
    are left to ``scan_skipped_binaries``.
    """
    return _scan(spark, root, extension, skipped=False)


def scan_skipped_binaries(spark: SparkSession, root: str, extension: str = "dll") -> DataFrame:
    """The libraries below ``root`` that ``scan_binaries`` leaves out, in the same columns.

    These are empty files, and those with a file or folder name that starts
    with ``_`` or ``.``.
    """
    return _scan(spark, root, extension, skipped=True)


def write_inventory_csv(inventory: DataFrame, path: str) -> None:
    """Export the inventory with the eight column headers and every value quoted.

    ``path`` must not exist yet; the export is written as part files below it.
    """
    out = inventory.select(*[F.col(c).alias(h) for c, h in zip(INVENTORY_COLUMNS, EXPORT_HEADER)])
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
