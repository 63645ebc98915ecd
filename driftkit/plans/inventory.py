"""Inventory jobs over the host, instance, listing and version-report tables of a folder.

The inventory itself (``dll_version_inventory``) takes each listed library
found in a search folder of a reachable host, with the newest version report
of that file; the drift, outlier and status reports are built on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftkit.operators import inventory as inv
from driftkit.operators.drift_periods import drift_periods
from driftkit.sources import store
from driftkit.sources.inventory_files import read_host_list, scan_binaries, scan_skipped_binaries, write_inventory_csv
from driftkit.sources.tables import read_table

log = logging.getLogger(__name__)


def _hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hosts", ["host", "reachable"])


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    reachable = inv.reachable_hosts(_hosts(spark, tables_dir))
    instances = read_table(spark, tables_dir, "server_instances", ["host", "drive", "instance"])
    return inv.search_locations(reachable, instances)


def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "file_listing", list(inv.FILE_KEY))
    return inv.select_files(listing, _locations(spark, tables_dir))


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "version_reports")


def reachable_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested hosts recorded as reachable, upper-cased, as a set."""
    return inv.reachable_hosts(_hosts(spark, tables_dir))


def unreachable_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested hosts never recorded as reachable: warnings, since they give no rows."""
    return inv.unreachable_hosts(_hosts(spark, tables_dir))


def search_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders searched for libraries on each reachable host."""
    return _locations(spark, tables_dir)


def select_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed libraries lying directly in a search folder of a reachable host."""
    return _selected(spark, tables_dir)


def dll_version_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per selected library with its newest reported versions and a status."""
    return inv.version_inventory(_selected(spark, tables_dir), inv.latest_reports(_reports(spark, tables_dir)))


def dll_version_inventory_from_files(spark: SparkSession, tables_dir: str, binaries_root: str) -> DataFrame:
    """The inventory with versions read from collected library files instead of reports.

    ``binaries_root`` holds the collected files as ``<host>/<directory>/<file>``.
    The bytes are parsed in the tasks that read them and dropped there; only
    the small version rows are joined to the selected files.
    """
    versions = inv.extract_versions(scan_binaries(spark, binaries_root))
    return inv.version_inventory(_selected(spark, tables_dir), versions)


def compare_collected_libraries(
    spark: SparkSession, tables_dir: str, binaries_root: str, out_dir: str | None = None
) -> DataFrame:
    """From collected library files, each version found of every library and the hosts that hold it.

    ``binaries_root`` holds the collected files as ``<host>/<directory>/<file>``;
    those in the search folders of reachable hosts count.  The files whose
    version data can't be read are named below ``out_dir`` (a new folder), and
    a warning tells of them.
    """
    out_dir = out_dir or store.new_run_dir(spark, "collected_libraries")
    collected = scan_binaries(spark, binaries_root).unionByName(scan_skipped_binaries(spark, binaries_root))
    store.ensure_checkpoint_dir(spark)
    versions = inv.select_files(
        inv.extract_versions(collected), _locations(spark, tables_dir), keep=["file_version", "failed"]
    ).checkpoint()
    versions.where("failed").select(F.concat_ws("/", *inv.FILE_KEY)).write.text(f"{out_dir}/unreadable")
    unreadable = spark.read.text(f"{out_dir}/unreadable")
    if n_unreadable := unreadable.count():
        log.warning(
            "the versions of %d files can't be read, such as %s; all are listed in %s/unreadable",
            n_unreadable, unreadable.first()[0], out_dir,
        )
    return inv.hosts_by_version(versions)


def extract_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version texts in the bytes of every collected library."""
    return inv.extract_versions(read_table(spark, tables_dir, "file_binaries"))


def same_version_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Libraries whose bytes differ although name and file version are the same."""
    return inv.same_version_builds(read_table(spark, tables_dir, "file_binaries"))


def export_dll_inventory(
    spark: SparkSession, tables_dir: str, host_list: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Inventory the requested hosts from their libraries' bytes, and export it as CSV.

    ``host_list`` is a text file with one host per line; without it every known
    host is requested.  ``out_dir`` (a new folder) receives the export below
    ``inventory`` and the requested hosts that aren't reachable, which give no
    records, below ``unreachable_hosts``.
    """
    out_dir = out_dir or store.new_run_dir(spark, "inventory")
    hosts = _hosts(spark, tables_dir)
    requested = read_host_list(spark, host_list) if host_list else hosts.select("host")
    reachable = inv.reachable_hosts(hosts, requested)

    unreachable = requested.select(F.upper("host").alias("host")).distinct().join(reachable, "host", "left_anti")
    unreachable.write.text(f"{out_dir}/unreachable_hosts")
    n_unreachable = spark.read.text(f"{out_dir}/unreachable_hosts").count()
    if n_unreachable:
        log.warning("%d requested hosts aren't reachable; they are listed in %s/unreachable_hosts", n_unreachable, out_dir)

    instances = read_table(spark, tables_dir, "server_instances", ["host", "drive", "instance"])
    listing = read_table(spark, tables_dir, "file_listing", list(inv.FILE_KEY))
    selected = inv.select_files(listing, inv.search_locations(reachable, instances))
    store.ensure_checkpoint_dir(spark)
    records = inv.inventory_of_copies(selected, read_table(spark, tables_dir, "file_binaries")).checkpoint()
    write_inventory_csv(records, f"{out_dir}/inventory")
    return records


def dll_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library name: whether all hosts that read it hold one file version."""
    return inv.version_drift(dll_version_inventory(spark, tables_dir))


def version_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Libraries whose version differs from the one most hosts hold."""
    return inv.version_outliers(dll_version_inventory(spark, tables_dir))


def inventory_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: libraries inventoried, read, failed and not accessible."""
    return inv.status_summary(dll_version_inventory(spark, tables_dir))


def version_history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each file's reported version changed, from its successive successful reports."""
    return inv.version_history(_reports(spark, tables_dir))


def version_drift_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when, and until when, hosts held different versions of a library, from all reports over time."""
    return drift_periods(_reports(spark, tables_dir))
