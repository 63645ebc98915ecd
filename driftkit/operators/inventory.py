"""Version inventory: which DLL versions each reachable host holds, and where they drift.

Hosts are identified case-insensitively (upper-cased).  Each reachable host
is searched in three client folders, plus three folders per server instance
on drive C or D.  A listed DLL directly inside a search folder is inventoried
with the version data read from it; a listed file that was never read is
"Path Not Accessible" and one whose version data could not be read is
"Failed To Query".

Search folders are few per host and are expanded from literal templates with
``explode``; matching files to folders is a semi join on normalised keys.
Per-name statistics aggregate map-side first, so a library present on every
host does not become one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftkit.operators.ordering import previous_values

# Folder templates searched for libraries.  Client folders are on drive C;
# server folders hang below each instance folder on drives C and D.  The
# instance folder named "common" holds shared files and is not an instance.
CLIENT_BASE = "c/Program Files (x86)/Erp/60/Client"
CLIENT_FOLDERS = ("Bin", "Bin/Connectors", "Share/Include")
SERVER_BASE = "Program Files/Erp/60/Server"
SERVER_FOLDERS = ("bin", "bin/Connectors", "bin/Application/Share/Include")
SERVER_DRIVES = ("c", "d")
SHARED_INSTANCE = "common"

SUCCESS = "Success"
FAILED = "Failed To Query"
NOT_ACCESSIBLE = "Path Not Accessible"

FILE_KEY = ("host", "directory", "file_name")
VERSION_COLUMNS = ("file_version", "product_version", "file_description", "product_name")
INVENTORY_COLUMNS = (
    "computer_name", "file_version", "product_version", "original_name",
    "file_path", "file_description", "product_name", "status",
)


def _host_state(hosts: DataFrame) -> DataFrame:
    return hosts.groupBy(F.upper("host").alias("host")).agg(
        F.max(F.coalesce(F.col("reachable"), F.lit(False))).alias("_reachable")
    )


def reachable_hosts(hosts: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Distinct upper-cased hosts with at least one reachable record.

    With ``requested`` (a ``host`` column), only those hosts are kept.
    """
    out = _host_state(hosts).where(F.col("_reachable")).select("host")
    if requested is not None:
        out = out.join(requested.select(F.upper("host").alias("host")).distinct(), "host", "left_semi")
    return out


def unreachable_hosts(hosts: DataFrame) -> DataFrame:
    """Distinct upper-cased hosts never recorded as reachable; they give no inventory rows."""
    return _host_state(hosts).where(~F.col("_reachable")).select("host")


def search_locations(
    reachable: DataFrame,
    instances: DataFrame,
    client_base: str = CLIENT_BASE,
    client_folders: Sequence[str] = CLIENT_FOLDERS,
    server_base: str = SERVER_BASE,
    server_folders: Sequence[str] = SERVER_FOLDERS,
    drives: Sequence[str] = SERVER_DRIVES,
    shared_instance: str = SHARED_INSTANCE,
) -> DataFrame:
    """``(host, directory)`` of every folder searched on each reachable host."""
    client = reachable.select(
        "host", F.explode(F.array(*[F.lit(f"{client_base}/{f}") for f in client_folders])).alias("directory")
    )
    servers = (
        instances.where(
            F.lower("drive").isin([d.lower() for d in drives])
            & (F.lower("instance") != shared_instance.lower())
        )
        .select(F.upper("host").alias("host"), F.lower("drive").alias("drive"), "instance")
        .join(reachable, "host", "left_semi")
    )
    server = servers.select(
        "host",
        F.explode(
            F.array(*[F.concat_ws("/", "drive", F.lit(server_base), "instance", F.lit(f)) for f in server_folders])
        ).alias("directory"),
    )
    return client.unionByName(server).distinct()


def _ends_with_extension(name: Column, extension: str) -> Column:
    return F.lower(name).endswith("." + extension.lower())


def select_files(
    files: DataFrame, locations: DataFrame, extension: str = "dll", keep: Sequence[str] = ()
) -> DataFrame:
    """Listed files with the extension lying directly in a search location.

    Hosts compare upper-cased and folders ignoring case; files are returned as
    listed, with the extra columns named in ``keep``.
    """
    wanted = locations.select(F.col("host").alias("_h"), F.lower("directory").alias("_d")).distinct()
    return (
        files.where(_ends_with_extension(F.col("file_name"), extension))
        .select(*FILE_KEY, *keep, F.upper("host").alias("_h"), F.lower("directory").alias("_d"))
        .join(wanted, ["_h", "_d"], "left_semi")
        .select(*FILE_KEY, *keep)
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """The newest report per file.

    Ties on ``reported_at`` resolve to the greatest remaining values, so the
    result does not depend on the order reports arrive in; exact repeats
    collapse.
    """
    latest = F.max(F.struct("reported_at", *VERSION_COLUMNS, "failed")).alias("_r")
    return reports.groupBy(*FILE_KEY).agg(latest).select(
        *FILE_KEY, *[F.col(f"_r.{c}").alias(c) for c in (*VERSION_COLUMNS, "failed", "reported_at")]
    )


def version_inventory(selected_files: DataFrame, versions: DataFrame) -> DataFrame:
    """One record per selected file: host, versions, name, folder and status.

    ``versions`` holds at most one row per file (``latest_reports`` or
    ``extract_versions``).  A file without one is not accessible; one marked
    failed keeps its name and folder with NULL version fields.
    """
    v = versions.select(*FILE_KEY, *VERSION_COLUMNS, "failed", F.lit(True).alias("_read"))
    joined = selected_files.join(v, list(FILE_KEY), "left")
    ok = F.col("_read").isNotNull() & ~F.col("failed")
    status = (
        F.when(F.col("_read").isNull(), NOT_ACCESSIBLE)
        .when(F.col("failed"), FAILED)
        .otherwise(SUCCESS)
    )
    return joined.select(
        F.upper("host").alias("computer_name"),
        F.when(ok, F.col("file_version")).alias("file_version"),
        F.when(ok, F.col("product_version")).alias("product_version"),
        F.col("file_name").alias("original_name"),
        F.col("directory").alias("file_path"),
        F.when(ok, F.col("file_description")).alias("file_description"),
        F.when(ok, F.col("product_name")).alias("product_name"),
        status.alias("status"),
    )


def _successes(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("status") == SUCCESS).withColumn(
        "_v", F.coalesce(F.col("file_version"), F.lit(""))
    ).withColumn("_name", F.lower("original_name"))


def version_drift(inventory: DataFrame) -> DataFrame:
    """Per lower-cased file name: hosts and distinct file versions of its successful reads.

    A NULL version counts as ``''``.  Absence from a host is not drift.
    """
    return (
        _successes(inventory)
        .groupBy(F.col("_name").alias("file_name"))
        .agg(
            F.countDistinct("computer_name").alias("n_hosts"),
            F.countDistinct("_v").alias("n_versions"),
            F.sort_array(F.collect_set("_v")).alias("versions"),
        )
        .withColumn("is_drift", F.col("n_versions") > 1)
    )


def version_outliers(inventory: DataFrame) -> DataFrame:
    """Successful reads whose version is not one held by the most rows of their file name.

    All versions tied for the most rows are majority versions.
    """
    ok = _successes(inventory)
    counts = ok.groupBy("_name", "_v").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy("_name").agg(F.max("_n").alias("_top"))
    majority = (
        counts.join(top, "_name")
        .where(F.col("_n") == F.col("_top"))
        .groupBy("_name")
        .agg(F.sort_array(F.collect_list("_v")).alias("majority_versions"))
    )
    return (
        ok.join(majority, "_name")
        .where(~F.array_contains("majority_versions", F.col("_v")))
        .select(
            F.col("_name").alias("file_name"), "computer_name", "file_path", "file_version", "majority_versions"
        )
    )


def status_summary(inventory: DataFrame) -> DataFrame:
    """Per host: inventoried files, and how many were read, failed or not accessible."""

    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1))

    return inventory.groupBy("computer_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        n(SUCCESS).alias("n_success"),
        n(FAILED).alias("n_failed"),
        n(NOT_ACCESSIBLE).alias("n_not_accessible"),
    )


def version_history(reports: DataFrame) -> DataFrame:
    """Successful reports whose file version differs from the file's previous successful report.

    Reports are ordered per file by ``reported_at`` (ties by their values); a
    NULL version compares as a value.  A file's first report gives no row.
    """
    ok = reports.where(~F.col("failed")).select(*FILE_KEY, *VERSION_COLUMNS, "reported_at").distinct()
    with_prev = previous_values(
        ok, list(FILE_KEY), "reported_at", "file_version", tiebreak=list(VERSION_COLUMNS),
        alias="previous_version",
    )
    return with_prev.where(
        F.col("has_previous") & ~F.col("previous_version").eqNullSafe(F.col("file_version"))
    ).select(*FILE_KEY, "reported_at", "previous_version", "file_version")


VERSIONS_SCHEMA = (
    "host string, directory string, file_name string, file_version string, product_version string, "
    "file_description string, product_name string, failed boolean"
)


def _version_reader(kept: Sequence[str]):
    """A function that reads the versions in batches of files and carries the ``kept`` columns along."""

    def read(batches):
        import pandas as pd

        from driftkit.functions.pe_version import MalformedVersion, read_version_strings

        keys = ("FileVersion", "ProductVersion", "FileDescription", "ProductName")
        for pdf in batches:
            columns: dict[str, list] = {c: [] for c in (*VERSION_COLUMNS, "failed")}
            for content in pdf["content"]:
                try:
                    found, failed = read_version_strings(content), False
                except MalformedVersion:
                    found, failed = dict.fromkeys(keys), True
                for column, key in zip(VERSION_COLUMNS, keys):
                    columns[column].append(found[key])
                columns["failed"].append(failed)
            out = pdf[[*FILE_KEY, *kept]].reset_index(drop=True)
            yield pd.concat([out, pd.DataFrame(columns)], axis=1)

    return read


def extract_versions(binaries: DataFrame) -> DataFrame:
    """Version strings read from each collected library's bytes; one row per file.

    ``binaries`` has ``host``, ``directory``, ``file_name`` and ``content``.
    A malformed version block marks that row ``failed`` with NULL versions;
    a file without version data is read successfully with NULL versions.
    The bytes are parsed in Arrow batches inside the tasks and dropped there,
    so they never reach a shuffle.
    """
    return binaries.select(*FILE_KEY, "content").mapInPandas(_version_reader(()), VERSIONS_SCHEMA)


def same_version_builds(binaries: DataFrame) -> DataFrame:
    """Libraries that share name and file version with others of different bytes.

    ``n_files`` counts the files with a row's bytes and ``n_builds`` the
    different contents, both among all files of that name (in any case) and
    version.  Only hashes of the bytes are shuffled, and they are counted
    before they are joined, so a library found on every host stays cheap.
    """
    hashed = binaries.select(*FILE_KEY, "content", F.sha2("content", 256).alias("sha256"))
    schema = VERSIONS_SCHEMA.replace("file_name string,", "file_name string, sha256 string,")
    files = (
        hashed.mapInPandas(_version_reader(["sha256"]), schema)
        .where(F.col("file_version").isNotNull())
        .select(*FILE_KEY, "file_version", "sha256", F.lower("file_name").alias("_name"))
    )
    contents = files.groupBy("_name", "file_version", "sha256").agg(F.count(F.lit(1)).alias("n_files"))
    builds = contents.groupBy("_name", "file_version").agg(F.count(F.lit(1)).alias("n_builds")).where("n_builds > 1")
    rebuilt = contents.join(builds, ["_name", "file_version"])
    return files.join(rebuilt, ["_name", "file_version", "sha256"]).select(
        *FILE_KEY, "file_version", "sha256", "n_files", "n_builds"
    )


def hosts_by_version(versions: DataFrame) -> DataFrame:
    """Per library and version found of it, the hosts that hold it; ``n_versions`` is 1 where all hosts match.

    Files whose version data can't be read are left out; a file without a
    version has the version ``''``.
    """
    held = versions.where(~F.col("failed")).groupBy(
        F.lower("file_name").alias("file_name"), F.coalesce("file_version", F.lit("")).alias("file_version")
    ).agg(F.array_sort(F.collect_set(F.upper("host"))).alias("hosts"))
    counts = held.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_versions"))
    return held.join(counts, "file_name").select(
        "file_name", "file_version", F.size("hosts").cast("bigint").alias("n_hosts"), "hosts", "n_versions"
    )


def inventory_of_copies(selected_files: DataFrame, binaries: DataFrame) -> DataFrame:
    """One inventory record per selected file, with the versions in the bytes of its copy.

    Files find their copy by host, folder and name in any case.  A file without
    a copy is not accessible.
    """
    key = [F.lower(c).alias(f"_{c}") for c in FILE_KEY]
    read = extract_versions(binaries).select(*key, F.struct("failed", *VERSION_COLUMNS).alias("_v"))
    copies = read.groupBy(*[f"_{c}" for c in FILE_KEY]).agg(F.min("_v").alias("_v"))
    files = selected_files.select(F.upper("host").alias("host"), "directory", "file_name").distinct().select(*FILE_KEY, *key)
    found = files.join(copies, [f"_{c}" for c in FILE_KEY], "left")
    status = F.when(F.col("_v").isNull(), NOT_ACCESSIBLE).when(F.col("_v.failed"), FAILED).otherwise(SUCCESS)
    return found.select(
        F.col("host").alias("computer_name"),
        F.col("_v.file_version"),
        F.col("_v.product_version"),
        F.col("file_name").alias("original_name"),
        F.col("directory").alias("file_path"),
        F.col("_v.file_description"),
        F.col("_v.product_name"),
        status.alias("status"),
    )
