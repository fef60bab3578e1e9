"""Table file operations that have no Spark SQL equivalent. None of them deletes files."""

from pyspark.sql import SparkSession

from sparkmart.operators.definitions import describe


class TableFolder:
    """A managed table's directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = location
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._at(relative_path))

    def is_empty(self, relative_path: str = "") -> bool:
        return not self._files.listStatus(self._at(relative_path))

    def make_folder(self, relative_path: str) -> None:
        self._files.mkdirs(self._at(relative_path))

    def move(self, target_dir: "TableFolder", relative_path: str = "") -> None:
        """Move an entry (by default, the whole directory) to the same path in `target_dir`.

        The destination path must not already exist.
        """
        source = self._at(relative_path)
        destination = target_dir._at(relative_path)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"could not move {source} to {destination}")

    def _at(self, relative_path: str):
        return self._path(f"{self._location}/{relative_path}")


def transfer_table_files(spark: SparkSession, source: str, destination: str) -> None:
    """Move a table's files to an empty table by swapping their directories, if both tables exist.

    The swap takes three renames regardless of file count, and can be retried from any point, in
    either direction.
    """
    definitions = describe(spark, source), describe(spark, destination)
    if None in definitions:
        return
    locations = [definition.location for definition in definitions]
    source_dir, destination_dir = (
        TableFolder(spark, location) for location in locations
    )
    temp_dir = TableFolder(spark, f"{min(locations)}_parked")
    if source_dir.exists() and not source_dir.is_empty():
        if destination_dir.exists():
            destination_dir.move(temp_dir)
        source_dir.move(destination_dir)
    if temp_dir.exists():
        temp_dir.move(source_dir)
