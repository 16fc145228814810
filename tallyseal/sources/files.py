"""Write plain text files with deterministic names using Spark tasks."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyseal.sources.storage import FileEntry, Storage

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column of a sorted DataFrame to one newline-terminated file, overwriting any existing file.

    Spark tasks write the part files, which are then concatenated unchanged.
    """
    storage = Storage(lines.sparkSession)
    with storage.draft_beside(path) as temp_path:
        lines.select("line").write.option("maxRecordsPerFile", 0).text(temp_path)
        if part_paths := [
            part.path for part in _list_part_files(storage, temp_path) if part.size
        ]:
            storage.concatenate(part_paths, path)
        else:
            storage.write_note(path, "\n")


def write_file_per_key(
    files: DataFrame, key: str, output_dir: str, name_pattern: str
) -> None:
    """Write each row's ``content`` to a file in ``<key>=<value>/``, named ``name_pattern.format(value)``.

    The whole output directory is overwritten. Part files are renamed because Spark's generated names vary between
    runs, which would make manifests non-deterministic.
    """
    writer = files.select(key, "content").write.mode("overwrite").partitionBy(key)
    writer.options(partitionOverwriteMode="static", **_NO_SUCCESS_MARKER).text(
        output_dir
    )
    storage = Storage(files.sparkSession)
    for entry in storage.children(output_dir):
        file_name = name_pattern.format(entry.name.removeprefix(f"{key}="))
        (part,) = _list_part_files(storage, entry.path)
        storage.move(part.path, f"{entry.path}/{file_name}")


def create_reader_without_checksums(spark: SparkSession) -> DataFrameReader:
    """Return a reader that skips local checksums, so audits can read modified files despite a stale ``.crc``."""
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return spark.read.options(**raw_fs_options)


def percent_decode_sql(path_sql: str) -> str:
    """Return a SQL expression that percent-decodes a path without converting plus signs to spaces."""
    return f"url_decode(replace({path_sql}, '+', '%2B'))"


def _list_part_files(storage: Storage, output_dir: str) -> list[FileEntry]:
    """List a job's part files in partition order."""
    parts = (
        entry
        for entry in storage.children(output_dir)
        if entry.name.startswith("part-")
    )
    return sorted(parts, key=lambda part: int(part.name.split("-")[1]))
