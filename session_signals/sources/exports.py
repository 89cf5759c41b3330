"""Single-file exports for small tables whose row count is bounded by the calendar."""

import posixpath

from pyspark.sql import DataFrame

from session_signals.sources.files import Files, literal_path


def export_csv(df: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Write a single sorted CSV file with a header, and read it back as a DataFrame.

    The file is staged in a temporary folder next to the target and then renamed, so consumers see
    either the previous export or the new one.
    """
    spark = df.sparkSession
    fs = Files(spark)
    with fs.temporary_folder(posixpath.dirname(fs.absolute(path))) as temp_dir:
        staging_path = f"{temp_dir}/csv"
        df.repartition(1).sortWithinPartitions(*sort_columns).write.csv(
            staging_path, header=True, escape='"'
        )
        (part_file,) = fs.names(staging_path)
        fs.move(f"{staging_path}/{part_file}", path, overwrite=True)
    return spark.read.schema(df.schema).csv(literal_path(path), header=True, escape='"')
