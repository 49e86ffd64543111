"""Read and write portable CSV files that round-trip without data loss.

Files follow RFC 4180: UTF-8, a header, and quotes doubled inside quoted fields. Null is written as
an empty field and an empty string as ``""``. Leading and trailing whitespace, backslashes and line
breaks are preserved.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.files import STAGING_DIR, BACKUP_DIR, HadoopPath

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|part-.*\.csv")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> bool:
    """Write ``df`` to a directory, replacing any existing export only after the write completes.

    Raises ``FileExistsError`` if the directory contains unrelated data, which readers would treat
    as part of the export. ``single_file`` writes all rows in one task; use it for small extracts.
    Returns True if any string contains a line break, so the export must be read with ``multi_line``.
    """
    output_dir = HadoopPath(df.sparkSession, path)
    existing_files = [
        name for name in output_dir.names() if name not in (STAGING_DIR, BACKUP_DIR)
    ]
    for name in existing_files:
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of a CSV export"
            )
    output_df = df.repartition(1) if single_file else df
    concatenated_strings = F.concat_ws(
        "",
        *(
            output_df[i]
            for i, (_, dtype) in enumerate(output_df.dtypes)
            if dtype == "string"
        ),
    )
    observation = Observation()
    output_df = output_df.observe(
        observation,
        F.count_if(concatenated_strings.rlike("[\r\n]")).alias("broken_rows"),
    )
    writer = output_df.write.options(**_DIALECT, lineSep="\n")
    if existing_files:
        staging_dir = output_dir.staging()
        writer.csv(staging_dir.path)
        # _SUCCESS sorts before the part files, so it is moved out first and moved in last.
        output_dir.set_aside(existing_files)
        for name in reversed(staging_dir.names()):
            staging_dir.move(name, output_dir)
    else:
        writer.csv(output_dir.path, mode="append")
    return observation.get["broken_rows"] > 0


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on any header or value that does not match ``schema``.

    Without a schema, all columns are strings, since schema inference would strip leading zeros.
    Fields with line breaks require ``multi_line``, which makes files unsplittable (one task each).
    """
    # The parser substitutes this sentinel for unquoted empty fields, and Spark converts it to null.
    # Any fixed sentinel, including the default "", would also turn matching real values into null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_DIALECT, **_READ_OPTIONS, nullValue=null_sentinel, multiLine=multi_line
    )
    return reader.csv(path, schema=schema)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as CSV and return the export read back as a DataFrame."""
    multi_line = write_csv(df, path, single_file)
    return read_csv(df.sparkSession, path, df.schema, multi_line)
